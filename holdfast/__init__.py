"""holdfast: customer-retention analytics for an online shop, as Spark jobs.

From raw order, payment, review, product, customer and clickstream feeds the
library cleans and audits the data, builds a daily customer feature panel,
labels and scores churn, assigns recency-frequency-monetary segments and
tracks movement between them, recommends products that are bought together,
and chooses, budgets and evaluates retention actions.

Layout:

- ``sources``: typed readers of the raw feeds and writers of stored tables.
- ``functions``: reusable ``Column`` rules and distributed helpers
  (ranking, exact quantiles, ranking metrics).
- ``operators``: ``DataFrame -> DataFrame`` transformations, one module per
  subject (cleaning, features, labels, segments, recommendations,
  interventions, models, audit).
- ``plans``: end-to-end jobs that read a folder of raw tables and run one
  report or pipeline step; each takes ``(spark, data_dir)``.
- ``streaming``: the clickstream as a Structured Streaming source.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
