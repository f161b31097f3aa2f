"""Jobs that gather all that is known of a customer, and SQL over the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import utc_date
from holdfast.functions.rules import UNKNOWN
from holdfast.operators import clean, features
from holdfast.operators import interventions as iv
from holdfast.operators import lifetime, models
from holdfast.plans.common import ShopData
from holdfast.schemas import CLEAN_TABLES, MONEY
from holdfast.sources import sinks
from holdfast.sources.tables import run_sql

CLUSTERED_BY = ("recency_days", "f_30", "m_30", "views_30", "events_30")

MONTHLY_STATE_SALES = """
WITH valid AS (
  SELECT order_id, customer_id, CAST(date_trunc('MONTH', order_purchase_ts) AS DATE) AS month
  FROM orders
  WHERE order_purchase_ts IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')),
item_sales AS (SELECT order_id, sum(price + freight_value) AS sales FROM order_items GROUP BY order_id)
SELECT month, customer_state, count(*) AS n_orders, count(DISTINCT customer_unique_id) AS n_people,
       CAST(coalesce(sum(sales), 0) AS DECIMAL(18, 2)) AS sales
FROM valid LEFT JOIN customers USING (customer_id) LEFT JOIN item_sales USING (order_id)
GROUP BY month, customer_state
"""


def query_clean_tables(spark: SparkSession, data_dir: str, sql: str, **args) -> DataFrame:
    """The answer to any SQL text over the clean tables.

    They go by the names ``orders``, ``order_items``, ``customers``,
    ``payments``, ``reviews``, ``products`` and ``events``, in a session of
    their own that reckons in UTC, so the caller's views and settings stay as
    they are. ``args`` fill ``:name`` markers.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    data = ShopData(session, data_dir)
    for name in CLEAN_TABLES:
        data.clean(name).createOrReplaceTempView(name)
    return run_sql(session, sql, **args)


def sales_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, people and sales per month and customer state, asked as SQL text."""
    return query_clean_tables(spark, data_dir, MONTHLY_STATE_SALES)


def customer_360_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master data, purchases, reviews, favourite category, segment, score and last action of each customer.

    Payments, reviews and items are each summed up per order or customer
    before they are joined, so they never multiply each other.
    """
    data = ShopData(spark, data_dir)
    valid = clean.valid_orders(data.clean("orders")).select("order_id", "customer_id", "order_purchase_ts")
    paid = data.clean("payments").groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    scored = data.clean("reviews").groupBy("order_id").agg(F.sum("review_score").alias("stars"),
                                                           F.count("review_score").alias("reviews"))
    day = utc_date("order_purchase_ts")
    purchases = (valid.join(paid, "order_id", "left").join(scored, "order_id", "left").groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("n_orders"), F.min(day).alias("first_order_date"),
                      F.max(day).alias("last_order_date"), F.sum("paid").alias("total_paid"),
                      F.try_divide(F.sum("stars"), F.sum("reviews")).alias("avg_review_score")))
    category = F.col("product_category_name")
    favourite = (valid.join(data.clean("order_items").select("order_id", "product_id"), "order_id")
                 .join(data.clean("products").where(category.isNotNull()).select("product_id", category), "product_id")
                 .groupBy("customer_id", category).agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("customer_id").agg(F.min(F.struct(-F.col("n"), category)).alias("top")))
    newest = (data.raw("retention_log").groupBy("customer_id")
              .agg(F.max(F.struct("action_ts", "intervention_id", "recommended_action")).alias("last")))
    scores = iv.latest_score(data.raw("churn_scores")).drop("feature_date")
    out = data.clean("customers").select("customer_id", "customer_city", "customer_state")
    for part in (purchases, favourite, data.segments().select("customer_id", "segment_label"), scores, newest):
        out = out.join(part, "customer_id", "left")
    return out.select(
        "customer_id", "customer_city", "customer_state", F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        "first_order_date", "last_order_date", F.coalesce("total_paid", F.lit(0)).cast(MONEY).alias("total_paid"),
        "avg_review_score", F.col("top.product_category_name").alias("top_category"),
        F.coalesce("segment_label", F.lit(UNKNOWN)).alias("segment_label"), "churn_probability_90d",
        F.col("last.recommended_action").alias("last_action"), F.col("last.action_ts").alias("last_action_ts"))


def customer_experience_features(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Activity velocity, recent review score and recent delivery delay for each row of the panel.

    Reviews and deliveries are summed per customer and day and stand beside the
    customer's activity, so one pass over the days on which anything happened gives
    all trailing sums.
    """
    data = ShopData(spark, data_dir)
    orders = data.clean("orders")
    created, delivered = utc_date("review_creation_date"), utc_date("order_delivered_customer_ts")
    reviews = (data.clean("reviews").join(orders.select("order_id", "customer_id"), "order_id")
               .select("customer_id", created.alias("feature_date"), F.col("review_score").alias("stars"),
                       F.lit(None).cast("int").alias("delay")))
    deliveries = orders.select("customer_id", delivered.alias("feature_date"), F.lit(None).cast("int").alias("stars"),
                               F.datediff(delivered, utc_date("order_estimated_delivery_ts")).alias("delay"))
    measures = {"stars": F.sum("stars"), "n_stars": F.count("stars"), "delay": F.sum("delay"), "n_delay": F.count("delay")}
    experience = (reviews.unionByName(deliveries).where("feature_date IS NOT NULL").groupBy("customer_id", "feature_date")
                  .agg(*[total.alias(name) for name, total in measures.items()]))
    activity = data.daily.select("customer_id", "feature_date", "daily_events_total", F.lit(True).alias("active"))
    both = activity.unionByName(experience, allowMissingColumns=True).groupBy("customer_id", "feature_date").agg(
        *[F.sum(c).alias(c) for c in ("daily_events_total", *measures)], F.bool_or("active").alias("active"))
    totals = {"events_30": ("daily_events_total", 30), "events_60": ("daily_events_total", 60),
              **{f"recent_{name}": (name, days) for name in measures}}
    mean = lambda name: F.try_divide(f"recent_{name}", f"recent_n_{name}").cast("double")
    spans = features.steady_spans(both, totals, active=F.col("active")).select(
        "customer_id", "_from", "_to", "_own", (2 * F.col("events_30") - F.col("events_60")).alias("activity_velocity"),
        mean("stars").alias("avg_review_score_recent"), mean("delay").alias("avg_delay_days_recent"))
    return features.each_day(spans).select("customer_id", "feature_date", "activity_velocity", "avg_review_score_recent",
                                           "avg_delay_days_recent")


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five behavioural groups of customers; stores the size and the mean behaviour of each."""
    data = ShopData(spark, data_dir)
    grouped = models.cluster(data.segments().select("customer_id", *CLUSTERED_BY), CLUSTERED_BY, k=5)
    stored = sinks.replace(grouped, f"{data.store}/customer_clusters")
    sinks.replace(stored.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_customers"),
                                                *[F.avg(c).cast("double").alias(f"mean_{c}") for c in CLUSTERED_BY]),
                  f"{data.store}/cluster_profiles")
    return stored.select("customer_id", "cluster")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected spend of each customer over the next 90 days, and the same projection 90 days ago with its outcome."""
    data = ShopData(spark, data_dir)
    found = lifetime.expected_spend(data.daily, data.obs)
    return found.select("customer_id", "feature_date", F.col("expected").alias("clv_pred"), F.col("low").alias("clv_ci_low"),
                        F.col("high").alias("clv_ci_high"), F.col("actual").alias("actual_90d"))
