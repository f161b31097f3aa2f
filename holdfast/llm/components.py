"""Connected components over a table of links, as alternating star contractions.

Each step hangs every node on the smallest node it is linked with, first for
the larger neighbours ("large star") and then for the smaller ones ("small
star"). The number of steps grows with the logarithm of the longest chain, a
step aggregates before it joins (so a node with very many links is one row per
task), and each step is checkpointed to the shared folder, which cuts the
lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and cut from its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node ``a`` to the smaller node ``b``."""
    return (links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _is_stars(links: DataFrame) -> bool:
    """Whether every node hangs on exactly one node that hangs on none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("child"), F.lit(0).alias("root")) \
        .unionAll(links.select("b", F.lit(0), F.lit(1)))
    mixed = (ends.groupBy("node").agg(F.sum("child").alias("child"), F.max("root").alias("root"))
             .where("child > 1 OR (child = 1 AND root = 1)"))
    return mixed.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, of one sortable type).

    ``component`` is the smallest node reachable. Links with a NULL end and
    links of a node with itself are ignored; no links give an empty table.
    """
    stars = checkpointed(_downward(links))
    while not _is_stars(stars):
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
        stars = checkpointed(lowest.select("a", F.col("low").alias("b")).unionAll(small).distinct())
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(stars.select("b", "b").distinct()))
