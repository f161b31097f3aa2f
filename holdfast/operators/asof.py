"""Backward as-of join: each row with the latest row of another table at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, block: str | None = None) -> DataFrame:
    """``left`` with the other columns of the last ``right`` row of the same ``keys`` whose ``time`` is not later.

    Both sides are put together, sorted once by key and time, and the last right
    row is carried forward, so the work grows with the rows of both and not with
    their pairs. Left rows without a match keep NULLs; NULL keys and times match
    nothing. Of right rows at the same time, the one that sorts last counts.

    ``block`` (``month``, ``day``, ``hour``) splits the history of a key into
    pieces of that length that are sorted apart, for keys with very many rows.
    Each piece then starts from the last row before it.
    """
    keys = list(keys)
    rest = [c for c in right.columns if c not in (*keys, time)]
    known = right.where(" AND ".join(f"`{c}` IS NOT NULL" for c in (*keys, time)))
    row = F.struct(*rest)
    both = (left.select(*keys, time, F.struct(*left.columns).alias("_left"))
            .unionByName(known.select(*keys, time, row.alias("_row")), allowMissingColumns=True)
            .withColumn("_block", F.date_trunc(block, time) if block else F.lit(0)))
    order = Window.partitionBy(*keys, "_block").orderBy(time, F.col("_left").isNotNull(), "_row")
    found = both.withColumn("_found", F.last("_row", ignorenulls=True).over(order)).where(F.col("_left").isNotNull())
    if block:
        last = both.groupBy(*keys, "_block").agg(F.max(F.when(F.col("_row").isNotNull(), F.struct(time, "_row"))).alias("_last"))
        earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        last = last.withColumn("_before", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
        found = found.join(last, [*keys, "_block"], "left").withColumn("_found", F.coalesce("_found", "_before._row"))
    found = found.withColumn("_found", F.when(F.col(f"_left.{time}").isNotNull(), F.col("_found")))
    return found.select("_left.*", *[F.col(f"_found.{c}").alias(c) for c in rest])
