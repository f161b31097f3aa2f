"""Exact quantiles that interpolate between closest ranks, computed distributed.

``F.percentile`` keeps every distinct value of a group in one aggregation
buffer, and a column-wide quantile is a single group, so at scale one task
would hold the whole column. Here the values are first collapsed to
(value, count) pairs, running counts over the sorted distinct values come
from ``functions.ranking`` (range partitions plus offsets), and the two
values around each wanted rank are found with a join against the small
table of wanted ranks (groups x probabilities rows, broadcast).

The position of quantile p among n values is p x (n - 1), 0-based, with
linear interpolation between the values at its floor and ceiling, which is
what pandas and DuckDB's ``quantile_cont`` return.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.ranking import running_sums


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group: Sequence[str] = ()) -> DataFrame:
    """Rows (group..., p, quantile) for each group with at least one non-NULL value."""
    spark = df.sparkSession
    group = list(group)
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("v"))
    per_value = vals.groupBy(*group, "v").agg(F.count(F.lit(1)).cast("double").alias("c"))
    cum = running_sums(per_value, [F.asc("v")], ["c"], group=group)
    cum = cum.select(*group, "v", (F.col("c_cum") - F.col("c")).alias("first_pos"),
                     (F.col("c_cum") - 1).alias("last_pos"))
    sizes = per_value.groupBy(*group).agg(F.sum("c").alias("n"))
    ps = spark.createDataFrame([(float(p),) for p in probs], "p double")
    pos = F.col("p") * (F.col("n") - 1)
    wanted = (sizes.crossJoin(ps)
              .select(*group, "p", F.floor(pos).alias("lo"), F.ceil(pos).alias("hi"),
                      (pos - F.floor(pos)).alias("frac")))

    def at(rank: str, name: str) -> DataFrame:
        # wanted holds groups x probabilities rows, a bound set by the caller.
        w = F.broadcast(wanted.select(*[F.col(g).alias(f"_w_{g}") for g in group], "p", rank))
        cond = (F.col(rank) >= F.col("first_pos")) & (F.col(rank) <= F.col("last_pos"))
        for g in group:
            cond = cond & cum[g].eqNullSafe(F.col(f"_w_{g}"))
        return cum.join(w, cond).select(*[F.col(f"_w_{g}").alias(g) for g in group], "p",
                                        F.col("v").alias(name))

    keys = [*group, "p"]
    joined = (wanted.join(at("lo", "v_lo"), keys).join(at("hi", "v_hi"), keys))
    return joined.select(*group, "p", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
                         .alias("quantile"))


def quantile_columns(df: DataFrame, value: str, named: dict[str, float],
                     group: Sequence[str] = ()) -> DataFrame:
    """One row per group with a column per named quantile (e.g. q1, median, q3)."""
    q = exact_quantiles(df, value, list(named.values()), group)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("quantile"))).alias(name)
            for name, p in named.items()]
    if group:
        return q.groupBy(*group).agg(*aggs)
    return q.groupBy().agg(*aggs)
