"""Global ranks and running totals without a single-task window.

A window with no ``partitionBy`` (or one over a two-valued key) sends every
row to one task. These helpers instead range-partition the rows on the sort
key, number or total them within each partition, and add per-partition
offsets. The offsets table has one row per (partition, group) pair, at most
the number of partitions plus the number of groups, so its broadcast is
bounded by construction. The sorted rows are checkpointed to the shared
checkpoint folder first, so both passes see the same partitions and the
lineage is cut.

Use them for a global order or a few large groups (a class label, a coupon
flag); for many small groups an ordinary partitioned window is better.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.session import shared_dir

_PID, _POS = "_rk_pid", "_rk_pos"


def _sorted_partitions(df: DataFrame, keys: Sequence[Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    shared_dir(spark)
    pid = F.spark_partition_id()
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                 .withColumn(_PID, pid).withColumn(_POS, pos))
    return sorted_df.checkpoint(eager=True)


def _group_key(group: Sequence[str]) -> Column:
    return F.struct(*[F.col(g) for g in group]) if group else F.lit(0)


def row_numbers(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                name: str = "row_number", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position (plus ``start - 1``) within ``group`` by ``order``.

    ``order`` should make the order total (end it with a unique column) so
    the numbering is the same on every run.
    """
    keys = [F.col(g) for g in group] + list(order)
    data = _sorted_partitions(df, keys, partitions).withColumn("_rk_g", _group_key(group))
    counts = data.groupBy(_PID, "_rk_g").agg(F.count(F.lit(1)).alias("_rk_n"),
                                               F.min(_POS).alias("_rk_first"))
    w = Window.partitionBy("_rk_g").orderBy(_PID)
    offsets = counts.select(_PID, "_rk_g", "_rk_first",
                            (F.sum("_rk_n").over(w) - F.col("_rk_n")).alias("_rk_off"))
    out = data.join(F.broadcast(offsets), [_PID, "_rk_g"])
    value = F.col("_rk_off") + F.col(_POS) - F.col("_rk_first") + F.lit(start)
    return out.withColumn(name, value.cast("long")).drop(_PID, _POS, "_rk_g", "_rk_first", "_rk_off")


def running_sums(df: DataFrame, order: Sequence[Column], values: Sequence[str],
                 group: Sequence[str] = (), suffix: str = "_cum",
                 partitions: int | None = None) -> DataFrame:
    """Add ``<value><suffix>``: inclusive running totals of numeric ``values``.

    Totals run within ``group`` in ``order``. Within a partition the running
    totals are taken over Arrow batches with pandas; partitions are then
    shifted by the totals of the partitions before them.
    """
    keys = [F.col(g) for g in group] + list(order)
    data = _sorted_partitions(df, keys, partitions)
    data = data.withColumn("_rk_g", F.to_json(_group_key(group)) if group else F.lit(""))
    cum_names = [f"{v}{suffix}" for v in values]
    schema = T.StructType(data.schema.fields + [T.StructField(c, T.DoubleType()) for c in cum_names])

    def local_cumsum(batches):
        carry: dict[str, pd.Series] = {}
        for pdf in batches:
            vals = pdf[list(values)].astype("float64").fillna(0.0)
            cum = vals.groupby(pdf["_rk_g"], sort=False).cumsum()
            for g, prev in carry.items():
                mask = pdf["_rk_g"] == g
                if mask.any():
                    cum.loc[mask] = cum.loc[mask] + prev.values
            last = pd.concat([pdf["_rk_g"], cum], axis=1).groupby("_rk_g", sort=False).tail(1)
            for _, row in last.iterrows():
                carry[row["_rk_g"]] = row[list(values)].astype("float64")
            out = pdf.copy()
            for v, c in zip(values, cum_names):
                out[c] = cum[v].to_numpy()
            yield out

    local = data.mapInPandas(local_cumsum, schema)
    totals = data.groupBy(_PID, "_rk_g").agg(*[F.sum(F.col(v).cast("double")).alias(f"_rk_t_{v}")
                                                for v in values])
    w = Window.partitionBy("_rk_g").orderBy(_PID)
    offsets = totals.select(_PID, "_rk_g", *[
        (F.sum(f"_rk_t_{v}").over(w) - F.coalesce(F.col(f"_rk_t_{v}"), F.lit(0.0))).alias(f"_rk_o_{v}")
        for v in values])
    out = local.join(F.broadcast(offsets), [_PID, "_rk_g"])
    for v, c in zip(values, cum_names):
        out = out.withColumn(c, F.col(c) + F.coalesce(F.col(f"_rk_o_{v}"), F.lit(0.0)))
    return out.drop(_PID, _POS, "_rk_g", *[f"_rk_o_{v}" for v in values])
