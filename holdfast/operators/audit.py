"""Data audit: shapes, missing values, distributions, keys, references, ranges.

Each check returns a DataFrame. Profiles over many columns are computed in
one aggregation per table, and column-wise results are unpivoted with
``stack``/``explode`` rather than looping one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from holdfast.functions.columns import floor_days_between, utc_date
from holdfast.functions.quantiles import quantile_columns
from holdfast.operators.clean import distinct_keys
from holdfast.session import shared_dir

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: its type, the table's row count and column count."""
    spark = next(iter(tables.values())).sparkSession
    counts = _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])
    cols = spark.createDataFrame(
        [(name, c, t, len(df.columns)) for name, df in tables.items() for c, t in df.dtypes],
        "table_name string, column_name string, data_type string, column_count int")
    return cols.join(counts, "table_name").select(
        "table_name", "column_name", "data_type", F.col("row_count").cast("long").alias("row_count"),
        "column_count")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL (or NaN in floating columns) count and percentage per column."""
    parts = []
    for name, df in tables.items():
        types = dict(df.dtypes)
        missing = []
        for c in df.columns:
            cond = F.col(c).isNull()
            if types[c] in ("double", "float"):
                cond = cond | F.isnan(c)
            missing.append(F.struct(F.lit(c).alias("column_name"),
                                    F.count_if(cond).alias("null_count")))
        agg = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*missing).alias("cols"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "rows",
                                F.explode("cols").alias("c"))
                     .select("table_name", "c.column_name", F.col("c.null_count").cast("long").alias("null_count"),
                             F.bround(F.try_divide(F.col("c.null_count") * 100.0, F.col("rows")), 2)
                             .alias("null_pct")))
    return _union(parts)


def _long_values(spec: dict[str, tuple[DataFrame, Sequence[str]]], cast: str) -> DataFrame:
    """Unpivot (table_name, column_name, value) from several tables' columns."""
    parts = []
    for table, (df, cols) in spec.items():
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value"))
                        for c in cols])
        parts.append(df.select(F.lit(table).alias("table_name"), F.explode(arr).alias("x"))
                     .select("table_name", "x.column_name", "x.value"))
    return _union(parts)


def numeric_summary(spec: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each listed column."""
    long = _long_values(spec, "double")
    basic = long.groupBy("table_name", "column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = quantile_columns(long.where("value IS NOT NULL"), "value", QUARTILES,
                         group=["table_name", "column_name"])
    return basic.join(q, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max")


# Size of a quantile sketch: keeps the rank error under 0.001 x n.
SKETCH_K = 16384


def _sketch_quantiles(df: DataFrame, value: str, named: dict[str, float], group: Sequence[str],
                      interpolate: bool) -> DataFrame:
    """Quantiles from one sketch per group, at positions p x (n - 1) of the sorted values.

    The values around a position are read from the sketch and interpolated,
    or, without ``interpolate``, the value at the nearest position is taken.
    Spark reads a sketch at constant ranks only, so the sketches (one row per
    group, and groups are columns) are checkpointed and their sizes looked up first.
    """
    shared_dir(df.sparkSession)
    sketches = df.groupBy(*group).agg(F.count(value).alias("_n"),
                                      F.kll_sketch_agg_double(value, SKETCH_K).alias("_sketch")).checkpoint()
    sizes = [r["_n"] for r in sketches.where("_n > 0").select("_n").distinct().collect()]

    def quantile(p: float, n: int) -> Column:
        def at(position: int) -> Column:
            return F.kll_sketch_get_quantile_double("_sketch", F.lit((position + 0.5) / n))

        position = p * (n - 1)
        if not interpolate:
            return at(round(position))
        low = math.floor(position)
        return at(low) + (position - low) * (at(math.ceil(position)) - at(low))

    return sketches.select(*group, *[
        F.coalesce(F.lit(None).cast("double"), *[F.when(F.col("_n") == n, quantile(p, n)) for n in sizes]).alias(name)
        for name, p in named.items()])


def approx_numeric_summary(spec: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """As ``numeric_summary`` with quartiles within 0.001 x count ranks of the exact ones."""
    long = _long_values(spec, "double")
    keys = ["table_name", "column_name"]
    basic = long.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = _sketch_quantiles(long.where("value IS NOT NULL"), "value", QUARTILES, keys, interpolate=True)
    return basic.join(q, keys, "left").select(*keys, "count", "mean", "std", "min", "q1", "median", "q3", "max")


def top_values(spec: dict[str, tuple[DataFrame, Sequence[str]]], k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per column, NULL counted as a value.

    Ties order by value in code point order with NULL last. Filtering on the
    row number lets Spark keep only k rows per column in each map task
    before the shuffle, so a column's many distinct values never gather in
    one task.
    """
    long = _long_values(spec, "string")
    counts = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("table_name", "column_name", "rank", "value", "n"))


def key_uniqueness(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Rows, distinct keys (NULL equal to NULL) and surplus rows per table."""
    parts = []
    for name, (df, keys) in tables.items():
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))
                     .select(F.lit(name).alias("table_name"), F.col("n_rows").cast("long").alias("n_rows"),
                             F.col("n_keys").cast("long").alias("n_keys")))
    return _union(parts).withColumn("surplus", F.col("n_rows") - F.col("n_keys"))


def _row_digest(df: DataFrame) -> Column:
    """128 bits that stand for a whole row; NULL differs from every value."""
    def text(c: str, kind: str) -> Column:
        value = F.unix_micros(c) if kind == "timestamp" else F.col(c) + 0.0 if kind in ("double", "float") else F.col(c)
        value = value.cast("string")
        return F.coalesce(F.concat(F.length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.md5(F.concat(*[text(c, kind) for c, kind in df.dtypes])))


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct full rows and surplus per table.

    Rows are compared by digest, so their texts are never shuffled.
    """
    return key_uniqueness({n: (df.select(_row_digest(df).alias("_row")), ["_row"]) for n, df in tables.items()}) \
        .withColumnRenamed("n_keys", "n_distinct")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
            relation: str) -> DataFrame:
    """Child rows and child rows without a parent (a NULL key is an orphan)."""
    parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
    # Counting per key first leaves one row of a hot key to join.
    per_key = child.groupBy(F.col(child_key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_key.join(parents, F.col("_ck") == F.col("_pk"), "left")
    missing = F.sum(F.when(F.col("_pk").isNull(), F.col("_n")))
    return joined.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
                      F.coalesce(missing, F.lit(0)).alias("orphan_rows")) \
        .select(F.lit(relation).alias("relation"), "child_rows", "orphan_rows")


def delivery_stats(orders: DataFrame, late_days: int = 180) -> DataFrame:
    """Floored days from purchase to delivery: extremes, 95th percentile, bad counts."""
    days = (orders.where(F.col("order_purchase_ts").isNotNull()
                         & F.col("order_delivered_customer_ts").isNotNull())
            .select(floor_days_between(F.col("order_purchase_ts"),
                                       F.col("order_delivered_customer_ts")).alias("days")))
    basic = days.agg(F.count(F.lit(1)).alias("n"), F.min("days").alias("min_days"),
                     F.max("days").alias("max_days"),
                     F.count_if(F.col("days") < 0).alias("n_negative"),
                     F.count_if(F.col("days") > late_days).alias("n_over_180"))
    p95 = quantile_columns(days, "days", {"p95_days": 0.95})
    return basic.crossJoin(p95).select("n", "min_days", "max_days", "p95_days", "n_negative",
                                       "n_over_180")


def range_violations(items: DataFrame, products: DataFrame) -> DataFrame:
    """Counts of non-positive prices and sizes and negative freight (NULL not counted)."""
    i = items.agg(F.count_if(F.col("price") <= 0).alias("price_le_0"),
                  F.count_if(F.col("freight_value") < 0).alias("freight_lt_0"))
    p = products.agg(*[F.count_if(F.col(c) <= 0).alias(n) for c, n in (
        ("product_weight_g", "weight_le_0"), ("product_length_cm", "length_le_0"),
        ("product_height_cm", "height_le_0"), ("product_width_cm", "width_le_0"))])
    rules = ["price_le_0", "freight_lt_0", "weight_le_0", "length_le_0", "height_le_0", "width_le_0"]
    both = i.crossJoin(p)
    return both.select(F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n"))
                                           for r in rules])).alias("x")).select("x.*")


def _fences(values: DataFrame, col: str) -> DataFrame:
    q = quantile_columns(values, col, QUARTILES)
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("lo_fence"),
                    (F.col("q3") + 1.5 * iqr).alias("hi_fence"))


def flag_outliers_iqr(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Each row with ``is_outlier``: strictly outside the 1.5 x IQR fences; NULL is false."""
    # The fences are one row.
    fences = F.broadcast(_fences(df, col))
    v = F.col(col).cast("double")
    flag = F.coalesce((v < F.col("lo_fence")) | (v > F.col("hi_fence")), F.lit(False))
    return df.crossJoin(fences).select(*keys, col, flag.alias("is_outlier"))


def box_stats(values: DataFrame, col: str, measure: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of one numeric column."""
    v = values.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    fences = F.broadcast(_fences(v, "v"))
    inside = (F.col("v") >= F.col("lo_fence")) & (F.col("v") <= F.col("hi_fence"))
    return (v.crossJoin(fences)
            .groupBy("q1", "median", "q3")
            .agg(F.min(F.when(F.col("v") >= F.col("lo_fence"), F.col("v"))).alias("whisker_low"),
                 F.max(F.when(F.col("v") <= F.col("hi_fence"), F.col("v"))).alias("whisker_high"),
                 F.count_if(~inside).alias("n_outliers"))
            .select(F.lit(measure).alias("measure"), "q1", "median", "q3", "whisker_low",
                    "whisker_high", "n_outliers"))


def monthly_counts(orders: DataFrame) -> DataFrame:
    """Orders per month (labelled by month end) from first to last month, gaps as 0."""
    months = (orders.where(F.col("order_purchase_ts").isNotNull())
              .select(F.last_day(utc_date("order_purchase_ts")).alias("month_end")))
    counts = months.groupBy("month_end").agg(F.count(F.lit(1)).alias("n_orders"))
    span = months.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    grid = span.select(F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"),
                                            F.expr("INTERVAL 1 MONTH"))).alias("m")) \
        .select(F.last_day("m").alias("month_end"))
    return (grid.join(counts, "month_end", "left")
            .select("month_end", F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders")))


def value_distribution(columns: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Frequency of each non-NULL value of the given columns."""
    return _union([df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value"))
                   .agg(F.count(F.lit(1)).alias("n"))
                   .select(F.lit(name).alias("column_name"), "value", "n")
                   for name, (df, c) in columns.items()])


def yearly_counts(events: DataFrame) -> DataFrame:
    """Clickstream rows per UTC calendar year."""
    return (events.where(F.col("event_time").isNotNull())
            .groupBy(F.year(utc_date("event_time")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n")))


def events_per_key(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows per non-NULL key (repeats count); map-side partial counts absorb hot keys."""
    return (events.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_events")))


def activity_summary(per_key: DataFrame, col: str = "n_events", count_name: str = "n_users") -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of per-key counts."""
    basic = per_key.agg(F.count(F.lit(1)).alias(count_name), F.avg(col).alias("mean"),
                        F.stddev_samp(col).alias("std"), F.min(col).cast("double").alias("min"),
                        F.max(col).cast("double").alias("max"))
    q = quantile_columns(per_key, col, QUARTILES)
    return basic.crossJoin(q).select(count_name, "mean", "std", "min", "q1", "median", "q3", "max")


def histogram(per_key: DataFrame, col: str = "n_events", bins: int = 50) -> DataFrame:
    """Equal-width bins between the minimum and maximum, last bin closed, empty bins as 0."""
    spark = per_key.sparkSession
    span = per_key.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(col) - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int") + 1,
                F.lit(bins)))
    # span is one row.
    counts = (per_key.crossJoin(F.broadcast(span)).groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(span)
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                    (F.col("lo") + F.col("bin") * w).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def heavy_keys(per_key: DataFrame, key: str = "user_id", col: str = "n_events",
               q: float = 0.999) -> DataFrame:
    """Keys whose count lies strictly above the exact ``q`` quantile."""
    thr = F.broadcast(quantile_columns(per_key, col, {"_thr": q}))
    return per_key.crossJoin(thr).where(F.col(col) > F.col("_thr")).select(key, col)


def approx_key_quantiles(per_key: DataFrame, col: str = "n_events",
                         probs: Sequence[float] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Sketched quantiles of per-key counts, each the count of some key, and the exact number of keys."""
    named = {f"q{i}": float(p) for i, p in enumerate(probs)}
    counts = per_key.select(F.col(col).cast("double").alias("_v"))
    q = _sketch_quantiles(counts, "_v", named, [], interpolate=False)
    n = per_key.agg(F.count(F.lit(1)).alias("n_users"))
    pairs = F.array(*[F.struct(F.lit(p).alias("p"), F.col(k).alias("value")) for k, p in named.items()])
    return q.crossJoin(n).select(F.explode(pairs).alias("z"), "n_users").select("z.p", "z.value", "n_users")


def id_overlap(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct customer ids, distinct event users, their intersection and its share."""
    c = customers.select(F.col("customer_id").alias("id")).where("id IS NOT NULL").distinct()
    e = events.select(F.col("user_id").alias("id")).where("id IS NOT NULL").distinct()
    both = c.join(e, "id").agg(F.count(F.lit(1)).alias("n_both"))
    nc = c.agg(F.count(F.lit(1)).alias("n_customer_ids"))
    ne = e.agg(F.count(F.lit(1)).alias("n_event_users"))
    return (nc.crossJoin(ne).crossJoin(both)
            .select("n_customer_ids", "n_event_users", "n_both",
                    F.try_divide(F.col("n_both") * 100.0, F.col("n_event_users")).alias("pct_of_event_users")))


def time_coverage(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Earliest and latest purchase time and event time."""
    o = orders.agg(F.min("order_purchase_ts").alias("min_ts"), F.max("order_purchase_ts").alias("max_ts"))
    e = events.agg(F.min("event_time").alias("min_ts"), F.max("event_time").alias("max_ts"))
    return (o.select(F.lit("orders").alias("source"), "min_ts", "max_ts")
            .unionByName(e.select(F.lit("events").alias("source"), "min_ts", "max_ts")))


def invalid_timestamps(columns: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Values that are NULL after reading as UTC timestamps, per time column."""
    parts = []
    for table, (df, cols) in columns.items():
        typed = df.select(*[(F.try_to_timestamp(F.col(c)) if dict(df.dtypes)[c] == "string"
                             else F.col(c).cast(T.TimestampType())).alias(c) for c in cols])
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.count_if(F.col(c).isNull()).alias("n_invalid")) for c in cols])
        parts.append(typed.agg(arr.alias("a"), F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), F.explode("a").alias("x"), "n_rows")
                     .select("table_name", "x.column_name", F.col("x.n_invalid").cast("long").alias("n_invalid"),
                             F.col("n_rows").cast("long").alias("n_rows")))
    return _union(parts)


def ordered_preview(events: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows by user, then time, NULLs last (a global top-k)."""
    return (events.orderBy(F.asc_nulls_last("user_id"), F.asc_nulls_last("event_time"))
            .limit(n).select("user_id", "event_time", "event_type", "product_id", "transaction_id"))


def volume_anomalies(times: dict[str, tuple[DataFrame, str]], days: int = 28) -> DataFrame:
    """Rows per feed and UTC day, and whether a day is unusual given the ``days`` before it.

    ``times`` gives each feed's table and time column. Days without rows count
    as 0; a day is unusual outside the quartile fences of the days before it, and
    unjudged while there are fewer than ``days`` of them. The windows run over one
    row per feed and day.
    """
    counts = None
    for feed, (df, column) in times.items():
        c = df.where(F.col(column).isNotNull()).groupBy(utc_date(column).alias("feature_date")).agg(
            F.count(F.lit(1)).alias("n_rows")).withColumn("feed", F.lit(feed))
        counts = c if counts is None else counts.unionByName(c)
    order = Window.partitionBy("feed").orderBy("feature_date")
    gap_end = F.coalesce(F.date_sub(F.lead("feature_date").over(order), 1), F.col("feature_date"))
    whole = counts.withColumn("gap_end", gap_end).withColumn("day", F.explode(F.sequence("feature_date", "gap_end"))).select(
        "feed", F.col("day").alias("feature_date"), F.when(F.col("day") == F.col("feature_date"), F.col("n_rows")).otherwise(0).alias("n_rows"))
    before = order.rowsBetween(-days, -1)
    q1, q3 = (F.percentile("n_rows", F.lit(p)).over(before) for p in (0.25, 0.75))
    judged = whole.select("*", F.count(F.lit(1)).over(before).alias("n_before"), q1.alias("q1"), q3.alias("q3"))
    fence = lambda side: F.when(F.col("n_before") == days, side)
    return judged.select(
        "feed", "feature_date", "n_rows", fence(F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("low"),
        fence(F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("high")).withColumn(
        "is_anomaly", (F.col("n_rows") < F.col("low")) | (F.col("n_rows") > F.col("high")))


def reconcile_ids(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``id`` and one flag per source: whether the id occurs in that table and column.

    Each source sends every id once, however often it occurs.
    """
    known = None
    for flag, (df, column) in sources.items():
        ids = distinct_keys(df, column).select(F.col(column).alias("id"), *[F.lit(f == flag).alias(f) for f in sources])
        known = ids if known is None else known.unionByName(ids)
    return known.where("id IS NOT NULL").groupBy("id").agg(*[F.bool_or(f).alias(f) for f in sources])
