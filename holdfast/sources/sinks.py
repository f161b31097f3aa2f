"""Writers of stored tables: replace, append, insert-if-absent, update, layouts.

Stored tables are Parquet folders below the shared store. Parquet has no
in-place update, so every change that must not disturb readers is written
to a new folder, and a small pointer file names the current one ("write,
then switch"). Library code only ever removes what it wrote itself.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from holdfast.functions.columns import one_row_per_key
from holdfast.functions.ranking import row_numbers


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet.

    ``overwrite`` replaces rows and schema, ``append`` adds rows, ``ignore``
    keeps an existing table (materialise once) and ``error`` (the default)
    fails on one. With ``partition_by`` the overwrite is dynamic: it replaces
    only the partitions present in ``df`` (one load batch, one run, one
    month), which makes a rerun of that batch or run idempotent.
    """
    writer = df.write.mode("errorifexists" if mode == "error" else mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` at ``path`` unless a finished table is already there; return the stored table.

    A table counts once its version pointer is written, which happens after
    the last row. What a failed write left behind is never read.
    """
    stored = current(df.sparkSession, path)
    return replace(df, path) if stored is None else stored


def mark_finished(spark: SparkSession, path: str) -> None:
    """Record that the load of the folder ``path`` has run to its end."""
    spark.range(1).coalesce(1).write.mode("append").json(f"{path}/_finished")


def is_finished(spark: SparkSession, path: str) -> bool:
    """True when a load of the folder ``path`` has run to its end."""
    try:
        return bool(spark.read.schema("id long").json(f"{path}/_finished").take(1))
    except AnalysisException:
        return False


def replace(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the current version of the table at ``path``; read it back.

    The rows go to a fresh version folder, and only then is a pointer row
    appended to ``_versions``; readers take the newest pointer. Appends are
    committed atomically, so a reader sees either the old or the new
    version, never a half-written one, and ``df`` may itself read the table
    it replaces.
    """
    spark = df.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    location = f"{path}/v={version}"
    df.write.mode("errorifexists").parquet(location)
    spark.createDataFrame([(version, location)], "version string, location string") \
        .coalesce(1).write.mode("append").json(f"{path}/_versions")
    return spark.read.parquet(location)


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version written by ``replace``, or None."""
    try:
        row = (spark.read.schema("version string, location string").json(f"{path}/_versions")
               .orderBy(F.desc("version")).first())
    except AnalysisException:
        return None
    return spark.read.parquet(row["location"]) if row else None


def insert_new(target_path: str, batch: DataFrame, keys: Sequence[str]) -> int:
    """Append the rows of ``batch`` whose key the stored table lacks.

    Existing rows win, and within the batch one row per key survives (the
    one that sorts first on its other columns), so a rerun adds nothing.
    Returns the number of rows appended, from the row counts in the files' footers.
    """
    spark = batch.sparkSession
    fresh = one_row_per_key(batch, keys)
    before = 0
    if table_exists(spark, target_path):
        before = spark.read.parquet(target_path).count()
        existing = spark.read.parquet(target_path).select(*keys)
        fresh = fresh.join(existing, [fresh[k].eqNullSafe(existing[k]) for k in keys], "left_anti")
    fresh.select(*batch.columns).write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path).count() - before


def update_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                  columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """Overwrite ``columns`` of matching target rows with the updates' values.

    Only rows that match a key and satisfy ``where`` (a condition on the
    target's columns) change; they take the update's values, NULLs
    included. Rows are never inserted. ``updates`` must hold one row per key.
    """
    u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in columns],
                       F.lit(True).alias("_u_hit"))
    joined = target.join(u, list(keys), "left")
    hit = F.coalesce(F.col("_u_hit"), F.lit(False))
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    return joined.select(*[
        (F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c)
         if c in columns else F.col(c))
        for c in target.columns])


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` as a view (not materialised)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def with_row_ids(df: DataFrame, order: Sequence[Column], id_col: str, start: int,
                 created_col: str | None = None, now: Column | None = None) -> DataFrame:
    """Surrogate ids ``start, start+1, ...`` in ``order``, and an optional creation time.

    Numbering is distributed (see ``functions.ranking``), never a
    single-task window.
    """
    out = row_numbers(df, order, name=id_col, start=start)
    if created_col:
        out = out.withColumn(created_col, now if now is not None else F.current_timestamp())
    return out


def next_id(spark: SparkSession, path: str, id_col: str) -> int:
    """One more than the largest id stored at ``path`` (1 for a new table)."""
    if not table_exists(spark, path):
        return 1
    top = spark.read.parquet(path).agg(F.max(id_col)).first()[0]
    return int(top or 0) + 1


# Timestamps in CSV files keep microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def new_version(path: str) -> str:
    """A fresh, time-ordered version folder below ``path``."""
    return f"{path}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def export_csv(df: DataFrame, path: str, order: Sequence[Column]) -> str:
    """Write CSV part files with a header, globally ordered across files.

    ``orderBy`` range-partitions the rows, so part 0 holds the earliest
    rows and each part file is sorted; no single-file coalesce. Each export
    goes to a new version folder below ``path``, which is returned.
    """
    location = new_version(path)
    (df.orderBy(*order).write.mode("errorifexists").option("header", True)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(location))
    return location


# Files that a task may hold open while it writes rows that are in order already.
OPEN_MONTHS = 240


def _write_months(df: DataFrame, path: str, mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` by its column ``month``, keeping the order of its rows.

    Spark would sort all rows by month once more. With a file open for each month
    of a task it needn't, and tasks here hold one month, or several small ones.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, str(OPEN_MONTHS))
    try:
        df.write.mode(mode).options(**options).partitionBy("month").parquet(path)
    finally:
        conf.set(key, before)


def write_time_partitioned(df: DataFrame, path: str, date_col: str, cluster_by: str,
                           mode: str = "errorifexists", expand: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Lay a table out by month of ``date_col``, rows sorted by key and date in files.

    Rows are rebalanced by month: each task writes into one month folder,
    adaptive execution splits a busy month over several tasks and merges
    small ones, and no sampling pass over the input is needed. Within files
    rows are sorted by key and date. A filter on the month prunes folders,
    and min/max statistics on the sorted key let readers skip row groups.

    Where a row of ``df`` stands for several rows of one month, ``expand`` makes
    those, in order, once the rows of ``df`` are dealt and sorted. They keep the
    column ``month``.
    """
    out = (df.withColumn("month", F.date_format(date_col, "yyyy-MM"))
           .hint("rebalance", "month")
           .sortWithinPartitions("month", cluster_by, date_col))
    if expand:
        out = expand(out)
    _write_months(out, path, mode)


def check_contract(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """Rows breaking the key or NOT NULL rules: (key, violation).

    One row per offending row and rule: ``null_<column>`` for each required
    column that is NULL, and ``duplicate_key`` for every row whose key occurs
    more than once. Key counts come from a grouped aggregate joined back, so a
    hot key is pre-aggregated instead of windowed in one task.
    """
    dup_keys = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select(F.col(key).alias("_dup_key"), F.lit(True).alias("_dup")))
    flagged = df.join(dup_keys, F.col(key).eqNullSafe(F.col("_dup_key")), "left")
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in required]
    checks.append(F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit("duplicate_key")))
    return (flagged.select(F.col(key), F.explode(F.array(*checks)).alias("violation"))
            .where(F.col("violation").isNotNull()))


def _manifest_path(path: str) -> str:
    return f"{path}/_manifests"


def month_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Current (month, location) rows of a month-partitioned table.

    A table laid out by ``write_time_partitioned`` starts with every month
    in its own folder; ``compact_cold`` later moves months to new locations.
    Manifests are appended with a version, and the newest version wins.
    """
    try:
        versions = spark.read.schema("version string, month string, location string") \
            .json(_manifest_path(path))
        latest = versions.agg(F.max("version").alias("version"))
        found = versions.join(latest, "version").select("month", "location")
        if found.take(1):
            return found
    except AnalysisException:
        pass
    months = spark.read.parquet(path).select("month").distinct()
    return months.select("month", F.lit(path).alias("location"))


def read_months(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """Read a month-partitioned table through its manifest, optionally only some months.

    Only the folders of the wanted months are listed and read.
    """
    entries = month_manifest(spark, path)
    if months is not None:
        entries = entries.where(F.col("month").isin(list(months)))
    frames = []
    for loc, rows in _group_rows(entries.collect()).items():
        dirs = [f"{loc}/month={m}" for m in rows]
        frames.append(spark.read.option("basePath", loc).parquet(*dirs))
    if not frames:
        return spark.read.parquet(path).limit(0)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _group_rows(rows) -> dict[str, list[str]]:
    grouped: dict[str, list[str]] = {}
    for r in rows:
        grouped.setdefault(r["location"], []).append(r["month"])
    return grouped


def compact_cold(spark: SparkSession, path: str, as_of, cluster_by: str, date_col: str,
                 days: int = 30) -> DataFrame:
    """Rewrite months that ended ``days`` before ``as_of`` clustered and compressed.

    Cold months are written, sorted by ``cluster_by`` and ``date_col`` with
    zstd, to a new folder; a new manifest version then points those months
    there while newer months keep their files. Months compacted before stay
    where they are. Nothing that a reader may be using is overwritten. Returns
    the current manifest.
    """
    entries = month_manifest(spark, path)
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    month_end = F.last_day(F.to_date(F.concat(F.col("month"), F.lit("-01"))))
    compacted = F.col("location").startswith(f"{path}/_compacted/")
    cold = [r["month"] for r in entries.where((month_end < cutoff) & ~compacted).select("month").collect()]
    if not cold:
        return entries
    location = new_version(f"{path}/_compacted")
    version = location.rsplit("v=", 1)[1]
    data = read_months(spark, path, cold)
    (data.hint("rebalance", "month").sortWithinPartitions("month", cluster_by, date_col)
     .write.option("compression", "zstd").partitionBy("month").parquet(location))
    cold_set = set(cold)
    moved = entries.select("month", F.when(F.col("month").isin(list(cold_set)), F.lit(location))
                           .otherwise(F.col("location")).alias("location"))
    manifest = moved.select(F.lit(version).alias("version"), "month", "location")
    manifest.coalesce(1).write.mode("append").json(_manifest_path(path))
    return manifest


def write_month_layout(df: DataFrame, path: str, date_col: str, cluster_by: str,
                       expand: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Store ``df`` month-partitioned in a new version folder and make it current (see ``write_time_partitioned``).

    A new manifest version then points every month at the new folder; earlier
    versions stay untouched for readers that still use them. Returns the
    manifest.
    """
    spark = df.sparkSession
    location = new_version(path)
    write_time_partitioned(df, location, date_col, cluster_by, expand=expand)
    months = spark.read.parquet(location).select("month").distinct()
    version = location.rsplit("v=", 1)[1]
    manifest = months.select(F.lit(version).alias("version"), "month", F.lit(location).alias("location"))
    manifest.coalesce(1).write.mode("append").json(_manifest_path(path))
    return manifest


def has_layout(spark: SparkSession, path: str) -> bool:
    """True when a month layout with a manifest exists at ``path``."""
    try:
        return bool(spark.read.schema("version string, month string, location string")
                    .json(_manifest_path(path)).take(1))
    except AnalysisException:
        return False
