"""Stored tables bucketed by their key, so that new rows find their match without moving the old ones.

A batch is compared with the stored keys bucket by bucket: only the batch is
shuffled. Tables lie below a path of the caller's and are registered in the
session's catalog when they are first used, so a later session finds them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from holdfast.functions.columns import one_row_per_key


def _layout(spark: SparkSession, path: str) -> Row | None:
    """The number of buckets, keys and columns of the table at ``path``."""
    try:
        return spark.read.schema("buckets int, keys array<string>, columns string").json(f"{path}_layout").first()
    except AnalysisException:
        return None


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None."""
    name = "bucketed_" + hashlib.md5(path.encode()).hexdigest()
    if not spark.catalog.tableExists(name):
        spec = _layout(spark, path)
        if spec is None:
            return None
        keys, location = ", ".join(map(_quoted, spec["keys"])), path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({spec['columns']}) USING parquet "
                  f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {spec['buckets']} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def create(batch: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """An empty table at ``path`` for rows like ``batch``, in ``buckets`` by ``keys`` (default: one per shuffle partition)."""
    spark = batch.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in batch.schema)
    spark.createDataFrame([(buckets, list(keys), columns)], "buckets int, keys array<string>, columns string") \
        .coalesce(1).write.mode("errorifexists").json(f"{path}_layout")
    return stored(spark, path)


def unknown_rows(batch: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """One row of ``batch`` for each key that the table at ``path`` lacks; NULL keys are equal to each other.

    The batch is dealt into as many parts as the table has buckets, whatever the
    session's own number of partitions, or Spark would rather move the table. It is
    reduced before that, so a key with very many rows doesn't burden one part, and
    once more after it, which keeps the join behind the dealing.
    """
    spark = batch.sparkSession
    fresh = one_row_per_key(one_row_per_key(batch, keys).repartition(_layout(spark, path)["buckets"], *keys), keys)
    known = stored(spark, path).select(*keys)
    whole = F.lit(True)
    for key in keys:
        whole &= F.col(key).isNotNull()
    # Equality on the bare keys lets Spark use the buckets; the few rows with a NULL in their key go apart.
    partial = fresh.where(~whole)
    known_partial = known.where(~whole)
    partial = partial.join(known_partial, [partial[k].eqNullSafe(known_partial[k]) for k in keys], "left_anti")
    return fresh.where(whole).join(known, list(keys), "left_anti").unionByName(partial)


def insert_new(batch: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Append the rows of ``batch`` whose key the table at ``path`` lacks; returns the table.

    Stored rows win. Within the batch one row per key survives, the one that
    sorts first on its other columns. So a batch that comes again adds nothing.
    """
    spark = batch.sparkSession
    table = stored(spark, path)
    if table is None:
        table = create(batch, path, keys, buckets)
    name = "bucketed_" + hashlib.md5(path.encode()).hexdigest()
    unknown_rows(batch, path, keys).select(*table.columns).write.insertInto(name)
    return spark.table(name)
