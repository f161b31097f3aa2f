"""Typed reads of the raw feeds and of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet",
             limit: int | None = None) -> DataFrame:
    """Read one raw feed with its declared schema.

    ``fmt`` may be ``parquet``, ``csv`` (with a header row) or ``json``; the
    schema is the same in every case, so CSV zip prefixes keep their leading
    zeros. ``limit`` returns an arbitrary subset for a quick look.
    """
    schema = RAW_SCHEMAS[table]
    reader = spark.read.schema(schema)
    path = f"{data_dir.rstrip('/')}/{table}.{fmt}"
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "csv":
        df = reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    elif fmt == "json":
        df = reader.option("multiLine", False).json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    df = df.select(*schema.fieldNames())
    return df.limit(limit) if limit is not None else df


def read_csv_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The records of a raw feed's CSV files below ``path`` as text, one column for each declared one.

    Quoted values may hold commas, doubled quotes and line breaks. An empty
    field is NULL, a quoted empty one is empty text.
    """
    columns = ", ".join(f"{c} string" for c in RAW_SCHEMAS[table].fieldNames())
    return (spark.read.schema(columns).option("header", True).option("multiLine", True).option("escape", '"')
            .option("lineSep", "\n").option("nullValue", "\0").csv(path))  # else quoted empty text is NULL too


def run_sql(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run parameterised SQL over registered views (``:name`` markers)."""
    return spark.sql(sql, args=args or None)
