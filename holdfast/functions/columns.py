"""Small column helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored and exact to the microsecond.

    One hour early gives -1, unlike ``datediff`` which compares dates.
    """
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_DAY)).cast("long")


def nulls_last_key(cols: Sequence[str]) -> Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last.

    Each column is preceded by its NULL flag, so a NULL sorts after every
    value; strings compare by UTF-8 bytes, which is code point order.
    """
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}")]
    return F.struct(*parts)


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key: the one that sorts first on the other columns.

    The remaining columns order ascending in table order, NULLs last. This is
    a grouped ``min`` over a struct, so duplicates collapse in the map-side
    partial aggregate before the shuffle and a hot key never lands whole in
    one task. NULL keys form a group of their own.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    # The sort key holds every value, so the row is read back from it and moved only once.
    return (df.groupBy(*keys).agg(F.min(nulls_last_key(rest)).alias("_best"))
            .select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in rest]))
