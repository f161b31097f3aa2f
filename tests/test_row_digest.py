"""Repeated rows are counted by digest."""

from __future__ import annotations

import datetime as dt

from holdfast.operators import audit


def test_rows_are_told_apart_by_digest(spark):
    hour = [dt.datetime(2024, 11, 3, h, 30, tzinfo=dt.timezone.utc) for h in (5, 6)]  # both 01:30 in New York
    rows = [("a", None, hour[0]), (None, "a", hour[0]), ("a", "", hour[0]), ("a", None, hour[1]), ("a", None, hour[0])]
    table = spark.createDataFrame(rows, "x string, y string, t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = audit.duplicate_rows({"t": table})
        assert [tuple(r) for r in found.collect()] == [("t", 5, 4, 1)]
        keys = [part for part in found._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning" in part]
        assert keys and not any("x#" in part for part in keys)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
