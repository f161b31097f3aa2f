"""The audit report over a small shop made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from holdfast.functions.columns import one_row_per_key
from holdfast.plans.audit import RAW_FEEDS, data_audit_report
from holdfast.schemas import RAW_SCHEMAS

VALUES = {"string": "a", "timestamp": dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc), "date": dt.date(2024, 5, 1),
          "decimal": Decimal(3), "double": 3.0}


def test_the_report_cleans_each_feed_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for feed in RAW_FEEDS:
        row = tuple(VALUES.get(f.dataType.typeName(), 1) for f in RAW_SCHEMAS[feed])
        spark.createDataFrame([row, row], RAW_SCHEMAS[feed]).write.parquet(f"{folder}/{feed}.parquet")
    report = data_audit_report(spark, folder)
    assert any("/clean/orders/" in file for file in report.inputFiles())
    rows = {r.table_name: r.value for r in report.where("section = 'table_shape' AND metric = 'row_count'").collect()}
    assert rows == {"orders": 1, "order_items": 1, "customers": 1, "products": 1, "reviews": 1, "payments": 2, "events": 2}


def test_values_are_moved_once_to_find_a_keys_first_row(spark):
    rows = spark.createDataFrame([(1, "b", None), (1, "a", None), (1, "a", 2), (None, None, 3)], "id int, v string, w int")
    found = one_row_per_key(rows, ["id"])
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "a", 2), (None, None, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("_v_v, v#") == 1 and ", row, " not in plan
