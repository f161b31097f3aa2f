"""Forward churn labels, models over time, the action log's cycle and the audit report.

Rows with invented dates, scores and outcomes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from holdfast.operators import labels
from holdfast.operators.features import month_end_features
from holdfast.plans import audit, retention
from holdfast.schemas import RAW_SCHEMAS
from holdfast.sources import sinks
from holdfast.streaming import events as stream


def test_customers_who_never_return_stay_in_as_churned(spark):
    day = dt.date.fromisoformat
    # "once" buys once and never returns, "back" returns within 60 days, "late" only looks around.
    daily = spark.createDataFrame(
        [("once", day("2024-01-10"), 1, 5.0), ("back", day("2024-01-31"), 1, 5.0), ("back", day("2024-03-20"), 1, 7.0),
         ("late", day("2024-02-15"), 0, 0.0)],
        "customer_id string, feature_date date, daily_orders long, daily_gmv double") \
        .withColumns({"daily_views": F.lit(1), "daily_events_total": F.lit(1)})
    obs = spark.createDataFrame([(day("2024-04-30"),)], "obs_end date")
    found = labels.forward_churn_labels(daily, obs)
    got = {(r[0], r[1].month): tuple(r[2:]) for r in found.collect()}
    assert got == {("once", 1): (1, 1, 1), ("once", 2): (1, 1, None), ("once", 3): (1, None, None),
                   ("back", 1): (1, 0, 0), ("back", 2): (0, 0, None), ("back", 3): (1, None, None),
                   ("late", 2): (1, 1, None), ("late", 3): (1, None, None)}
    rows = {(r["customer_id"], r["snapshot_date"].month): (r["recency_days"], r["f_30"], r["m_90"])
            for r in month_end_features(daily, found).collect()}
    assert rows["once", 1] == (21, 1, 5) and rows["once", 3] == (81, 0, 5)
    assert rows["back", 3] == (11, 1, 12) and rows["late", 3] == (999, 0, 0)


def _snapshots(spark, label_of):
    """Twenty customers at each of ten month ends; ``label_of`` gives month number and customer a label."""
    rows = [(f"c{i}", dt.date(2024, m + 1, 1) - dt.timedelta(days=1), 100 * label_of(m, i) + i, label_of(m, i))
            for m in range(1, 11) for i in range(20)]
    df = spark.createDataFrame(rows, "customer_id string, feature_date date, recency_days int, churn_forward int")
    return df.withColumns({c: F.lit(0) for c in ("f_30", "m_30", "views_30", "events_30", "f_90", "m_90", "views_90",
                                                 "events_90")})


@pytest.fixture
def shop_copy(data_root):
    """A folder of links to the smallest tables, so that a test can put another feed in place."""
    folder, source = tempfile.mkdtemp(prefix="run-", dir="/tmp"), os.path.join(data_root, "sf0.001")
    for name in RAW_SCHEMAS:
        if name != "action_outcomes":
            os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_retention_cycle_keeps_one_log(spark, data_root, shop_copy):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "action_outcomes.parquet"))
    feed.write.parquet(f"{shop_copy}/action_outcomes.parquet")
    old = spark.read.parquet(f"{shop_copy}/retention_log.parquet")
    first = retention.retention_action_cycle(spark, shop_copy)
    new = first.join(old, "intervention_id", "left_anti")
    n_new = new.count()
    assert n_new > 0 and first.count() == old.count() + n_new
    assert new.where("outcome_ts IS NOT NULL").isEmpty()
    again = retention.retention_action_cycle(spark, shop_copy)
    assert again.exceptAll(first).isEmpty() and again.count() == first.count()
    assert retention.generate_interventions(spark, shop_copy).count() == n_new
    assert retention.record_intervention_outcomes(spark, shop_copy).count() == old.count()
    # A later feed, made up here, reports the new actions.
    later = new.select("intervention_id", F.lit(True).alias("responded"), F.lit(False).alias("converted_14d"),
                       F.lit(0).cast("decimal(18,2)").alias("revenue_14d"), F.col("action_ts").alias("outcome_ts"),
                       F.lit("test").alias("outcome_source"))
    later.write.mode("append").parquet(f"{shop_copy}/action_outcomes.parquet")
    spark.catalog.refreshByPath(shop_copy)
    closed = retention.retention_action_cycle(spark, shop_copy)
    assert closed.count() == first.count() and closed.where("outcome_source = 'test'").count() == n_new


def test_daily_counts_hold_rows_however_late(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = 86_400_000
    for number, days in enumerate([[100, 100, 130], [131], [100, 5]]):  # the last delivery is months late
        rows = [(d * day, "v", "view", "p", None) for d in days]
        spark.createDataFrame(rows, RAW_SCHEMAS["web_events"]).write.parquet(f"{folder}/src/{number}")
        stream.stream_daily_counts(spark, f"{folder}/src/*", f"{folder}/sink", f"{folder}/progress")
    got = stream.latest_rows(spark, f"{folder}/sink").collect()
    assert {(r["feature_date"] - dt.date(1970, 1, 1)).days: r["daily_views"] for r in got} == {5: 1, 100: 3, 130: 1, 131: 1}


def test_write_once_ignores_what_a_failed_write_left(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/table"
    spark.range(2).write.parquet(f"{path}/v=half")  # rows without a version pointer
    assert sinks.write_once(spark.range(5), path).count() == 5
    assert sinks.write_once(spark.range(9), path).count() == 5


def test_audit_report_has_all_sections_and_types(spark, data_root):
    report = audit.data_audit_report(spark, os.path.join(data_root, "sf0.001")).cache()
    sections = {r[0] for r in report.select("section").distinct().collect()}
    assert {"time_coverage", "heavy_users", "price_outliers", "key_violations", "table_shape"} <= sections
    types = report.where("section = 'table_shape' AND text IS NOT NULL")
    assert types.where("column_name = 'customer_zip_code_prefix'").first()["text"] == "string"
    report.unpersist()
