"""Model fits against small direct solutions, visitor recommendations, CSV order feeds and risk alerts.

All rows, texts and scores are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import lifetime
from holdfast.schemas import RAW_SCHEMAS
from holdfast.streaming import events as stream


def test_expected_spend_uses_the_past_only(spark):
    end = dt.date(2024, 12, 31)
    day = lambda back: end - dt.timedelta(days=back)
    rows = [(f"c{i}", day(back), 1, 10.0) for i in range(40) for back in (400, 350, 300, 120, 30)]
    rows += [("lapsed", day(400), 1, 99.0), ("new", day(5), 0, 0.0)]
    daily = spark.createDataFrame(rows, "customer_id string, feature_date date, daily_orders long, daily_gmv double")
    obs = spark.createDataFrame([(end,)], "obs_end date")
    found = {(r.customer_id, r.feature_date): r for r in lifetime.expected_spend(daily, obs, support=5).collect()}
    assert len(found) == 41 * 2 + 1 and ("new", day(90)) not in found
    assert found["c1", day(90)].actual == 10 and found["lapsed", day(90)].actual == 0
    assert all(r.actual is None for (_, date), r in found.items() if date == end)
    assert all(0 <= r.low <= r.expected <= r.high for r in found.values())
    assert found["c1", end].expected > found["lapsed", end].expected
    changed = daily.withColumn("daily_gmv", F.when(F.col("feature_date") > day(90), 1000.0).otherwise(F.col("daily_gmv")))
    again = {(r.customer_id, r.feature_date): r for r in lifetime.expected_spend(changed, obs, support=5).collect()}
    assert all(again[k].expected == r.expected and again[k].high == r.high for k, r in found.items() if k[1] == day(90))


def test_risk_alerts_over_several_deliveries(spark, tmp_path):
    source, sink, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    at = lambda day, hour: int(dt.datetime(2024, 11, day, hour, tzinfo=dt.timezone.utc).timestamp()) * 1000
    date = lambda day: dt.date(2024, 11, day)
    scores = spark.createDataFrame(
        [("a", date(5), 0.9), ("a", date(5), 0.7), ("a", date(5), None), ("a", date(10), 0.2), ("a", date(20), 0.5),
         ("b", date(5), None), ("b", date(6), float("nan")), (None, date(5), 1.0)],
        "customer_id string, feature_date date, churn_probability_90d double")
    deliveries = [[("a", at(7, 5)), ("a", at(5, 23)), ("b", at(9, 1)), ("c", at(9, 1))],
                  [("a", at(10, 23)), ("a", at(6, 0)), ("a", at(11, 0)), (None, at(9, 1)), ("a", None)],
                  [("a", at(21, 3)), ("a", at(7, 5))]]
    for rows in deliveries:
        spark.createDataFrame([(t, v, "view", "p", None) for v, t in rows], RAW_SCHEMAS["web_events"]) \
            .coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # the second run finds nothing new
            stream.stream_risk_alerts(spark, source, scores, sink, progress)
    found = stream.latest_rows(spark, sink, stream.ALERT_SCHEMA).withColumn("ms", F.unix_millis("first_event_time")).collect()
    assert {(r.customer_id, r.feature_date, r.churn_probability_90d, r.ms, r.n_events) for r in found} == {
        ("a", date(5), 0.7, at(6, 0), 4), ("a", date(20), 0.5, at(21, 3), 1)}
