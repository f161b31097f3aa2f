"""Sessions, as-of joins and the jobs built on them, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from holdfast.operators import audit, clean
from holdfast.operators.asof import as_of_join
from holdfast.operators.risk import churn_risks
from holdfast.operators.sessions import visitor_sessions

START = dt.datetime(2024, 3, 1, 23, 50, tzinfo=dt.timezone.utc)


def test_a_pause_of_exactly_the_limit_keeps_the_session(spark):
    minutes = [("a", 0), ("a", 30), ("a", 30), ("a", 60), ("a", 90.0001), ("b", 10), ("b", 200), (None, 5), ("c", None)]
    rows = [(None if m is None else START + dt.timedelta(minutes=m), user, "view", f"p{n % 2}", None if n % 3 else f"t{n}")
            for n, (user, m) in enumerate(minutes)]
    events = spark.createDataFrame(rows, "event_time timestamp, user_id string, event_type string, product_id string, transaction_id string")
    found = visitor_sessions(events).withColumn("length", F.unix_micros("session_end") - F.unix_micros("session_start"))
    assert sorted((r.user_id, r.length // 60_000_000, r.n_events, r.n_products, r.n_orders) for r in found.collect()) == [
        ("a", 0, 1, 1, 0), ("a", 60, 4, 2, 2), ("b", 0, 1, 1, 0), ("b", 0, 1, 1, 1)]


def test_sessions_over_midnight_against_a_search(spark):
    """Many short and long pauses; a session may last for days. Ids are counted without a copy of every event."""
    rng, rows = random.Random(6), []
    for user in "abcdef":
        minute = 0
        for _ in range(300):
            minute += rng.choice([1, 12, 29, 30, 31, 400]) if user < "d" else rng.choice([20, 30])
            rows.append((START + dt.timedelta(minutes=minute), user, "view", rng.choice(["p1", "p2", "p3", None]),
                         rng.choice([None, None, f"t{rng.randrange(9)}"])))
    expected = []
    for user in "abcdef":
        session = []
        for row in [r for r in rows if r[1] == user] + [None]:
            if session and (row is None or row[0] - session[-1][0] > dt.timedelta(minutes=30)):
                ids = [len({r[i] for r in session} - {None}) for i in (3, 4)]
                expected.append((user, session[0][0].timestamp(), session[-1][0].timestamp(), len(session), *ids))
                session = []
            session.append(row)
    events = spark.createDataFrame(rows, "event_time timestamp, user_id string, event_type string, product_id string, transaction_id string")
    found = visitor_sessions(events)
    seconds = [(F.unix_micros(c) / 1e6).alias(c) for c in ("session_start", "session_end")]
    assert sorted(tuple(r) for r in found.select("user_id", *seconds, "n_events", "n_products", "n_orders").collect()) == expected
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("block", [None, "hour", "month"])
def test_as_of_join_against_a_search(spark, block):
    rng = random.Random(4)
    at = lambda: START + dt.timedelta(minutes=rng.randrange(50_000))
    left = [(n, rng.choice(["a", "b", "c", None]), at() if n else None) for n in range(200)]
    right = [(rng.choice(["a", "b", None]), at(), n) for n in range(60)]
    found = as_of_join(spark.createDataFrame(left, "n int, k string, t timestamp"),
                       spark.createDataFrame(right, "k string, t timestamp, v int"), ["k"], "t", block)
    for n, key, time in left:
        before = [(t, v) for k, t, v in right if k == key and key and time and t <= time]
        left[n] = (n, max(before)[1] if before else None)
    assert sorted(tuple(r) for r in found.select("n", "v").collect()) == left


def test_forecast_risks_fall_with_the_horizon(spark):
    rng, first = random.Random(5), dt.date(2024, 1, 1)
    rows = [(f"c{c}", first + dt.timedelta(days=d), int(rng.random() < 0.3), 1) for c in range(60) for d in sorted(rng.sample(range(330), 8))]
    daily = spark.createDataFrame(rows, "customer_id string, feature_date date, daily_orders long, daily_events_total long")
    obs = daily.agg(F.max("feature_date").alias("obs_end"))
    end = obs.first()[0]
    found = churn_risks(daily, obs).collect()
    assert {r.feature_date for r in found} == {end, end - dt.timedelta(days=90)}
    for r in found:
        assert 0 <= r.risk_90d <= r.risk_60d <= r.risk_30d <= 1
        later = [d for c, d, n, _ in rows if c == r.customer_id and n and d > r.feature_date]
        expected = [int(not any(d <= r.feature_date + dt.timedelta(days=h) for d in later)) for h in (30, 60, 90)]
        assert [r.churned_30d, r.churned_60d, r.churned_90d] == (expected if r.feature_date < end else [None] * 3)
    assert churn_risks(daily.limit(0), daily.limit(0).agg(F.max("feature_date").alias("obs_end"))).count() == 0


def test_ids_compare_exactly(spark):
    left = spark.createDataFrame([("a",), ("a",), ("",), (None,), ("A ",)], "x string")
    right = spark.createDataFrame([("a",), ("A",)], "y string")
    assert sorted(r.x or "-" for r in clean.distinct_keys(left, "x").collect()) == ["-", "-", "A ", "a"]
    found = audit.reconcile_ids({"one": (left, "x"), "two": (right, "y")}).collect()
    assert sorted(map(tuple, found)) == [("", True, False), ("A", False, True), ("A ", True, False), ("a", True, True)]
