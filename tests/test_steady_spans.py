"""Trailing sums over spans of equal days, and what is built from them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from holdfast.operators import features

DAILY = ("customer_id string, feature_date date, daily_orders long, daily_gmv decimal(18,2), daily_views long, "
         "daily_carts long, daily_purchases long, daily_events_total long")
START = dt.date(2020, 1, 1)


def _daily(spark, days):
    return spark.createDataFrame([("c", START + dt.timedelta(d), o, Decimal(o), 1, 0, 0, 1) for d, o in days], DAILY)


def test_quiet_years_need_few_spans(spark):
    days = {0: 2, 3: 0, 5: 1, 2000: 0}
    spans = features.panel_spans(_daily(spark, days.items()))
    assert spans.count() <= 5 * len(days)
    panel = features.panel_days(spans).orderBy("feature_date").collect()
    assert [(r.feature_date - START).days for r in panel] == list(range(2001))
    for d, r in enumerate(panel):
        assert (r.daily_orders, r.daily_views) == (days.get(d, 0), int(d in days))
        assert r.recency_days == (d - 5 if d >= 5 else d)
        for n in features.PANEL_WINDOWS:
            near = [x for x in days if d - n < x <= d]
            assert (r[f"f_{n}"], r[f"m_{n}"], r[f"views_{n}"]) == (sum(days[x] for x in near),) * 2 + (len(near),)


def test_spans_split_by_month_make_the_same_days(spark):
    spans = features.panel_spans(_daily(spark, [(0, 1), (40, 0), (41, 2), (200, 1)]))
    parts = features.split_by_month(spans)
    assert parts.where(F.trunc("_from", "month") != F.trunc("_to", "month")).isEmpty()
    assert sorted(features.panel_days(parts).collect()) == sorted(features.panel_days(spans).collect())


def test_days_without_activity_only_add_to_the_totals(spark):
    rows = [("c", START + dt.timedelta(d), v, a) for d, v, a in ((0, 5, None), (2, 1, True), (4, 1, True), (9, 7, None))]
    daily = spark.createDataFrame([*rows, ("idle", START, 3, None)], "customer_id string, feature_date date, v long, a boolean")
    spans = features.steady_spans(daily, {"v_3": ("v", 3)}, active=F.col("a"))
    got = features.each_day(spans).orderBy("feature_date").collect()
    assert [((r.feature_date - START).days, r.v_3) for r in got] == [(2, 6), (3, 1), (4, 2)]
