"""Hand-worked boundary cases over small tables the tests build.

Every id, date and amount below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from holdfast.operators import audit, interventions as iv
from holdfast.plans import customers, storage
from holdfast.plans.common import ShopData
from holdfast.schemas import RAW_SCHEMAS
from holdfast.sources import sinks


def _ts(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=dt.timezone.utc)


def _write_raw(spark, folder: str, table: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).write.mode("overwrite").parquet(
        os.path.join(folder, f"{table}.parquet"))


@pytest.fixture(scope="module")
def shop(spark):
    """Nine customers A..I whose activity pins each boundary of the panel and segments."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders, payments = [], []

    def order(oid, cust, day, status="delivered", pays=()):
        orders.append((oid, cust, status, _ts(day), None, None, None, _ts(day)))
        for i, amount in enumerate(pays, 1):
            payments.append((oid, i, "credit_card", 1, Decimal(str(amount))))

    order("a1", "A", "2024-06-10", pays=[100])
    order("a2", "A", "2024-06-20", pays=[100])
    order("a3", "A", "2024-06-30", pays=[60, 40])
    order("b1", "B", "2024-06-01", pays=[50])
    order("b2", "B", "2024-06-25")
    order("c1", "C", "2024-06-15", pays=[80])
    order("c2", "C", "2024-06-28", status=None, pays=[5])
    order("c3", "C", "2024-06-29", status="canceled", pays=[5])
    order("d1", "D", "2024-05-31", pays=[70])
    order("e1", "E", "2024-04-01", pays=[20])
    order("f1", "F", "2024-03-31", pays=[20])
    order("h1", "H", "2024-07-02", pays=[10])
    order("i1", "I", "2021-10-05", pays=[10])

    def ms(day):
        return int(_ts(day).timestamp() * 1000)

    events = [(ms("2024-06-30"), "E", "view", "p1", None),
              (ms("2024-06-28"), "G", "view", "p1", None),
              (ms("2024-06-30"), "G", "cart", "p2", None)]
    _write_raw(spark, folder, "shop_orders", orders)
    _write_raw(spark, folder, "order_payments", payments)
    _write_raw(spark, folder, "web_events", events)
    return folder


EXPECTED = {
    # customer: (panel rows, recency, f_30, m_30, segment, churn 30/60/90)
    "A": (21, 0, 3, 300, "Champion", (0, 0, 0)),
    "B": (25, 5, 2, 50, "Loyal", (0, 0, 0)),
    "C": (1, 15, 1, 80, "Recent", (0, 0, 0)),
    "D": (1, 30, 0, 0, "Low Value", (0, 0, 0)),
    "E": (91, 90, 0, 0, "Low Value", (1, 1, 0)),
    "F": (1, 91, 0, 0, "Low Value", (1, 1, 1)),
    "G": (3, 999, 0, 0, "Never Purchased", (1, 1, 1)),
    "H": (1, -2, 1, 10, "Recent", (0, 0, 0)),
    "I": (1, 999, 0, 0, "Never Purchased", (1, 1, 1)),
}


def test_panel_rows_per_customer(spark, shop):
    panel = ShopData(spark, shop).panel()
    got = {r["customer_id"]: r["n"] for r in panel.groupBy("customer_id").agg(F.count("*").alias("n")).collect()}
    assert got == {c: e[0] for c, e in EXPECTED.items()}


def test_segments_and_labels(spark, shop):
    seg = {r["customer_id"]: r for r in customers.customer_segments(spark, shop).collect()}
    lab = {r["customer_id"]: r for r in customers.churn_labels_multi_horizon(spark, shop).collect()}
    for c, (_, recency, f30, m30, label, churn) in EXPECTED.items():
        assert seg[c]["recency_days"] == recency, c
        assert seg[c]["f_30"] == f30, c
        assert float(seg[c]["m_30"]) == m30, c
        assert seg[c]["segment_label"] == label, c
        assert (lab[c]["churn_30d"], lab[c]["churn_60d"], lab[c]["churn_90d"]) == churn, c
        assert lab[c]["obs_end"] == dt.date(2024, 6, 30)


def test_older_label_measures_from_last_panel_day(spark, shop):
    lab = {r["customer_id"]: r for r in customers.churn_label_90d_last_panel_date(spark, shop).collect()}
    assert lab["E"]["obs_end"] == dt.date(2024, 7, 2)
    assert lab["E"]["days_since_last_order"] == 92 and lab["E"]["churn_90d"] == 1
    assert lab["G"]["days_since_last_order"] is None and lab["G"]["churn_90d"] == 1


def test_model_dataset_keeps_customers_active_at_observation_end(spark, shop):
    ids = {r["customer_id"] for r in customers.churn_model_dataset(spark, shop).collect()}
    assert ids == {"A", "E", "G"}


def test_transitions_and_markov_matrix(spark, shop):
    trans = customers.monthly_segment_transitions(spark, shop)
    assert trans.count() == 19
    assert trans.select("transition_id").distinct().count() == 19
    m = {(r["prev_segment_label"], r["segment_label"]): (r["n"], r["transition_prob"])
         for r in customers.segment_markov_matrix(spark, shop).collect()}
    assert m[("Recent", "Recent")] == (9, pytest.approx(0.9))
    assert m[("Recent", "Low Value")] == (1, pytest.approx(0.1))
    assert m[("Low Value", "Low Value")] == (1, pytest.approx(1.0))


def test_share_forecast_sums_to_one(spark, shop):
    out = customers.segment_share_forecast(spark, shop)
    sums = {r["step"]: r["s"] for r in out.groupBy("step").agg(F.sum("share").alias("s")).collect()}
    assert sorted(sums) == [1, 2, 3, 4, 5, 6]
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())


def test_panel_layout_round_trip_and_month_pruning(spark, shop):
    back = storage.panel_time_layout(spark, shop)
    panel = ShopData(spark, shop).panel().select(*storage.PANEL_KEYS)
    assert back.exceptAll(panel).count() == 0 and panel.exceptAll(back).count() == 0
    path = f"{ShopData(spark, shop).store}/panel_by_month"
    june = storage.read_panel_range(spark, path, dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    assert june.agg(F.min("feature_date"), F.max("feature_date")).first() == (
        dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    compacted = storage.compact_cold_panel(spark, shop, dt.date(2024, 7, 2))
    assert compacted.exceptAll(panel).count() == 0 and panel.exceptAll(compacted).count() == 0


def _quiet_shop(spark) -> str:
    """Customers with few active days in four years, so nearly all panel days are filler."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = {"q": ("2020-01-15", "2021-03-01", "2023-12-30"), "p": ("2020-01-20", "2023-12-31"), "r": ("2022-05-05",)}
    orders = [(f"{c}{d}", c, "delivered", _ts(d), None, None, None, _ts(d)) for c, when in days.items() for d in when]
    _write_raw(spark, folder, "shop_orders", orders)
    _write_raw(spark, folder, "order_payments", [(o[0], 1, "credit_card", 1, Decimal(7)) for o in orders])
    _write_raw(spark, folder, "web_events", [(int(_ts("2023-12-31").timestamp() * 1000), "q", "view", "p1", None)])
    return folder


def _same_rows(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_compaction_stores_quiet_days_once_and_reads_every_day(spark):
    folder = _quiet_shop(spark)
    data = ShopData(spark, folder)
    panel, path = data.panel(), f"{data.store}/panel_by_month"
    assert _same_rows(storage.compact_cold_panel(spark, folder), panel.select(*storage.PANEL_KEYS))
    assert panel.count() > 2800 and sinks.read_months(spark, path).count() < 200
    assert _same_rows(panel, storage.read_panel(spark, path))
    moved = {r["month"]: "/_compacted/" in r["location"] for r in sinks.month_manifest(spark, path).collect()}
    assert len(moved) == 48 and [m for m in sorted(moved) if not moved[m]] == ["2023-12"]
    may = storage.read_panel_range(spark, path, dt.date(2022, 5, 4), dt.date(2022, 5, 6))
    assert may.count() == 7


def test_compaction_of_a_laid_out_panel_keeps_its_days_in_order(spark):
    folder = _quiet_shop(spark)
    data = ShopData(spark, folder)
    panel, path = data.panel(), f"{data.store}/panel_by_month"
    storage.panel_time_layout(spark, folder)
    for _ in range(2):
        stored = sinks.read_months(spark, path)
        assert _same_rows(panel, stored)
        files: dict[str, list] = {}
        for file, *row in stored.select(F.input_file_name(), "customer_id", "feature_date").collect():
            files.setdefault(file, []).append(row)
        assert len(files) >= 48 and all(rows == sorted(rows) for rows in files.values())
        storage.compact_cold_panel(spark, folder)


def test_action_rules(spark):
    rows = spark.createDataFrame(
        [("x1", "Never Purchased", 999, 0, 0.95), ("x2", "Loyal", 7, 2, 0.80), ("x3", "Loyal", 7, 2, 0.50),
         ("x4", "Loyal", 7, 2, 0.40), ("x5", "Loyal", 8, 2, 0.10)],
        "customer_id string, segment_label string, recency_days int, f_30 long, churn_probability double")
    got = {r["customer_id"]: r["recommended_action"] for r in iv.decide_actions(rows).collect()}
    assert got == {"x1": "Onboarding offer", "x2": "Win-back coupon", "x3": "Reminder message",
                   "x4": "Upsell recommendation", "x5": "No action"}
    from holdfast.functions.rules import risk_band
    bands = [r[0] for r in rows.select(risk_band()).collect()]
    assert bands[1:4] == ["high", "medium", "medium"]


def test_coupon_budget_binds(spark):
    log = spark.createDataFrame(
        [(1, "c1", "Low Value", None, "Win-back coupon"), (2, "c2", "Low Value", 0.9, "Win-back coupon"),
         (3, "c3", "Low Value", 0.8, "Win-back coupon"), (4, "c4", "Loyal", 0.7, "Reminder message")],
        "intervention_id long, customer_id string, segment_label string, churn_probability double, "
        "recommended_action string")
    budget = spark.createDataFrame([(dt.date(2024, 1, 1), 2)], "budget_date date, max_coupons int")
    out = iv.allocate_budget(log, iv.coupon_budget(budget, F.lit(dt.date(2024, 1, 1))))
    got = {r["intervention_id"]: (r["priority_rank"], r["final_action"]) for r in out.collect()}
    assert got[1] == (1, "Win-back coupon") and got[2] == (2, "Win-back coupon")
    assert got[3] == (3, "send_reminder_email") and got[4] == (1, "Reminder message")
    twice = budget.unionByName(budget)
    with pytest.raises(Exception):
        iv.coupon_budget(twice, F.lit(dt.date(2024, 1, 1))).collect()
    assert iv.coupon_budget(budget, F.lit(dt.date(2024, 1, 2))).first()[0] == 5000


def test_propensity_rule(spark):
    log = spark.createDataFrame([(1, "Win-back coupon", "Low Value", 0.9, 120)],
                                "intervention_id long, recommended_action string, segment_label string, "
                                "churn_probability double, recency_days int")
    r = iv.response_propensity(log).first()
    assert r["response_prob"] == pytest.approx(0.33)
    assert r["conversion_prob"] == pytest.approx(0.05)
    assert r["expected_revenue"] == pytest.approx(1.485)


def test_quartiles_and_fences(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0), ("c", 1, 4.0), ("d", 1, 10.0), ("e", 1, None)],
                               "order_id string, order_item_id int, price double")
    box = audit.box_stats(df, "price", "price").first()
    assert (box["q1"], box["q3"]) == (pytest.approx(1.75), pytest.approx(5.5))
    assert box["n_outliers"] == 0 and box["whisker_high"] == 10.0
    flags = audit.flag_outliers_iqr(df, "price", ["order_id", "order_item_id"])
    assert flags.where("is_outlier").count() == 0


def test_delivery_one_hour_early_is_minus_one_day(spark):
    t = _ts("2024-01-10")
    orders = spark.createDataFrame([(t, t - dt.timedelta(hours=1))],
                                   "order_purchase_ts timestamp, order_delivered_customer_ts timestamp")
    r = audit.delivery_stats(orders).first()
    assert r["min_days"] == -1 and r["n_negative"] == 1
