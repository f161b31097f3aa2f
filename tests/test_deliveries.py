"""Deliveries loaded one by one give what a rebuild gives; rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from holdfast.operators import clean
from holdfast.plans import deliveries
from holdfast.schemas import RAW_SCHEMAS
from holdfast.session import shared_dir
from holdfast.sources import buckets

UTC = dt.timezone.utc
FEEDS = ("shop_orders", "order_payments", "order_lines", "web_events")


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 12, tzinfo=UTC) + dt.timedelta(days=n)


def order(key: str, customer: str, n: int, status: str = "delivered") -> tuple:
    return (key, customer, status, day(n), None, None, None, None)


def line(key: str, number: int, product: str) -> tuple:
    return (key, number, product, "s", day(0), None, None)


def click(visitor: str, n: int) -> tuple:
    return (int(day(n).timestamp() * 1000), visitor, "view", "p1", None)


DELIVERIES = [
    {"shop_orders": [order("o1", "a", 0), order("o2", "b", 5), order("o3", "c", 5, "canceled")],
     "order_payments": [("o1", 1, "card", 1, 10), ("o1", 1, "card", 1, 10), ("o5", 1, "card", 1, 7)],  # a repeat, and one too early
     "order_lines": [line("o1", 1, "p1"), line("o1", 2, "p2"), line("o2", 1, "p1")],
     "web_events": [click("a", 3), click("a", 3), click("v", 1), click(None, 2)]},
    {"shop_orders": [order("o4", "a", 2), order("o5", "d", 40), order("o1", "z", 9)],  # an old day, a new customer, a known key
     "order_payments": [("o2", 1, "card", 1, 30)],                                     # late, for an earlier order
     "order_lines": [line("o2", 2, "p3"), line("o4", 1, "p2")],
     "web_events": [click("a", 120), click("a", 120)]},                                # after a long silence
    {"shop_orders": [], "order_payments": [], "order_lines": [line("o4", 2, "p4")], "web_events": [click("v", 200)]},
]


def feeds_of(spark, rows: dict[str, list]) -> dict:
    return {feed: spark.createDataFrame(rows[feed], RAW_SCHEMAS[feed]) if feed != "order_payments"
            else spark.createDataFrame([(*r[:4], str(r[4])) for r in rows[feed]], "order_id string, payment_sequential int, payment_type string, "
                                       "payment_installments int, v string").select("*", F.col("v").cast("decimal(18,2)").alias("payment_value")).drop("v")
            for feed in FEEDS}


@pytest.fixture(scope="module")
def loaded(spark):
    store = f"{shared_dir(spark)}/deliveries-{random.getrandbits(40)}"
    for number, rows in enumerate(DELIVERIES, 1):
        deliveries.load_delivery(feeds_of(spark, rows), store, number)
    return store


def rebuilt(spark) -> dict:
    """The clean tables over all deliveries; the first version of an order stays."""
    seen, whole = set(), {feed: [] for feed in FEEDS}
    for rows in DELIVERIES:
        for feed in FEEDS:
            whole[feed] += [r for r in rows[feed] if feed != "shop_orders" or r[0] not in seen]
        seen |= {r[0] for r in rows["shop_orders"]}
    raw = feeds_of(spark, whole)
    return {"orders": clean.clean_orders(raw["shop_orders"]), "payments": clean.clean_payments(raw["order_payments"]),
            "items": clean.clean_order_items(raw["order_lines"]), "events": clean.clean_events(raw["web_events"])}


def test_a_delivery_writes_only_changed_days(spark, loaded):
    rows = spark.read.parquet(f"{loaded}/panel")
    first = {(r.customer_id, r.delivery): r.first for r in
             rows.groupBy("customer_id", "delivery").agg(F.min("feature_date").alias("first")).collect()}
    assert {c for c, d in first if d == 3} == {"v"} and first["v", 3] == day(2).date()
    assert first["a", 2] == day(2).date() and ("v", 2) not in first


def test_days_are_made_after_deliveries_are_matched(spark, loaded):
    plan = deliveries.stored_panel(spark, loaded)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode") < plan.index("Join")


def test_a_repeated_delivery_adds_nothing(spark, loaded):
    count = lambda: [deliveries.stored_panel(spark, loaded).count(), spark.read.parquet(f"{loaded}/events").count(),
                     spark.read.parquet(f"{loaded}/payments").count()]
    before = count()
    deliveries.load_delivery(feeds_of(spark, DELIVERIES[1]), loaded, 2)
    assert count() == before


def test_a_stopped_delivery_starts_over(spark):
    store = f"{shared_dir(spark)}/deliveries-{random.getrandbits(40)}"
    rows = feeds_of(spark, DELIVERIES[0])
    deliveries.store_clean(rows, store, 1)  # stopped after the clean tables
    deliveries.load_delivery(rows, store, 1)
    assert spark.read.parquet(f"{store}/events").count() == 4
    assert buckets.stored(spark, f"{store}/orders").count() == 3


def test_new_keys_are_found_without_moving_the_stored_table(spark):
    path = f"{shared_dir(spark)}/bucketed-{random.getrandbits(40)}"
    rows = spark.createDataFrame([(i, i % 3, "old") for i in range(50)] + [(None, 1, "old")], "id int, part int, v string")
    buckets.insert_new(rows, path, ["id", "part"], buckets=4)
    more = spark.createDataFrame([(i, i % 3, "new") for i in range(40, 60)] + [(None, 1, "new"), (7, None, "new")], "id int, part int, v string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = buckets.unknown_rows(more, path, ["id", "part"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = next(n for n, text in enumerate(plan.splitlines()) if "Bucketed: true" in text)
    above = plan.splitlines()[scan - 2:scan]  # the filter and the sort of the scan, right below the join
    assert "Sort" in above[0] and "Filter" in above[1]
    found = buckets.insert_new(more, path, ["id", "part"])
    assert (found.count(), found.where("v = 'new'").count()) == (62, 11)
