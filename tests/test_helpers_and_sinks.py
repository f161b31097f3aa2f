"""Distributed helpers, writers and streaming restarts, checked against plain Python."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.functions.quantiles import exact_quantiles
from holdfast.functions.ranking import row_numbers, running_sums
from holdfast.plans.common import ShopData
from holdfast.sources import sinks
from holdfast.streaming import events as stream


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _random_frame(spark, n=2000, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.choice([0.1, 0.5, 0.9, None, rnd.random()]))
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, g string, v double").repartition(7), rows


def test_row_numbers_match_pandas_rank(spark):
    df, rows = _random_frame(spark)
    got = row_numbers(df, [F.desc_nulls_first("v"), F.asc("id")], group=["g"], name="r", partitions=5)
    got = {r["id"]: r["r"] for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    pdf["g"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["g", "v", "id"], ascending=[True, False, True], na_position="first")
    pdf["r"] = pdf.groupby("g").cumcount() + 1
    assert got == dict(zip(pdf["id"], pdf["r"]))


def test_running_sums_match_pandas_cumsum(spark):
    df, rows = _random_frame(spark)
    got = running_sums(df.fillna({"v": 0.0}), [F.asc("id")], ["v"], group=["g"], partitions=6)
    got = {r["id"]: r["v_cum"] for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"]).fillna({"v": 0.0})
    pdf["g"] = pdf["g"].fillna("<null>")
    pdf = pdf.sort_values(["g", "id"])
    pdf["c"] = pdf.groupby("g")["v"].cumsum()
    for i, c in zip(pdf["id"], pdf["c"]):
        assert got[i] == pytest.approx(c)


def test_exact_quantiles_match_pandas(spark):
    df, rows = _random_frame(spark, n=501)
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.95, 1.0]).collect()}
    s = pd.Series([r[2] for r in rows if r[2] is not None])
    for p, q in got.items():
        assert q == pytest.approx(s.quantile(p, interpolation="linear"))


def test_insert_new_is_idempotent_and_keeps_existing_rows(spark, scratch):
    path = os.path.join(scratch, "t")
    first = spark.createDataFrame([(1, "x"), (2, "y"), (2, "a")], "k int, v string")
    assert sinks.insert_new(path, first, ["k"]) == 2
    again = spark.createDataFrame([(1, "changed"), (3, "z")], "k int, v string")
    assert sinks.insert_new(path, again, ["k"]) == 1
    assert sinks.insert_new(path, again, ["k"]) == 0
    stored = {r["k"]: r["v"] for r in spark.read.parquet(path).collect()}
    assert stored == {1: "x", 2: "a", 3: "z"}


def test_update_by_key_only_touches_matching_guarded_rows(spark):
    target = spark.createDataFrame([(1, None), (2, "done"), (3, None)], "id long, outcome string")
    updates = spark.createDataFrame([(1, "yes"), (2, "no"), (9, "ghost")], "id long, outcome string")
    out = sinks.update_by_key(target, updates, ["id"], ["outcome"], where=F.col("outcome").isNull())
    assert {r["id"]: r["outcome"] for r in out.collect()} == {1: "yes", 2: "done", 3: None}


def test_replace_switches_versions(spark, scratch):
    path = os.path.join(scratch, "r")
    sinks.replace(spark.createDataFrame([(1,)], "x int"), path)
    sinks.replace(sinks.current(spark, path).withColumn("x", F.col("x") + 1), path)
    assert [r["x"] for r in sinks.current(spark, path).collect()] == [2]


def test_check_contract_lists_every_violation(spark):
    # Made-up log rows: a repeated id and a missing customer.
    log = spark.createDataFrame([(1, "c1"), (1, "c2"), (2, None)], "intervention_id long, customer_id string")
    got = sorted((r[0], r[1]) for r in sinks.check_contract(log, "intervention_id", ["customer_id"]).collect())
    assert got == [(1, "duplicate_key"), (1, "duplicate_key"), (2, "null_customer_id")]


def test_stream_ingest_restarts_without_loss_or_repeats(spark, data_root, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    raw = ShopData(spark, os.path.join(data_root, "sf0.001")).raw("web_events")
    parts = raw.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.parquet(os.path.join(src, "a"))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    glob = os.path.join(src, "*", "*.parquet")
    stream.ingest_clean_events(spark, glob, sink, ckpt)
    stream.ingest_clean_events(spark, glob, sink, ckpt)  # restart with nothing new
    assert spark.read.parquet(sink).count() == parts[0].count()
    parts[1].write.parquet(os.path.join(src, "b"))
    stream.ingest_clean_events(spark, glob, sink, ckpt)
    assert spark.read.parquet(sink).count() == raw.count()


def test_stream_daily_counts_equal_batch_counts(spark, data_root, scratch):
    data = ShopData(spark, os.path.join(data_root, "sf0.001"))
    src = os.path.join(scratch, "src")
    shutil.copy(os.path.join(data.data_dir, "web_events.parquet"), os.path.join(scratch, "x.parquet"))
    os.makedirs(src)
    shutil.move(os.path.join(scratch, "x.parquet"), os.path.join(src, "web_events.parquet"))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    stream.stream_daily_counts(spark, src, sink, ckpt)
    stream.stream_daily_counts(spark, src, sink, ckpt)
    got = stream.latest_rows(spark, sink)
    from holdfast.operators.features import daily_events
    want = daily_events(data.clean("events"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0


def test_hot_plans_have_no_python_udfs(spark, data_root):
    data = ShopData(spark, os.path.join(data_root, "sf0.001"))
    for df in (data.panel(), data.labels(), data.segments()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_csv_and_json_feeds_keep_declared_types(spark, scratch):
    from holdfast.sources.tables import read_raw
    # Made-up customer rows; the zip prefix has a leading zero and a city spans two lines.
    with open(os.path.join(scratch, "shop_customers.csv"), "w") as f:
        f.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n')
        f.write('c1,u1,01234,"sao\npaulo",SP\n')
    with open(os.path.join(scratch, "shop_customers.json"), "w") as f:
        f.write('{"customer_id": "c2", "customer_unique_id": "u2", "customer_zip_code_prefix": "00099",'
                ' "customer_city": "rio", "customer_state": "RJ"}\n')
    csv_row = read_raw(spark, scratch, "shop_customers", fmt="csv").first()
    json_row = read_raw(spark, scratch, "shop_customers", fmt="json").first()
    assert csv_row["customer_zip_code_prefix"] == "01234" and csv_row["customer_city"] == "sao\npaulo"
    assert json_row["customer_zip_code_prefix"] == "00099"
