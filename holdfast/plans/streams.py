"""Streaming jobs over the clickstream feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.common import ShopData
from holdfast.streaming import events as stream


def _source(data: ShopData) -> str:
    return f"{data.data_dir}/web_events*.parquet"


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the clickstream as a stream into the clean event table; read it back.

    Progress lives in the checkpoint below the store, so running the job
    again (or after a stop) only processes files it has not committed.
    """
    data = ShopData(spark, data_dir)
    sink = f"{data.store}/stream/clean_events"
    stream.ingest_clean_events(spark, _source(data), sink, f"{data.store}/stream/_ckpt_clean_events")
    return spark.read.parquet(sink)


def stream_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-visitor daily event counts maintained by a stateful stream; current totals."""
    data = ShopData(spark, data_dir)
    sink = f"{data.store}/stream/daily_event_counts"
    stream.stream_daily_counts(spark, _source(data), sink, f"{data.store}/stream/_ckpt_daily_counts")
    return stream.latest_rows(spark, sink)


def stream_returning_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for customers who come back to the shop while their stored score marks a churn risk."""
    data = ShopData(spark, data_dir)
    sink = f"{data.store}/stream/risk_alerts"
    stream.stream_risk_alerts(spark, _source(data), data.raw("churn_scores"), sink, f"{data.store}/stream/_ckpt_risk_alerts")
    return stream.latest_rows(spark, sink, stream.ALERT_SCHEMA)
