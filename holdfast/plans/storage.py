"""Jobs that lay out, compact and export stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import clean, features
from holdfast.plans.common import ShopData
from holdfast.sources import sinks

PANEL_KEYS = ("customer_id", "feature_date", "daily_orders", "recency_days")
PURCHASE_EVENT_SCHEMA = ("event_time timestamp, customer_id string, product_id string, "
                         "event_type string, session_id string")


def _panel_path(data: ShopData) -> str:
    return f"{data.store}/panel_by_month"


def _days_in_month(spans: DataFrame) -> DataFrame:
    return features.panel_days(spans, keep=["month"])


def _holds_spans(stored: DataFrame) -> bool:
    return "_from" in stored.columns


def read_panel(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """Every row and column of the panel stored at ``path``, optionally only some months.

    The table holds either the days themselves or spans of equal days, whose days are made here.
    """
    stored = sinks.read_months(spark, path, months)
    return _days_in_month(stored) if _holds_spans(stored) else stored


def panel_time_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel partitioned by month and sorted by customer and date; read it back."""
    data = ShopData(spark, data_dir)
    path = _panel_path(data)
    # Spans are moved and sorted; their days are made as they are written.
    sinks.write_month_layout(data.panel_by_month(), path, "_from", "customer_id", _days_in_month)
    return read_panel(spark, path).select(*PANEL_KEYS)


def read_panel_range(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Panel rows dated in [start, end], reading only the months that overlap it."""
    months, m = [], dt.date(start.year, start.month, 1)
    while m <= end:
        months.append(m.strftime("%Y-%m"))
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return (read_panel(spark, path, months)
            .where(F.col("feature_date").between(F.lit(start), F.lit(end))))


def compact_cold_panel(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Rewrite panel months older than 30 days before ``as_of``, clustered by customer.

    ``as_of`` defaults to the observation end. Compacts the table that
    ``panel_time_layout`` has stored. Without one, the panel is stored first, as
    spans of equal days: they hold all its values, and both writes grow with the
    active days instead of the calendar. Returns the panel read back through the
    new manifest (see ``read_panel``).
    """
    data = ShopData(spark, data_dir)
    path = _panel_path(data)
    if not sinks.has_layout(spark, path):
        sinks.write_month_layout(data.panel_by_month(), path, "_from", "customer_id")
    as_of = as_of or data.obs.first()["obs_end"]
    date_col = "_from" if _holds_spans(sinks.read_months(spark, path)) else "feature_date"
    sinks.compact_cold(spark, path, as_of, "customer_id", date_col)
    return read_panel(spark, path).select(*PANEL_KEYS)


def export_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one purchase event per valid order line as CSV in time order; read it back."""
    data = ShopData(spark, data_dir)
    events = clean.purchase_events(data.clean("orders"), data.clean("order_items"))
    location = sinks.export_csv(events, f"{data.store}/purchase_events_csv",
                                [F.col("event_time"), F.col("session_id")])
    return (spark.read.schema(PURCHASE_EVENT_SCHEMA).option("header", True)
            .option("timestampFormat", sinks.CSV_TIMESTAMP_FORMAT).csv(location))
