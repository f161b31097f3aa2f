"""Data audit jobs over the raw feeds and the clean tables."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import audit, sessions
from holdfast.plans.cleaning import KEYED_FEEDS, raw_key_violations, raw_to_clean_load
from holdfast.plans.common import ShopData
from holdfast.schemas import CLEAN_TABLES
from holdfast.sources import sinks

NUMERIC_COLUMNS = {
    "order_items": ("order_items", ("price", "freight_value")),
    "products": ("products", ("product_name_length", "product_description_length", "product_photos_qty",
                              "product_weight_g", "product_length_cm", "product_height_cm",
                              "product_width_cm")),
}
TEXT_COLUMNS = {
    "customers": ("customer_zip_code_prefix", "customer_city", "customer_state"),
    "orders": ("order_status",),
    "products": ("product_category_name",),
    "payments": ("payment_type",),
    "events": ("event_type",),
}
ORDER_TIME_COLUMNS = ("order_purchase_ts", "order_approved_ts", "order_delivered_carrier_ts",
                      "order_delivered_customer_ts", "order_estimated_delivery_ts")
RAW_FEEDS = ("shop_orders", "order_lines", "shop_customers", "order_payments", "order_reviews",
             "shop_products", "web_events")


def _clean_tables(data: ShopData) -> dict[str, DataFrame]:
    return {name: data.clean(name) for name in CLEAN_TABLES}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column types of each clean table."""
    return audit.table_shape(_clean_tables(ShopData(spark, data_dir)))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of each clean table."""
    return audit.null_profile(_clean_tables(ShopData(spark, data_dir)))


def _numeric_spec(data: ShopData):
    return {t: (data.clean(src), cols) for t, (src, cols) in NUMERIC_COLUMNS.items()}


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distribution summary of price, freight and product size columns."""
    return audit.numeric_summary(_numeric_spec(ShopData(spark, data_dir)))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with sketch quartiles of bounded rank error."""
    return audit.approx_numeric_summary(_numeric_spec(ShopData(spark, data_dir)))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of each descriptive text column."""
    data = ShopData(spark, data_dir)
    return audit.top_values({t: (data.clean(t), cols) for t, cols in TEXT_COLUMNS.items()})


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus raw rows beyond one per key, per keyed feed."""
    data = ShopData(spark, data_dir)
    return audit.key_uniqueness({t: (data.raw(t), keys) for t, keys in KEYED_FEEDS})


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per raw feed."""
    data = ShopData(spark, data_dir)
    return audit.duplicate_rows({t: data.raw(t) for t in RAW_FEEDS})


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose parent is missing, per reference."""
    data = ShopData(spark, data_dir)
    orders, items = data.clean("orders"), data.clean("order_items")
    products = data.clean("products")
    return (audit.orphans(orders, data.clean("customers"), "customer_id", "customer_id", "orders_customers")
            .unionByName(audit.orphans(items, orders, "order_id", "order_id", "items_orders"))
            .unionByName(audit.orphans(items, products, "product_id", "product_id", "items_products"))
            .unionByName(audit.orphans(data.clean("events"), products, "product_id", "product_id",
                                       "events_products")))


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from purchase to delivery: extremes, 95th percentile, impossible and late counts."""
    return audit.delivery_stats(ShopData(spark, data_dir).clean("orders"))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible prices, freights and product measurements."""
    data = ShopData(spark, data_dir)
    return audit.range_violations(data.clean("order_items"), data.clean("products"))


def price_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines flagged outside the price interquartile fences."""
    items = ShopData(spark, data_dir).clean("order_items")
    return audit.flag_outliers_iqr(items, "price", ["order_id", "order_item_id"])


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar month, empty months as 0."""
    return audit.monthly_counts(ShopData(spark, data_dir).clean("orders"))


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each order status and event type."""
    data = ShopData(spark, data_dir)
    return audit.value_distribution({"order_status": (data.clean("orders"), "order_status"),
                                     "event_type": (data.clean("events"), "event_type")})


def yearly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream rows per calendar year."""
    return audit.yearly_counts(ShopData(spark, data_dir).clean("events"))


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of price and of log(1 + price)."""
    items = ShopData(spark, data_dir).clean("order_items").select(
        F.col("price").cast("double").alias("price"))
    return (audit.box_stats(items, "price", "price")
            .unionByName(audit.box_stats(items.select(F.log1p("price").alias("lp")), "lp", "log1p_price")))


def _per_user(data: ShopData) -> DataFrame:
    return audit.events_per_key(data.clean("events"))


def events_per_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of clickstream rows per visitor."""
    return audit.activity_summary(_per_user(ShopData(spark, data_dir)))


def events_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of events per visitor."""
    return audit.histogram(_per_user(ShopData(spark, data_dir)))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors above the 99.9th percentile of event count."""
    return audit.heavy_keys(_per_user(ShopData(spark, data_dir)))


def approx_events_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch percentiles of events per visitor, for cheap spam thresholds."""
    return audit.approx_key_quantiles(_per_user(ShopData(spark, data_dir)))


def customer_event_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clickstream visitors are known customers."""
    data = ShopData(spark, data_dir)
    return audit.id_overlap(data.clean("customers"), data.clean("events"))


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest purchase and event times."""
    data = ShopData(spark, data_dir)
    return audit.time_coverage(data.clean("orders"), data.clean("events"))


def invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or unparseable timestamps per time column."""
    data = ShopData(spark, data_dir)
    return audit.invalid_timestamps({"orders": (data.clean("orders"), ORDER_TIME_COLUMNS),
                                     "events": (data.clean("events"), ("event_time",))})


def events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five clickstream rows by visitor and time."""
    return audit.ordered_preview(ShopData(spark, data_dir).clean("events"))


def data_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile, check and distribution of the audit in one long table.

    Columns: section, table_name, column_name, item, metric, value, text. Each
    result of a check is one row: numbers stand in ``value``, all else
    (column types, times) in ``text``. Key violations and price outliers,
    which have their own jobs, are counted per table and flag.

    Nearly every check reads clean tables. They are loaded first if that hasn't
    happened, so that no feed is cleaned again for each check.
    """
    if not ShopData(spark, data_dir).loaded:
        raw_to_clean_load(spark, data_dir)
    violations = raw_key_violations(spark, data_dir).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n_rows").alias("n_rows"))
    outliers = price_outliers_iqr(spark, data_dir)
    flag = outliers.columns[-1]
    # section: result, and which of its columns name the table, the column and the item
    checks = {
        "table_shape": (table_shape(spark, data_dir), "table_name", "column_name", None),
        "null_profile": (null_profile(spark, data_dir), "table_name", "column_name", None),
        "numeric_summary": (numeric_summary(spark, data_dir), "table_name", "column_name", None),
        "top_values": (top_values(spark, data_dir), "table_name", "column_name", "value"),
        "key_uniqueness": (key_uniqueness(spark, data_dir), "table_name", None, None),
        "key_violations": (violations, "table_name", None, None),
        "duplicate_rows": (duplicate_rows(spark, data_dir), "table_name", None, None),
        "orphan_rows": (orphan_rows(spark, data_dir), "relation", None, None),
        "delivery_stats": (delivery_stats(spark, data_dir), None, None, None),
        "range_violations": (range_violations(spark, data_dir), None, "rule", None),
        "price_outliers": (outliers.groupBy(flag).agg(F.count(F.lit(1)).alias("n")), None, None, flag),
        "monthly_order_counts": (monthly_order_counts(spark, data_dir), None, None, "month_end"),
        "value_distribution": (value_distribution(spark, data_dir), None, "column_name", "value"),
        "yearly_event_counts": (yearly_event_counts(spark, data_dir), None, None, "year"),
        "price_box_stats": (price_box_stats(spark, data_dir), None, "measure", None),
        "events_per_user_summary": (events_per_user_summary(spark, data_dir), None, None, None),
        "events_per_user_histogram": (events_per_user_histogram(spark, data_dir), None, None, "bin"),
        "heavy_users": (heavy_users(spark, data_dir), None, None, "user_id"),
        "customer_event_id_overlap": (customer_event_id_overlap(spark, data_dir), None, None, None),
        "time_coverage": (time_coverage(spark, data_dir), "source", None, None),
        "invalid_timestamps": (invalid_timestamps(spark, data_dir), "table_name", "column_name", None),
    }
    parts = [_long_form(section, *check) for section, check in checks.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def _long_form(section: str, df: DataFrame, table: str | None, column: str | None, item: str | None) -> DataFrame:
    """One row per result column of ``df``."""
    def name(c: str | None) -> Column:
        return (F.col(c) if c else F.lit(None)).cast("string")

    def metric(c: str, kind: str) -> Column:
        number = kind in ("int", "bigint", "double") or kind.startswith("decimal")
        value = F.col(c) if number else F.lit(None)
        text = F.lit(None) if number else F.col(c)
        return F.struct(F.lit(c).alias("metric"), value.cast("double").alias("value"), text.cast("string").alias("text"))

    results = F.array(*[metric(c, kind) for c, kind in df.dtypes if c not in (table, column, item)])
    return df.select(F.lit(section).alias("section"), name(table).alias("table_name"), name(column).alias("column_name"),
                     name(item).alias("item"), F.explode(results).alias("m")).select(
        "section", "table_name", "column_name", "item", "m.*")


def visitor_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """The clickstream as visitor sessions; stores them and a summary of the events per session."""
    data = ShopData(spark, data_dir)
    found = sinks.replace(sessions.visitor_sessions(data.clean("events"), gap_minutes), f"{data.store}/visitor_sessions")
    sinks.replace(audit.activity_summary(found, count_name="n_sessions"), f"{data.store}/reports/events_per_session")
    return found


def feed_volume_anomalies(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Days on which orders, reviews or clicks are unusually few or many, given the days before."""
    data = ShopData(spark, data_dir)
    return audit.volume_anomalies({
        "orders": (data.clean("orders"), "order_purchase_ts"), "reviews": (data.clean("reviews"), "review_creation_date"),
        "events": (data.clean("events"), "event_time")}, days)


def id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer and product id that any table mentions, and which tables know it."""
    data = ShopData(spark, data_dir)
    spots = {"customer": (("customers", "customer_id"), ("orders", "customer_id"), ("events", "user_id")),
             "product": (("products", "product_id"), ("order_items", "product_id"), ("events", "product_id"))}
    found = [audit.reconcile_ids({flag: (data.clean(table), column) for flag, (table, column)
                                  in zip(("in_master", "in_orders", "in_events"), places)})
             .select(F.lit(kind).alias("id_type"), "id", "in_master", "in_orders", "in_events")
             for kind, places in spots.items()]
    return found[0].unionByName(found[1])
