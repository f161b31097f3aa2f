"""Raw feeds to clean tables, and the order and event filters built on them.

Keyed tables keep one row per key: the row that sorts first on its other
columns (ascending, NULLs last), so the survivor is the same on every run
and every cluster size. Payments and events have no key and keep every
row, repeats included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import one_row_per_key

ORDER_TS_RENAMES = (
    ("order_purchase_timestamp", "order_purchase_ts"),
    ("order_approved_at", "order_approved_ts"),
    ("order_delivered_carrier_date", "order_delivered_carrier_ts"),
    ("order_delivered_customer_date", "order_delivered_customer_ts"),
    ("order_estimated_delivery_date", "order_estimated_delivery_ts"),
)

# Order statuses that never count as a purchase.
INVALID_ORDER_STATUSES = ("canceled", "unavailable")


def clean_orders(raw: DataFrame) -> DataFrame:
    """Lower-case the status (no trimming), rename the five timestamps, one row per order."""
    df = raw.select(
        "order_id", "customer_id", F.lower("order_status").alias("order_status"),
        *[F.col(a).alias(b) for a, b in ORDER_TS_RENAMES])
    return one_row_per_key(df, ["order_id"])


def clean_order_items(raw: DataFrame) -> DataFrame:
    """One row per (order, line number); lines of unknown orders are kept."""
    return one_row_per_key(raw, ["order_id", "order_item_id"])


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer id; city, state and zip prefix unchanged."""
    return one_row_per_key(raw, ["customer_id"])


def clean_payments(raw: DataFrame) -> DataFrame:
    """Lower-case the payment type; every row is kept, repeats included."""
    return raw.withColumn("payment_type", F.lower("payment_type"))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """One row per review id, even where a review covers several orders."""
    return one_row_per_key(raw, ["review_id"])


def clean_products(raw: DataFrame) -> DataFrame:
    """One row per product id; category names keep their case and spaces."""
    return one_row_per_key(raw, ["product_id"])


def clean_events(raw: DataFrame) -> DataFrame:
    """Epoch milliseconds to timestamps, rename, lower-case the type; repeats kept."""
    return raw.select(
        F.timestamp_millis("timestamp_ms").alias("event_time"),
        F.col("visitorid").alias("user_id"),
        F.lower("event").alias("event_type"),
        F.col("itemid").alias("product_id"),
        F.col("transactionid").alias("transaction_id"),
    )


CLEANERS = {
    "orders": clean_orders,
    "order_items": clean_order_items,
    "customers": clean_customers,
    "payments": clean_payments,
    "reviews": clean_reviews,
    "products": clean_products,
    "events": clean_events,
}


def valid_orders(orders: DataFrame,
                 invalid_statuses: Sequence[str] = INVALID_ORDER_STATUSES) -> DataFrame:
    """Orders that count as purchases.

    A purchase time is present and the (lower-cased) status is present and
    not one of ``invalid_statuses``.
    """
    return orders.where(
        F.col("order_purchase_ts").isNotNull()
        & F.col("order_status").isNotNull()
        & ~F.col("order_status").isin(*invalid_statuses))


def tag_ids(df: DataFrame, id_col: str, prefix: str,
            out_col: str = "global_customer_id") -> DataFrame:
    """Replace ``id_col`` with ``prefix || id`` (a NULL id stays NULL)."""
    rest = [c for c in df.columns if c != id_col]
    return df.select(F.concat(F.lit(prefix), F.col(id_col)).alias(out_col), *rest)


def utc_timestamp(text: Column) -> Column:
    """Text as an instant: in its own offset if it names one, else in UTC; NULL if it is no date or time."""
    text = F.trim(text)
    zoned = text.rlike(r"[0-9](Z|[+-]\d{2}:\d{2})$")
    whole = (F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.concat(text, F.lit(" 00:00:00Z")))
             .when(zoned, text).otherwise(F.concat(text, F.lit("Z"))))
    return F.when(text.rlike(r"^\d{4}-"), whole.try_cast("timestamp"))


def coerce_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse text columns to instants, whatever the session's zone; malformed values become NULL."""
    return df.withColumns({c: utc_timestamp(F.col(c)) for c in cols})


def unreadable_times(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``key, column, text`` of every value in the text columns ``cols`` that is no time."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in cols]))
    return (df.select(key, values.alias("v")).select(key, "v.column", "v.text")
            .where(F.col("text").isNotNull() & utc_timestamp(F.col("text")).isNull()))


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """The set of values of one id column."""
    return df.select(col).distinct()


def purchase_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One purchase event per line of a valid order, at the purchase time.

    ``session_id`` is ``sess_`` plus 16 hex digits of the md5 of the line key
    (order id and line number), so it is distinct per line and the same on
    every run. Orders without lines give no event.
    """
    vo = valid_orders(orders).select("order_id", "customer_id", "order_purchase_ts")
    return (vo.join(items.select("order_id", "order_item_id", "product_id"), "order_id")
            .select(
                F.col("order_purchase_ts").alias("event_time"),
                "customer_id", "product_id",
                F.lit("purchase").alias("event_type"),
                F.concat(F.lit("sess_"), F.substring(
                    F.md5(F.concat_ws("|", "order_id", F.col("order_item_id").cast("string"))),
                    1, 16)).alias("session_id")))
