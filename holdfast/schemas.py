"""Declared schemas of the raw feeds and the clean tables.

Inputs are always read with these schemas, never inferred: zip prefixes and
ids stay text (leading zeros kept), money is ``decimal(18,2)``, and times are
UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS, B, DT = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                         T.TimestampType(), T.BooleanType(), T.DateType())

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "shop_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", MONEY), ("product_length_cm", MONEY),
        ("product_height_cm", MONEY), ("product_width_cm", MONEY)),
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "web_events": _schema(
        ("timestamp_ms", L), ("visitorid", S), ("event", S), ("itemid", S),
        ("transactionid", S)),
    "churn_scores": _schema(
        ("customer_id", S), ("feature_date", DT), ("churn_probability_90d", D)),
    "retention_log": _schema(
        ("intervention_id", L), ("run_id", S), ("action_ts", TS), ("customer_id", S),
        ("segment_label", S), ("recency_days", I), ("churn_probability", D),
        ("recommended_action", S), ("action_reason", S), ("action_channel", S),
        ("action_priority", I), ("model_version", S), ("notes", S), ("responded", B),
        ("converted_14d", B), ("revenue_14d", MONEY), ("outcome_ts", TS),
        ("outcome_source", S)),
    "action_outcomes": _schema(
        ("intervention_id", L), ("responded", B), ("converted_14d", B),
        ("revenue_14d", MONEY), ("outcome_ts", TS), ("outcome_source", S)),
    "coupon_budget": _schema(("budget_date", DT), ("max_coupons", I)),
    "message_templates": _schema(
        ("template_id", L), ("segment_label", S), ("risk_band", S), ("channel", S),
        ("offer_type", S), ("message_template", S)),
}

# Clean table name -> (raw feed, primary key columns). Payments and events
# carry no key.
CLEAN_TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "orders": ("shop_orders", ("order_id",)),
    "order_items": ("order_lines", ("order_id", "order_item_id")),
    "customers": ("shop_customers", ("customer_id",)),
    "payments": ("order_payments", ()),
    "reviews": ("order_reviews", ("review_id",)),
    "products": ("shop_products", ("product_id",)),
    "events": ("web_events", ()),
}

CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_ts", TS), ("order_approved_ts", TS),
        ("order_delivered_carrier_ts", TS), ("order_delivered_customer_ts", TS),
        ("order_estimated_delivery_ts", TS)),
    "order_items": RAW_SCHEMAS["order_lines"],
    "customers": RAW_SCHEMAS["shop_customers"],
    "payments": RAW_SCHEMAS["order_payments"],
    "reviews": RAW_SCHEMAS["order_reviews"],
    "products": RAW_SCHEMAS["shop_products"],
    "events": _schema(
        ("event_time", TS), ("user_id", S), ("event_type", S), ("product_id", S),
        ("transaction_id", S)),
}

# Action-log columns that may never be NULL, and its key.
LOG_REQUIRED = ("intervention_id", "run_id", "action_ts", "customer_id",
                "recommended_action", "action_reason", "action_channel", "action_priority")
LOG_COLUMNS = tuple(RAW_SCHEMAS["retention_log"].fieldNames())
OUTCOME_COLUMNS = ("responded", "converted_14d", "revenue_14d", "outcome_ts", "outcome_source")

# The nine model features and the three churn labels.
MODEL_FEATURES = ("recency_days", "f_30", "m_30", "views_30", "events_30",
                  "f_90", "m_90", "views_90", "events_90")
CHURN_LABELS = ("churn_30d", "churn_60d", "churn_90d")
