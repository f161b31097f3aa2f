"""Jobs over the customer panel: features, labels, segments and their movement."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.rules import segment_group, UNKNOWN
from holdfast.operators import clean, features, labels, segments
from holdfast.plans.common import ShopData
from holdfast.schemas import CHURN_LABELS, MODEL_FEATURES
from holdfast.session import shared_dir
from holdfast.sources import sinks


# Prefixes that mark where a global id came from in the unified daily table:
# clickstream visitors and order-side customers.
CLICKSTREAM_ID_TAG = "web_"
ORDER_ID_TAG = "olist_"


def customer_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily customer panel; replaces the stored panel and returns it."""
    data = ShopData(spark, data_dir)
    return sinks.replace(data.panel(), f"{data.store}/panel")


def churn_labels_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """30/60/90-day churn labels at the observation end, stored once."""
    data = ShopData(spark, data_dir)
    return sinks.write_once(data.labels(), f"{data.store}/churn_labels")


def churn_label_90d_last_panel_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single 90-day churn label measured from the panel's last date."""
    return labels.churn_label_90d(ShopData(spark, data_dir).daily)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM snapshot and rule segment per customer; snapshot and segments stored once."""
    data = ShopData(spark, data_dir)
    rfm = sinks.write_once(labels.rfm_snapshot(data.daily, data.obs), f"{data.store}/rfm_snapshot")
    seg = labels.customer_segments(rfm)
    sinks.write_once(seg.select("customer_id", "segment_label"), f"{data.store}/segments")
    return seg


def churn_labels_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn label with a segment-specific idle limit."""
    data = ShopData(spark, data_dir)
    return labels.churn_labels_segmented(data.labels(), data.segments())


def segment_churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, 30-day spend and churned counts per segment."""
    data = ShopData(spark, data_dir)
    return segments.segment_churn_summary(data.segments(), data.labels())


def _transitions(data: ShopData) -> DataFrame:
    months = segments.snapshot_months(data.obs)
    as_of = segments.features_as_of(data.daily, months)
    return segments.segment_transitions(segments.monthly_segments(as_of))


def monthly_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments at six month ends and the moves between them.

    The rows are stored partitioned by ``snapshot_month`` with surrogate ids
    and a creation time; rerunning for the same months replaces those month
    partitions instead of adding copies. Returns this run's rows.
    """
    data = ShopData(spark, data_dir)
    path = f"{data.store}/segment_transitions"
    rows = _transitions(data)
    start = sinks.next_id(spark, path, "transition_id")
    stored = sinks.with_row_ids(rows, [F.col("snapshot_month"), F.col("customer_id")],
                                "transition_id", start, created_col="created_ts")
    sinks.write_table(stored, path, "overwrite", partition_by=["snapshot_month"])
    months = segments.snapshot_months(data.obs).select(F.col("month_start").alias("snapshot_month"))
    return (spark.read.parquet(path).join(F.broadcast(months), "snapshot_month")
            .select("customer_id", "snapshot_month", "prev_segment_label", "segment_label",
                    "transitioned", "transition_id"))


def segment_markov_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month transition counts and probabilities; replaces the stored matrix."""
    data = ShopData(spark, data_dir)
    matrix = segments.markov_matrix(_transitions(data))
    return sinks.replace(matrix, f"{data.store}/segment_markov_matrix")


def segment_share_forecast(spark: SparkSession, data_dir: str, steps: int = 6) -> DataFrame:
    """Segment shares projected ``steps`` months ahead with the transition matrix.

    The transitions are computed once and cached; the matrix and the start
    shares (both bounded by the number of labels) are checkpointed so the
    iteration runs over small, lineage-free inputs.
    """
    data = ShopData(spark, data_dir)
    shared_dir(spark)
    trans = _transitions(data).cache()
    try:
        matrix = segments.markov_matrix(trans).checkpoint(eager=True)
        shares = segments.latest_shares(trans).checkpoint(eager=True)
    finally:
        trans.unpersist()
    return segments.share_forecast(shares, matrix, steps)


def _model_dataset(data: ShopData) -> DataFrame:
    """Panel features on the observation-end date joined to the churn labels.

    Only customers whose panel covers the observation end have that row;
    their features are computed from the sparse daily table at that one date.
    """
    at_end = features.panel_rows_at(data.daily, data.obs, date_col="obs_end", windows=(30, 90))
    lab = data.labels()
    return (lab.join(at_end.drop("obs_end"), "customer_id")
            .select("customer_id", "feature_date", *MODEL_FEATURES, *CHURN_LABELS))


def churn_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine panel features on the observation-end date and three labels; stored once."""
    data = ShopData(spark, data_dir)
    return sinks.write_once(_model_dataset(data), f"{data.store}/churn_model_dataset")


def with_segment_group(dataset: DataFrame, segs: DataFrame) -> DataFrame:
    """Adds the segment (``Unknown`` if missing) and the five-way model group."""
    return (dataset.join(segs.select("customer_id", "segment_label"), "customer_id", "left")
            .withColumn("segment_label", F.coalesce("segment_label", F.lit(UNKNOWN)))
            .withColumn("segment_group", segment_group()))


def churn_model_dataset_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model dataset with segment and segment group."""
    data = ShopData(spark, data_dir)
    return with_segment_group(_model_dataset(data), data.segments())


def daily_rollups_sql_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged behaviour and spend roll-ups and their unified daily table.

    The five tables are stored with insert-if-absent on (id, day), so a rerun
    keeps rows already rolled up. Returns the stored unified table.
    """
    data = ShopData(spark, data_dir)
    store = f"{data.store}/rollups"
    behavior = features.behavior_daily(data.clean("events"))
    spend = features.order_spend_daily(features.order_values(data.clean("orders"),
                                                             data.clean("order_items")))

    def roll_up(name: str, rows: DataFrame, id_col: str, tag: str) -> None:
        path = f"{store}/{name}"
        sinks.insert_new(path, rows, [id_col, "activity_date"])
        tagged = clean.tag_ids(spark.read.parquet(path), id_col, tag)
        sinks.insert_new(f"{path}_tagged", tagged, ["global_customer_id", "activity_date"])

    # The two roll-ups are independent jobs; the scheduler runs them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for future in [pool.submit(roll_up, "behavior_daily", behavior, "user_id", CLICKSTREAM_ID_TAG),
                       pool.submit(roll_up, "order_spend_daily", spend, "customer_id", ORDER_ID_TAG)]:
            future.result()
    unified = features.unified_daily(spark.read.parquet(f"{store}/behavior_daily_tagged"),
                                     spark.read.parquet(f"{store}/order_spend_daily_tagged"))
    sinks.insert_new(f"{store}/unified_daily", unified, ["global_customer_id", "feature_date"])
    return spark.read.parquet(f"{store}/unified_daily")
