"""The clickstream as a Structured Streaming source.

Three streaming jobs:

- ``ingest_clean_events`` cleans rows as files arrive and appends them to the
  clean event table. The file source and the Parquet sink both keep their
  progress in the checkpoint, so a restart resumes exactly where the last
  committed batch ended: nothing is lost or written twice.
- ``stream_daily_counts`` keeps the counts of each visitor and UTC day in the
  streaming state store and emits updated totals with each batch. The sink
  writes each batch's updates into its own ``batch_id`` partition with dynamic
  overwrite, so a batch replayed after a failure replaces its own output; the
  current table takes, per (visitor, day), the row of the latest batch. There
  is no watermark: a row counts however late it arrives, and the state grows
  with the result. ``build_session`` therefore keeps state in RocksDB, on
  disk, instead of in memory.
- ``stream_risk_alerts`` joins events with the stored churn scores and keeps
  one alert per customer and score in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import utc_date
from holdfast.operators.clean import clean_events
from holdfast.operators.features import PANEL_EVENT_NAMES
from holdfast.schemas import RAW_SCHEMAS


def raw_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Raw clickstream files under ``source`` (a folder or glob) as a stream, in file order."""
    return (spark.readStream.schema(RAW_SCHEMAS["web_events"])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def ingest_clean_events(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True) -> None:
    """Clean arriving clickstream rows and append them to the clean event table at ``sink``."""
    writer = (clean_events(raw_event_stream(spark, source))
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    (writer.trigger(availableNow=True) if available_now else writer).start(sink).awaitTermination()


def daily_count_updates(events: DataFrame) -> DataFrame:
    """Streaming counts per visitor and UTC day."""
    names = PANEL_EVENT_NAMES
    return (events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
            .groupBy(F.col("user_id").alias("customer_id"), utc_date("event_time").alias("feature_date"))
            .agg(*[F.count_if(F.col("event_type").isin(*v)).alias(k) for k, v in names.items()],
                 F.count(F.lit(1)).alias("daily_events_total")))


def write_updates(updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> None:
    """Write the updated rows of a stateful stream to ``sink``, each batch to its own partition."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(sink))

    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    (writer.trigger(availableNow=True) if available_now else writer).start().awaitTermination()


def latest_rows(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """The latest emitted row per (customer_id, feature_date) from the update log at ``sink``."""
    updates = (spark.read.schema(f"{schema}, batch_id long") if schema else spark.read).parquet(sink)
    w = Window.partitionBy("customer_id", "feature_date").orderBy(F.desc("batch_id"))
    return (updates.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .drop("_r", "batch_id"))


def stream_daily_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True) -> None:
    """Maintain per-visitor daily counts at ``sink`` from the stream at ``source``."""
    write_updates(daily_count_updates(clean_events(raw_event_stream(spark, source))), sink, checkpoint, available_now)


def risk_periods(scores: DataFrame, least: float = 0.5) -> DataFrame:
    """``customer_id, feature_date, churn_probability_90d, until``: the days on which a score marks a risk.

    A score holds from the day after its date up to the customer's next score
    date, ``until`` (NULL for the newest). Of several scores of one date the
    lowest counts. Only scores of ``least`` or more are returned.
    """
    dated = (scores.where("customer_id IS NOT NULL AND feature_date IS NOT NULL").groupBy("customer_id", "feature_date")
             .agg(F.min("churn_probability_90d").alias("churn_probability_90d")))
    following = F.lead("feature_date").over(Window.partitionBy("customer_id").orderBy("feature_date"))
    score = F.col("churn_probability_90d")
    return dated.withColumn("until", following).where((score >= least) & ~F.isnan(score))


def risk_alert_updates(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Streaming alerts: the events of customers who come back while their score marks a churn risk."""
    day = utc_date("event_time")
    held = (F.col("user_id") == F.col("customer_id")) & (day > F.col("feature_date")) & \
        (F.col("until").isNull() | (day <= F.col("until")))
    return (events.where("event_time IS NOT NULL AND user_id IS NOT NULL").join(risk_periods(scores), held)
            .groupBy("customer_id", "feature_date", "churn_probability_90d")
            .agg(F.min("event_time").alias("first_event_time"), F.count(F.lit(1)).alias("n_events")))


ALERT_SCHEMA = ("customer_id string, feature_date date, churn_probability_90d double, first_event_time timestamp, "
                "n_events long")


def stream_risk_alerts(spark: SparkSession, source: str, scores: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> None:
    """Maintain risk alerts at ``sink``: a row when an alert's first event arrives, and again as more arrive."""
    write_updates(risk_alert_updates(clean_events(raw_event_stream(spark, source)), scores), sink, checkpoint,
                  available_now)
