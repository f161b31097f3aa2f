"""Observation end, churn labels and the RFM snapshot.

All of these run on the sparse daily activity table (one row per customer
and active day) rather than on the dense panel: filler days of the panel
carry zero measures and no order, so every sum and maximum below is the
same, and the work shrinks from customers x days to active days. Each is a
single ``groupBy(customer_id)`` with conditional aggregates; the one-row
observation end is joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import utc_date
from holdfast.functions.rules import NEVER, segment_label, segmented_churn, UNKNOWN
from holdfast.operators.features import month_ends_between
from holdfast.schemas import MONEY

HORIZONS = (30, 60, 90)


def observation_end(daily: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """One row, ``obs_end``: the earlier of the panel's last day and the last event day.

    Without ``events`` it is the panel's last day. A NULL side is ignored.
    """
    panel_end = daily.agg(F.max("feature_date").alias("panel_end"))
    if events is None:
        return panel_end.select(F.col("panel_end").alias("obs_end"))
    event_end = events.agg(F.max(utc_date("event_time")).alias("event_end"))
    return (panel_end.crossJoin(event_end)
            .select(F.least("panel_end", "event_end").alias("obs_end")))


def _with_obs(daily: DataFrame, obs: DataFrame) -> DataFrame:
    # obs holds exactly one row, so the broadcast is bounded.
    return daily.crossJoin(F.broadcast(obs))


def _last_order(daily: DataFrame):
    return F.max(F.when(F.col("daily_orders") > 0, F.col("feature_date")))


def churn_labels_multi(daily: DataFrame, obs: DataFrame,
                       horizons: Sequence[int] = HORIZONS, never: int = NEVER) -> DataFrame:
    """Per customer: last order day, idle days at ``obs_end`` and a churn flag per horizon.

    ``days_since_last_order`` is negative when the last order follows
    ``obs_end`` and 999 when there is none; ``churn_{h}d`` is 1 when it is
    999 or above h.
    """
    agg = (_with_obs(daily, obs).groupBy("customer_id", "obs_end")
           .agg(_last_order(daily).alias("last_order_date")))
    days = F.coalesce(F.datediff("obs_end", "last_order_date"), F.lit(never)).cast("int")
    out = agg.withColumn("days_since_last_order", days)
    for h in horizons:
        d = F.col("days_since_last_order")
        out = out.withColumn(f"churn_{h}d", F.when((d == never) | (d > h), 1).otherwise(0).cast("int"))
    return out.select("customer_id", "obs_end", "last_order_date", "days_since_last_order",
                      *[f"churn_{h}d" for h in horizons])


def forward_churn_labels(daily: DataFrame, obs: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per customer and month end: whether no order follows within each horizon.

    Snapshots are the month ends from the month of the earliest order on, as
    long as the shortest horizon ends by ``obs_end``. A customer has one at
    every month end from their first active day on, also after the last one.
    ``churn_{h}d`` is 0 if an order follows within h days, else 1, and NULL if
    the h days are not over at ``obs_end``.

    Each order day meets only the month ends less than the longest horizon before it.
    """
    orders = daily.where("daily_orders > 0")
    last_end = F.date_sub("obs_end", min(horizons))
    bounds = obs.crossJoin(orders.agg(F.trunc(F.min("feature_date"), "month").alias("first_month")))
    first = daily.groupBy("customer_id").agg(F.min("feature_date").alias("first_day")).crossJoin(F.broadcast(bounds))
    start = F.greatest("first_day", "first_month")
    grid = first.where((start <= last_end) & F.col("first_month").isNotNull()).select(
        "customer_id", "obs_end", F.explode(month_ends_between(start, last_end)).alias("snapshot_date"))
    before = month_ends_between(F.date_sub("feature_date", max(horizons)), F.date_sub("feature_date", 1))
    following = (orders.withColumn("snapshot_date", F.explode(before)).groupBy("customer_id", "snapshot_date")
                 .agg(F.min(F.datediff("feature_date", "snapshot_date")).alias("gap")))
    labels = [F.when(F.date_add("snapshot_date", h) > F.col("obs_end"), None)
              .when(F.col("gap") <= h, 0).otherwise(1).cast("int").alias(f"churn_{h}d") for h in horizons]
    return grid.join(following, ["customer_id", "snapshot_date"], "left").select("customer_id", "snapshot_date", *labels)


def churn_label_90d(daily: DataFrame, days: int = 90) -> DataFrame:
    """Older single-horizon label measured from the panel's last day.

    ``days_since_last_order`` stays NULL for customers who never ordered;
    they count as churned.
    """
    obs = observation_end(daily)
    agg = (_with_obs(daily, obs).groupBy("customer_id", "obs_end")
           .agg(_last_order(daily).alias("last_order_date")))
    d = F.datediff("obs_end", "last_order_date")
    return agg.select(
        "customer_id", "obs_end", "last_order_date", d.cast("int").alias("days_since_last_order"),
        F.when(d.isNull() | (d > days), 1).otherwise(0).cast("int").alias(f"churn_{days}d"))


def rfm_snapshot(daily: DataFrame, obs: DataFrame, days: int = 30, never: int = NEVER) -> DataFrame:
    """Recency at ``obs_end`` and 30-day sums of orders, payments, views and events.

    Sums cover days after ``obs_end`` minus ``days`` with no upper bound, so
    orders after ``obs_end`` still count (and give a negative recency).
    """
    recent = F.col("feature_date") > F.date_sub("obs_end", days)

    def window_sum(col: str):
        return F.coalesce(F.sum(F.when(recent, F.col(col))), F.lit(0))

    agg = (_with_obs(daily, obs).groupBy("customer_id", "obs_end")
           .agg(_last_order(daily).alias("last_order_date"),
                window_sum("daily_orders").cast("long").alias(f"f_{days}"),
                window_sum("daily_gmv").cast(MONEY).alias(f"m_{days}"),
                window_sum("daily_views").cast("long").alias(f"views_{days}"),
                window_sum("daily_events_total").cast("long").alias(f"events_{days}")))
    recency = F.coalesce(F.datediff("obs_end", "last_order_date"), F.lit(never)).cast("int")
    return agg.select("customer_id", recency.alias("recency_days"), f"f_{days}", f"m_{days}",
                      f"views_{days}", f"events_{days}")


def customer_segments(rfm: DataFrame) -> DataFrame:
    """The RFM snapshot with each customer's rule segment."""
    return rfm.withColumn("segment_label", segment_label())


def churn_labels_segmented(labels: DataFrame, segments: DataFrame) -> DataFrame:
    """Churn with a segment-specific idle limit; a missing segment is 'Unknown'."""
    seg = segments.select("customer_id", "segment_label")
    return (labels.join(seg, "customer_id", "left")
            .select("customer_id", "obs_end", "last_order_date", "days_since_last_order",
                    F.coalesce("segment_label", F.lit(UNKNOWN)).alias("segment_label"))
            .withColumn("churn_segmented", segmented_churn()))
