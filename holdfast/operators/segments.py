"""Monthly segments, transitions between them, the Markov matrix and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.rules import segment_label
from holdfast.operators.asof import as_of_join
from holdfast.operators.features import NO_ORDER_RECENCY
from holdfast.schemas import MONEY


def snapshot_months(obs: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` month starts ending with the month of ``obs_end``, with month ends.

    ``obs`` is the one-row observation end, so the output has ``n`` rows.
    """
    start = F.trunc("obs_end", "month")
    return (obs.select(F.explode(F.sequence(F.lit(n - 1), F.lit(0), F.lit(-1))).alias("k"), start.alias("m"))
            .select(F.add_months("m", -F.col("k")).alias("month_start"))
            .select("month_start", F.last_day("month_start").alias("month_end")))


def features_as_of(daily: DataFrame, months: DataFrame) -> DataFrame:
    """For each customer and month, the panel row dated last on or before the month end.

    The panel runs densely from each customer's first to last active day, so
    that row is the one on the month end or, when the panel stops earlier,
    the customer's last row; customers whose panel starts after a month end
    are absent from it. Trailing sums are the running total on that day less
    the one 30 days before, and both come from one as-of join with the active
    days, so no active day meets more than one month.
    """
    order = Window.partitionBy("customer_id").orderBy("feature_date")
    running = daily.select("customer_id", "feature_date", F.sum("daily_orders").over(order).alias("orders"),
                           F.sum("daily_gmv").over(order).alias("gmv"),
                           F.max(F.when(F.col("daily_orders") > 0, F.col("feature_date"))).over(order).alias("last_order"))
    spans = daily.groupBy("customer_id").agg(F.min("feature_date").alias("first"), F.max("feature_date").alias("last"))
    # months has a handful of rows.
    wanted = spans.join(F.broadcast(months), F.col("first") <= F.col("month_end")).select(
        "customer_id", "month_start", "month_end", F.least("month_end", "last").alias("day"))
    days = wanted.withColumn("feature_date", F.explode(F.array("day", F.date_sub("day", 30))))
    found = as_of_join(days, running, ["customer_id"], "feature_date")
    on_day = F.col("feature_date") == F.col("day")
    change = lambda c: F.sum(F.when(on_day, F.col(c)).otherwise(-F.col(c)))
    recency = F.datediff("day", F.max(F.when(on_day, F.col("last_order"))))
    return found.groupBy("customer_id", "month_start", "month_end", "day").agg(
        F.coalesce(recency, F.lit(NO_ORDER_RECENCY)).cast("int").alias("recency_days"),
        change("orders").cast("long").alias("f_30"), change("gmv").cast(MONEY).alias("m_30")).withColumnRenamed("day", "feature_date")


def monthly_segments(as_of: DataFrame) -> DataFrame:
    """Rule segment of every customer at every month, labelled by month start."""
    return as_of.select("customer_id", F.col("month_start").alias("snapshot_month"),
                        segment_label().alias("segment_label"))


def segment_transitions(monthly: DataFrame) -> DataFrame:
    """Previous month's label and whether the customer moved.

    The customer's first month keeps a NULL previous label and
    ``transitioned`` false. The window holds one row per month per customer.
    """
    w = Window.partitionBy("customer_id").orderBy("snapshot_month")
    prev = F.lag("segment_label").over(w)
    return (monthly.select("customer_id", "snapshot_month", prev.alias("prev_segment_label"),
                           "segment_label")
            .withColumn("transitioned", F.coalesce(
                F.col("prev_segment_label").isNotNull()
                & (F.col("prev_segment_label") != F.col("segment_label")), F.lit(False))))


def markov_matrix(transitions: DataFrame) -> DataFrame:
    """Counts and probabilities of each observed (previous, current) segment pair.

    The window runs over the aggregated pairs, at most labels squared rows.
    """
    counts = (transitions.where(F.col("prev_segment_label").isNotNull())
              .groupBy("prev_segment_label", "segment_label").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("prev_segment_label"))
    return (counts.withColumn("transition_prob", F.col("n") / total)
            .orderBy("prev_segment_label", F.desc("transition_prob"), "segment_label"))


def latest_shares(transitions: DataFrame) -> DataFrame:
    """Share of each segment among customers in the latest snapshot month."""
    latest = transitions.agg(F.max("snapshot_month").alias("snapshot_month"))
    rows = transitions.join(F.broadcast(latest), "snapshot_month")
    counts = rows.groupBy("segment_label").agg(F.count(F.lit(1)).alias("n"))
    # One row: the number of customers in the latest month.
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "segment_label", (F.col("n") / F.col("_total")).alias("share"))


def share_forecast(shares: DataFrame, matrix: DataFrame, steps: int = 6) -> DataFrame:
    """Apply the transition matrix to the segment shares ``steps`` times.

    A label with no outgoing row keeps its whole share. Every label of the
    shares or the matrix appears at every step, possibly with share 0. Both
    inputs are bounded by the number of segment labels, so every join is a
    broadcast of at most labels squared rows. Each step is checkpointed, so
    step k reads step k-1's stored shares instead of recomputing the chain.
    """
    spark = shares.sparkSession
    labels = (shares.select("segment_label")
              .union(matrix.select(F.col("prev_segment_label").alias("segment_label")))
              .union(matrix.select("segment_label")).distinct())
    has_out = matrix.select(F.col("prev_segment_label").alias("a")).distinct()
    stay = (labels.join(has_out, labels["segment_label"] == has_out["a"], "left_anti")
            .select(F.col("segment_label").alias("a"), F.col("segment_label").alias("b"),
                    F.lit(1.0).alias("p")))
    step_matrix = (matrix.select(F.col("prev_segment_label").alias("a"),
                                 F.col("segment_label").alias("b"),
                                 F.col("transition_prob").alias("p"))
                   .unionByName(stay))
    labels = labels.checkpoint(eager=True)
    step_matrix = step_matrix.checkpoint(eager=True)
    current = shares.select(F.col("segment_label").alias("a"), F.col("share").alias("s"))
    out = None
    for k in range(1, steps + 1):
        nxt = (current.join(F.broadcast(step_matrix), "a")
               .groupBy(F.col("b").alias("segment_label"))
               .agg(F.sum(F.col("s") * F.col("p")).alias("share")))
        full = (labels.join(F.broadcast(nxt), "segment_label", "left")
                .select(F.lit(k).alias("step"), "segment_label",
                        F.coalesce("share", F.lit(0.0)).alias("share"))
                .checkpoint(eager=True))
        out = full if out is None else out.unionByName(full)
        current = full.select(F.col("segment_label").alias("a"), F.col("share").alias("s"))
    if out is None:
        return spark.createDataFrame([], "step int, segment_label string, share double")
    return out


def segment_churn_summary(segments: DataFrame, labels: DataFrame) -> DataFrame:
    """Per segment: customers, 30-day spend and churned counts per horizon."""
    return (segments.join(labels, "customer_id")
            .groupBy("segment_label")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.sum("m_30").cast(MONEY).alias("spend_30d"),
                 *[F.count_if(F.col(f"churn_{h}d") == 1).alias(f"churned_{h}d") for h in (30, 60, 90)]))
