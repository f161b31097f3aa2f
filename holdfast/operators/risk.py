"""Forecast of customers who will not order again soon, from how such customers behaved before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.asof import as_of_join
from holdfast.operators.labels import HORIZONS

SMOOTHING = 10  # customers with the overall rate that each group is topped up with
RECENT = 30     # days in which clicks make a customer active


def states_at(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """``customer_id, feature_date, last_order, active, lapsed_<h>d`` of every customer known by each date of ``dates``.

    ``lapsed_<h>d`` is 1 if no order follows within h days. All values come from
    one as-of join of the active days with the dates and their horizons.
    """
    order = Window.partitionBy("customer_id").orderBy("feature_date")
    running = daily.select("customer_id", F.col("feature_date").alias("day"), F.sum("daily_events_total").over(order).alias("events"),
                           F.max(F.when(F.col("daily_orders") > 0, F.col("feature_date"))).over(order).alias("ordered"))
    first = daily.groupBy("customer_id").agg(F.min("feature_date").alias("first"))
    # dates has a handful of rows.
    wanted = first.join(F.broadcast(dates), F.col("first") <= F.col("feature_date")).select(
        "customer_id", "feature_date", F.explode(F.array(*[F.lit(n) for n in (-RECENT, 0, *HORIZONS)])).alias("offset"))
    found = as_of_join(wanted.withColumn("day", F.date_add("feature_date", F.col("offset"))), running, ["customer_id"], "day")
    at = lambda offset, c: F.max(F.when(F.col("offset") == offset, F.col(c)))
    active = at(0, "events") > F.coalesce(at(-RECENT, "events"), F.lit(0))
    return found.groupBy("customer_id", "feature_date").agg(
        at(0, "ordered").alias("last_order"), active.alias("active"),
        *[F.coalesce((at(h, "ordered") <= F.col("feature_date")).cast("int"), F.lit(1)).alias(f"lapsed_{h}d") for h in HORIZONS])


def churn_risks(daily: DataFrame, obs: DataFrame, back: int = max(HORIZONS)) -> DataFrame:
    """Risks at the observation end and ``back`` days earlier, with what happened since the earlier date.

    Customers are grouped by the days since their last order and by recent clicks.
    A group's risk is the share of the same group that lapsed in the ``back`` days
    before the date, so nothing later than the date is used. Groups are few, and
    their rates are broadcast. Without any earlier customers all risks are 0.5.
    """
    dates = obs.select(F.explode(F.array(*[F.date_sub("obs_end", n * back) for n in range(3)])).alias("feature_date"), "obs_end")
    days = F.datediff("feature_date", "last_order")
    states = states_at(daily, dates.select("feature_date")).withColumn("group", F.coalesce(F.floor(F.sqrt(days)), F.lit(-1)))
    lapsed = [f"lapsed_{h}d" for h in HORIZONS]
    rates = states.groupBy("feature_date", "group", "active").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in lapsed])
    rates = rates.select(F.date_add("feature_date", back).alias("feature_date"), "group", "active", "n", *lapsed)
    whole = rates.groupBy("feature_date").agg(*[(F.sum(c) / F.sum("n")).alias(f"all_{c}") for c in lapsed])
    judged = (states.join(F.broadcast(dates), "feature_date").where(F.col("feature_date") > F.date_sub("obs_end", 2 * back))
              .join(F.broadcast(rates.withColumnsRenamed({c: f"past_{c}" for c in lapsed})), ["feature_date", "group", "active"], "left")
              .join(F.broadcast(whole), "feature_date", "left"))
    risk = lambda h: F.coalesce(
        (F.coalesce(f"past_lapsed_{h}d", F.lit(0)) + SMOOTHING * F.col(f"all_lapsed_{h}d")) / (F.coalesce("n", F.lit(0)) + SMOOTHING),
        F.lit(0.5))
    return judged.select("customer_id", "feature_date", *[risk(h).alias(f"risk_{h}d") for h in HORIZONS],
                         *[F.when(F.col("feature_date") < F.col("obs_end"), F.col(f"lapsed_{h}d")).alias(f"churned_{h}d") for h in HORIZONS])
