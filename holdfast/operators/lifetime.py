"""Expected spend of each customer over the coming weeks.

A customer is expected to spend what comparable customers spent in the last
full period: those who had as many orders and had been idle as long when that
period began. Everything is one aggregation per customer and a few dozen rows
of group statistics, so the cost grows with the active days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.schemas import MONEY


def spend_periods(daily: DataFrame, obs: DataFrame, days: int, periods: int) -> DataFrame:
    """``customer_id, period, feature_date, kind, spend`` at the observation end and every ``days`` days before it.

    ``period`` 0 is the observation end. A customer has a row from their first
    active day on. ``kind`` groups customers by orders so far and idle time,
    both up to ``feature_date``; ``spend`` is what follows in the next ``days`` days.
    """
    dated = daily.crossJoin(F.broadcast(obs))  # obs is one row
    day, ordered = F.col("feature_date"), F.col("daily_orders") > 0
    snapshots = []
    for period in range(periods):
        end = F.date_sub("obs_end", period * days)
        snapshots.append(F.struct(
            F.lit(period).alias("period"), F.max(end).alias("feature_date"),
            F.coalesce(F.sum(F.when(day <= end, F.col("daily_orders"))), F.lit(0)).alias("orders"),
            F.min(F.when(ordered & (day <= end), F.datediff(end, day))).alias("idle"),
            F.coalesce(F.sum(F.when((day > end) & (day <= F.date_add(end, days)), F.col("daily_gmv"))), F.lit(0))
            .cast(MONEY).alias("spend")))
    rows = (dated.groupBy("customer_id").agg(F.min("feature_date").alias("first_day"), F.array(*snapshots).alias("s"))
            .select("customer_id", "first_day", F.explode("s").alias("s")).select("customer_id", "first_day", "s.*")
            .where("first_day <= feature_date"))
    kind = F.least("orders", F.lit(3)) * 10 + F.least(F.floor(F.coalesce("idle", F.lit(0)) / days), F.lit(4))
    return rows.select("customer_id", "period", "feature_date", kind.cast("int").alias("kind"), "spend")


def expected_spend(daily: DataFrame, obs: DataFrame, days: int = 90, support: int = 200) -> DataFrame:
    """Expected spend over ``days`` days with a 90% interval, at the observation end and ``days`` before it.

    The mean of each kind of customer leans on the mean of all customers as if
    by ``support`` more of them; kinds with fewer customers take the interval
    of all. ``actual`` is the true spend, NULL at the observation end. Where no
    earlier period exists to learn from, all three numbers are 0.
    """
    rows = spend_periods(daily, obs, days, periods=3)
    spend = F.col("spend").cast("double")
    stats = [F.count("*").alias("n"), F.sum(spend).alias("total"),
             F.percentile_approx(spend, [0.05, 0.95], 10_000).alias("range")]
    # The period before is the newest one whose outcome is known: one row per kind, and one for all kinds.
    learned = rows.where("period > 0").withColumn("period", F.col("period") - 1)
    kinds = learned.groupBy("period", "kind").agg(F.struct(*stats).alias("own"))
    everyone = learned.groupBy("period").agg(F.struct(*stats).alias("all"))
    joined = (rows.where("period < 2").join(F.broadcast(everyone), "period", "left")
              .join(F.broadcast(kinds), ["period", "kind"], "left"))
    known, total = (F.coalesce(F.col(c), F.lit(0)) for c in ("own.n", "own.total"))
    mean = (total + support * F.col("all.total") / F.col("all.n")) / (known + support)
    interval = F.when(known >= support, F.col("own.range")).otherwise(F.col("all.range"))
    expected = F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0))
    return joined.select(
        "customer_id", "feature_date", expected.alias("expected"),
        F.greatest(F.least(F.coalesce(interval[0], F.lit(0.0)), expected), F.lit(0.0)).alias("low"),
        F.greatest(F.coalesce(interval[1], F.lit(0.0)), expected).alias("high"),
        F.when(F.col("period") == 1, F.col("spend")).alias("actual"))
