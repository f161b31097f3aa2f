"""Retention actions: decide, select, log, plan, budget, record and evaluate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import rules
from holdfast.functions.columns import MICROS_PER_DAY
from holdfast.functions.ranking import row_numbers
from holdfast.operators.asof import as_of_join
from holdfast.operators.clean import valid_orders
from holdfast.schemas import LOG_COLUMNS, MONEY, OUTCOME_COLUMNS, RAW_SCHEMAS
from holdfast.sources.sinks import update_by_key

DEFAULT_COUPON_BUDGET = 5000
REMINDER_ACTION = "send_reminder_email"


def latest_score(scores: DataFrame) -> DataFrame:
    """Each customer's score row with the newest ``feature_date``.

    Among differing rows of the newest date the lowest score wins, NULL
    last. A grouped ``min`` over a struct keeps it a partial aggregation,
    so a customer with a long score history never lands whole in one task.
    """
    best = F.min(F.struct(
        (-F.unix_date("feature_date")).alias("neg_day"),
        F.col("churn_probability_90d").isNull().alias("p_null"),
        F.col("churn_probability_90d").alias("p"),
        F.col("feature_date").alias("d")))
    return (scores.groupBy("customer_id").agg(best.alias("b"))
            .select("customer_id", F.col("b.d").alias("feature_date"),
                    F.col("b.p").alias("churn_probability_90d")))


def decision_dataset(latest: DataFrame, segments: DataFrame) -> DataFrame:
    """Latest scores with segment and RFM values; missing values take defaults."""
    seg = segments.select("customer_id", "segment_label", "recency_days", "f_30", "m_30")
    return (latest.join(seg, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("segment_label", F.lit(rules.UNKNOWN)).alias("segment_label"),
                    F.coalesce("recency_days", F.lit(rules.NEVER)).cast("int").alias("recency_days"),
                    F.coalesce("f_30", F.lit(0)).cast("long").alias("f_30"),
                    F.coalesce("m_30", F.lit(0)).cast(MONEY).alias("m_30"),
                    F.coalesce(F.nanvl("churn_probability_90d", F.lit(None).cast("double")),
                               F.lit(0.0)).alias("churn_probability")))


def decide_actions(decisions: DataFrame) -> DataFrame:
    """Action, reason, channel and priority per row by the first matching rule."""
    return (decisions.withColumn("_d", rules.decide_action())
            .select(*decisions.columns, "_d.*"))


def select_targets(decided: DataFrame, top_risk: int = 500, upsell: int = 300) -> DataFrame:
    """The ``top_risk`` riskiest rows plus the first ``upsell`` upsell rows.

    Both caps apply before repeats of (customer, action) are removed. Each
    cap is a global top-k, which Spark runs as a per-partition top-k and
    a merge of at most k rows per partition.
    """
    risky = decided.orderBy(F.desc("churn_probability"), F.asc("customer_id")).limit(top_risk)
    ups = (decided.where(F.col("segment_label").isin(rules.CHAMPION, rules.LOYAL)
                         & (F.col("recommended_action") == rules.ACTIONS["upsell"][0]))
           .orderBy("customer_id").limit(upsell))
    return risky.unionByName(ups).dropDuplicates(["customer_id", "recommended_action"])


def run_id_for(now: Column, model_version: Column) -> Column:
    """``run_`` plus 10 hex digits of the MD5 of run time (epoch microseconds) and model version.

    The same run gets the same id in every session time zone, so a retry replaces it.
    """
    text = F.concat(F.unix_micros(now).cast("string"), F.lit(":"), F.coalesce(model_version, F.lit("")))
    return F.concat(F.lit("run_"), F.substring(F.md5(text), 1, 10))


def intervention_log(targets: DataFrame, run_id: Column, model_version: str, now: Column,
                     start_id: int) -> DataFrame:
    """Log rows for the selected targets: run id, time, version, ids by customer and action; outcomes NULL."""
    numbered = row_numbers(targets, [F.asc("customer_id"), F.asc("recommended_action")],
                           name="intervention_id", start=start_id)
    schema = RAW_SCHEMAS["retention_log"]
    cols = {
        "run_id": run_id, "action_ts": now, "model_version": F.lit(model_version),
        "notes": F.lit(None), **{c: F.lit(None) for c in OUTCOME_COLUMNS},
    }
    return numbered.select(*[
        (cols[c] if c in cols else F.col(c)).cast(schema[c].dataType).alias(c) for c in LOG_COLUMNS])


def execution_plan(log: DataFrame, templates: DataFrame, now: Column) -> DataFrame:
    """Planned sends: each log row matched to templates by segment and risk band.

    No match keeps one row with NULL template fields; the channel is the
    template's. ``planned_at`` is ``now`` and the send one hour later.
    """
    t = templates.select(F.col("segment_label").alias("_t_seg"), F.col("risk_band").alias("_t_band"),
                         "channel", "offer_type", "message_template")
    banded = log.withColumn("_band", rules.risk_band())
    cond = (banded["segment_label"] == t["_t_seg"]) & (banded["_band"] == t["_t_band"])
    return (banded.join(t, cond, "left")
            .select("intervention_id", "customer_id", "segment_label", "churn_probability",
                    "recommended_action", now.alias("planned_at"),
                    (now + F.expr("INTERVAL 1 HOUR")).alias("scheduled_send_ts"),
                    "channel", "offer_type", "message_template", F.lit("planned").alias("status")))


def coupon_budget(budget: DataFrame, today: Column, default: int = DEFAULT_COUPON_BUDGET) -> DataFrame:
    """One row, ``max_coupons`` for ``today``; the default when absent or NULL.

    Two rows for the same day fail the job.
    """
    day = budget.where(F.col("budget_date") == today)
    agg = day.agg(F.count(F.lit(1)).alias("n"), F.max("max_coupons").alias("m"))
    return agg.select(
        F.when(F.col("n") > 1, F.raise_error(F.lit("coupon budget lists today twice")))
        .otherwise(F.coalesce(F.col("m"), F.lit(default))).cast("int").alias("max_coupons"))


def allocate_budget(log: DataFrame, budget: DataFrame) -> DataFrame:
    """Rank coupon and other actions by risk and downgrade coupons past the budget.

    ``priority_rank`` numbers rows within each ``is_coupon`` class by
    probability descending (NULL first), ties by id; it is a distributed
    rank, not a window over the two classes.
    """
    flagged = log.select("intervention_id", "customer_id", "segment_label", "churn_probability",
                         "recommended_action",
                         F.lower("recommended_action").contains("coupon").cast("int").alias("is_coupon"))
    ranked = row_numbers(flagged, [F.desc_nulls_first("churn_probability"), F.asc("intervention_id")],
                         group=["is_coupon"], name="priority_rank")
    # budget is one row.
    out = ranked.crossJoin(F.broadcast(budget))
    final = (F.when((F.col("is_coupon") == 1) & (F.col("priority_rank") > F.col("max_coupons")),
                    F.lit(REMINDER_ACTION)).otherwise(F.col("recommended_action")))
    return out.select("intervention_id", "customer_id", "segment_label", "churn_probability",
                      "recommended_action", final.alias("final_action"), "is_coupon",
                      "priority_rank")


def pending(log: DataFrame) -> DataFrame:
    """Log rows still waiting for an outcome."""
    return log.where(F.col("outcome_ts").isNull())


def record_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fill the outcome columns of pending rows from the outcome feed.

    Rows with an outcome already, and feed rows for unknown ids, are left
    alone; nothing is inserted, so a second run changes nothing.
    """
    return update_by_key(log, outcomes, ["intervention_id"], list(OUTCOME_COLUMNS),
                         where=F.col("outcome_ts").isNull())


def observed_outcomes(actions: DataFrame, orders: DataFrame, payments: DataFrame, events: DataFrame,
                      days: int = 14) -> DataFrame:
    """One outcome row per action whose window of ``days`` ends no later than the last event.

    A customer responded with an order or any event after the action and within
    the window. The last event up to the window's end decides that, so events
    never multiply actions or orders; orders and their payments are summed apart.
    """
    ends = F.timestamp_micros(F.unix_micros("action_ts") + days * MICROS_PER_DAY)
    covered = events.agg(F.max("event_time").alias("covered"))  # one row
    actions = (actions.select("intervention_id", "customer_id", "action_ts", ends.alias("outcome_ts"))
               .join(F.broadcast(covered), F.col("outcome_ts") <= F.col("covered")).drop("covered"))
    customers = actions.select("customer_id").distinct()
    clicks = (events.select(F.col("user_id").alias("customer_id"), F.col("event_time").alias("outcome_ts"))
              .join(customers, "customer_id", "left_semi").distinct().withColumn("last_click", F.col("outcome_ts")))
    actions = as_of_join(actions, clicks, ["customer_id"], "outcome_ts", block="day")
    bought = valid_orders(orders).join(customers, "customer_id", "left_semi")
    paid = payments.join(bought.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"))
    bought = bought.join(paid, "order_id", "left").select("customer_id", "order_purchase_ts", "paid")
    sales = (actions.select("intervention_id", "customer_id", "action_ts", "outcome_ts").join(bought, "customer_id")
             .where((F.col("order_purchase_ts") > F.col("action_ts")) & (F.col("order_purchase_ts") <= F.col("outcome_ts")))
             .groupBy("intervention_id").agg(F.sum("paid").alias("revenue"), F.lit(True).alias("converted")))
    converted = F.coalesce("converted", F.lit(False))
    clicked = F.coalesce(F.col("last_click") > F.col("action_ts"), F.lit(False))
    return actions.join(sales, "intervention_id", "left").select(
        "intervention_id", (converted | clicked).alias("responded"), converted.alias("converted_14d"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue_14d"), "outcome_ts", F.lit("observed").alias("outcome_source"))


def response_propensity(log: DataFrame) -> DataFrame:
    """Expected response, conversion and 14-day revenue of each logged action."""
    return (log.select("intervention_id", rules.propensity().alias("_p"))
            .select("intervention_id", "_p.*"))


def effectiveness(log: DataFrame, by: Sequence[str] = ("recommended_action",),
                  count_name: str = "n_interventions") -> DataFrame:
    """Response, conversion and mean revenue over actions with an outcome."""
    done = log.where(F.col("outcome_ts").isNotNull())
    return (done.groupBy(*by)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.avg(F.col("responded").cast("int")).alias("response_rate"),
                 F.avg(F.col("converted_14d").cast("int")).alias("conversion_rate"),
                 F.avg("revenue_14d").cast("double").alias("avg_revenue_14d")))
