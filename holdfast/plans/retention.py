"""Jobs for recommendations and retention actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import utc_date
from holdfast.operators import interventions as iv
from holdfast.operators import recommend
from holdfast.operators.clean import valid_orders
from holdfast.plans.common import ShopData
from holdfast.schemas import LOG_COLUMNS, LOG_REQUIRED, OUTCOME_COLUMNS
from holdfast.session import shared_dir
from holdfast.sources import sinks

DEFAULT_MODEL_VERSION = "logistic_v1"
LATEST_SCORE_VIEW = "customer_latest_churn_score"


def generate_interventions_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run id that a run at each logged time and model version gets when the caller names none."""
    log = ShopData(spark, data_dir).raw("retention_log").select("action_ts", "model_version").distinct()
    return log.withColumn("run_id", iv.run_id_for(F.col("action_ts"), F.col("model_version")))


# ---------------------------------------------------------------- products

def copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-purchase line-pair counts of every ordered product pair."""
    return recommend.copurchase_pairs(ShopData(spark, data_dir).clean("order_items"))


def copurchase_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` partners per product; stores the pairs and replaces the recommendations."""
    data = ShopData(spark, data_dir)
    pairs = sinks.replace(copurchase_pairs(spark, data_dir), f"{data.store}/copurchase_pairs")
    return sinks.replace(recommend.top_recommendations(pairs, k),
                         f"{data.store}/product_recommendations")


def collaborative_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five new products per visitor, learned from who touched what; stores them and their hit rate on held-out products."""
    data = ShopData(spark, data_dir)
    shared_dir(spark)
    seen = recommend.interactions(data.clean("events")).checkpoint()
    sinks.replace(recommend.hit_rate(seen), f"{data.store}/reports/recommendation_hit_rate")
    return sinks.replace(recommend.recommend_new(seen), f"{data.store}/visitor_recommendations")


# ---------------------------------------------------------------- scores and decisions

def latest_churn_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's newest stored score, exposed as a named view."""
    data = ShopData(spark, data_dir)
    return sinks.register_view(iv.latest_score(data.raw("churn_scores")), LATEST_SCORE_VIEW)


def _decisions(data: ShopData) -> DataFrame:
    latest = iv.latest_score(data.raw("churn_scores"))
    return iv.decide_actions(iv.decision_dataset(latest, data.segments()))


def customer_action_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention action, reason, channel and priority for every scored customer."""
    return _decisions(ShopData(spark, data_dir))


def _store_log(data: ShopData, log: DataFrame) -> DataFrame:
    """Make ``log`` the current version of the stored action log, if it keeps the log's rules."""
    if not sinks.check_contract(log, "intervention_id", LOG_REQUIRED).isEmpty():
        raise ValueError("action-log rows break the log's key or NOT NULL rules")
    return sinks.replace(log.select(*LOG_COLUMNS), f"{data.store}/action_log")


def _action_log(data: ShopData) -> DataFrame:
    """The stored action log; on first use it starts as the logged history."""
    log = sinks.current(data.spark, f"{data.store}/action_log")
    return _store_log(data, data.raw("retention_log")) if log is None else log


def default_run_time(data: ShopData) -> dt.datetime:
    """Start of the UTC day after the observation end: when a run acts on it."""
    obs_end = data.obs.first()["obs_end"]
    return dt.datetime.combine(obs_end + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def _run_id(spark: SparkSession, now: dt.datetime, model_version: str) -> str:
    return spark.range(1).select(iv.run_id_for(F.lit(now).cast("timestamp"), F.lit(model_version))).first()[0]


def _new_actions(data: ShopData, log: DataFrame, run_id: str, now: dt.datetime, model_version: str,
                 top_risk: int = 500, upsell: int = 300) -> DataFrame:
    """This run's rows, with ids above all in ``log`` and in the outcome feed.

    The rows (at most ``top_risk + upsell``) are checkpointed, so the decisions behind them are made once.
    """
    shared_dir(data.spark)
    ids = log.select("intervention_id").unionAll(data.raw("action_outcomes").select("intervention_id"))
    start = (ids.agg(F.max("intervention_id")).first()[0] or 0) + 1
    targets = iv.select_targets(_decisions(data), top_risk, upsell)
    return iv.intervention_log(targets, F.lit(run_id), model_version, F.lit(now).cast("timestamp"), start).checkpoint()


def generate_interventions(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                           model_version: str = DEFAULT_MODEL_VERSION,
                           top_risk: int = 500, upsell: int = 300) -> DataFrame:
    """Select this run's targets, append them to the stored action log and return them.

    Rerunning the same run replaces its rows. A run that already has outcomes
    stays as it is, since a booked outcome never changes.
    """
    data = ShopData(spark, data_dir)
    now = now or default_run_time(data)
    run_id = _run_id(spark, now, model_version)
    log = _action_log(data)
    this_run = F.col("run_id") == run_id
    if log.where(this_run & F.col("outcome_ts").isNotNull()).isEmpty():
        others = log.where(~this_run)
        rows = _new_actions(data, others, run_id, now, model_version, top_risk, upsell)
        log = _store_log(data, others.unionByName(rows))
    return log.where(this_run)


def retention_action_cycle(spark: SparkSession, data_dir: str, now: dt.datetime | None = None,
                           model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """One whole retention cycle on the stored action log; returns the log with each row's final action.

    Reported outcomes are booked first, then this run's actions are added,
    unless the log holds the run already. Over the whole log, coupons are
    capped at the budget of the day of ``now``, sends are planned, and the
    effectiveness report is written. Repeating the cycle changes nothing; a
    later outcome feed closes this run's actions too.
    """
    data = ShopData(spark, data_dir)
    now = now or default_run_time(data)
    run_id = _run_id(spark, now, model_version)
    log = iv.record_outcomes(_action_log(data), data.raw("action_outcomes"))
    if log.where(F.col("run_id") == run_id).isEmpty():
        log = log.unionByName(_new_actions(data, log, run_id, now, model_version))
    log = _store_log(data, log)
    now_col = F.lit(now).cast("timestamp")
    sinks.replace(iv.execution_plan(log, data.raw("message_templates"), now_col), f"{data.store}/intervention_plan")
    sinks.replace(iv.effectiveness(log), f"{data.store}/intervention_effectiveness")
    budget = iv.coupon_budget(data.raw("coupon_budget"), utc_date(now_col))
    final = sinks.replace(iv.allocate_budget(log, budget), f"{data.store}/coupon_allocation")
    return log.join(final.select("intervention_id", "final_action"), "intervention_id").select(
        "intervention_id", "run_id", "action_ts", "customer_id", "segment_label", "churn_probability",
        "recommended_action", "final_action", *OUTCOME_COLUMNS)


def _log_time(log: DataFrame) -> dt.datetime:
    return log.agg(F.max("action_ts")).first()[0]


def intervention_execution_plan(spark: SparkSession, data_dir: str,
                                now: dt.datetime | None = None) -> DataFrame:
    """Planned sends for every logged action; replaces the stored plan.

    ``now`` defaults to the time of the latest logged action.
    """
    data = ShopData(spark, data_dir)
    log = data.raw("retention_log")
    now = now or _log_time(log)
    plan = iv.execution_plan(log, data.raw("message_templates"), F.lit(now).cast("timestamp"))
    return sinks.replace(plan, f"{data.store}/intervention_plan")


def coupon_budget_allocation(spark: SparkSession, data_dir: str,
                             today: dt.date | None = None) -> DataFrame:
    """Coupons ranked by risk and capped at the day's budget; replaces the stored allocation.

    ``today`` defaults to the UTC date of the latest logged action.
    """
    data = ShopData(spark, data_dir)
    log = data.raw("retention_log")
    if today is None:
        today = log.agg(F.max(utc_date("action_ts"))).first()[0]
    budget = iv.coupon_budget(data.raw("coupon_budget"), F.lit(today).cast("date"))
    return sinks.replace(iv.allocate_budget(log, budget), f"{data.store}/coupon_allocation")


def pending_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged actions still waiting for an outcome."""
    return iv.pending(ShopData(spark, data_dir).raw("retention_log"))


def record_intervention_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill reported outcomes into the stored action log; returns the logged history with them.

    The updated log is written to a new version folder and then made
    current, so readers of the old version are never disturbed. Actions that
    ``generate_interventions`` added are updated too, but not returned. Outcomes
    that the stored log has from elsewhere don't change the returned rows.
    """
    data = ShopData(spark, data_dir)
    reported = data.raw("action_outcomes")
    _store_log(data, iv.record_outcomes(_action_log(data), reported))
    return iv.record_outcomes(data.raw("retention_log"), reported)


def observed_action_outcomes(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """What customers did within ``days`` of each pending action, from orders and clicks.

    Only actions whose window the clickstream covers are judged. The outcomes are
    also written into the pending rows of the stored action log.
    """
    data = ShopData(spark, data_dir)
    outcomes = sinks.replace(
        iv.observed_outcomes(iv.pending(data.raw("retention_log")), data.clean("orders"), data.clean("payments"),
                             data.clean("events"), days), f"{data.store}/observed_outcomes")
    _store_log(data, iv.record_outcomes(_action_log(data), outcomes))
    return outcomes


def winback_recommendations(spark: SparkSession, data_dir: str, k: int = 5, risk: float = 0.5) -> DataFrame:
    """``k`` products for each customer at risk of leaving, by what is bought together with their own purchases."""
    data = ShopData(spark, data_dir)
    latest = iv.latest_score(data.raw("churn_scores"))
    at_risk = latest.where((F.col("churn_probability_90d") >= risk) & ~F.isnan("churn_probability_90d")).select("customer_id")
    items = data.clean("order_items")
    bought = (valid_orders(data.clean("orders")).select("order_id", "customer_id").join(at_risk, "customer_id", "left_semi")
              .join(items, "order_id").where("product_id IS NOT NULL").select("customer_id", "product_id").distinct())
    return recommend.recommend_from_pairs(at_risk, bought, recommend.copurchase_pairs(items), items, k)


def intervention_response_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected response, conversion and revenue of each logged action."""
    return iv.response_propensity(ShopData(spark, data_dir).raw("retention_log"))


def intervention_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effectiveness per recommended action; replaces the stored report."""
    data = ShopData(spark, data_dir)
    return sinks.replace(iv.effectiveness(data.raw("retention_log")),
                         f"{data.store}/intervention_effectiveness")


def intervention_effectiveness_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effectiveness per segment and recommended action; replaces the stored report."""
    data = ShopData(spark, data_dir)
    report = iv.effectiveness(data.raw("retention_log"), by=("segment_label", "recommended_action"),
                              count_name="n")
    return sinks.replace(report, f"{data.store}/intervention_effectiveness_by_segment")


def action_log_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action-log rows that break its key or NOT NULL rules."""
    log = ShopData(spark, data_dir).raw("retention_log")
    return sinks.check_contract(log, "intervention_id", LOG_REQUIRED)
