"""Business rules as ``Column`` expressions.

Each rule is a first-match ``when`` chain, so it runs JVM-side inside
generated code. Thresholds are parameters with the shop's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEVER = 999

# Segment labels.
CHAMPION, LOYAL, RECENT, AT_RISK, LOW_VALUE, NEVER_PURCHASED, UNKNOWN = (
    "Champion", "Loyal", "Recent", "At Risk", "Low Value", "Never Purchased", "Unknown")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def segment_label(recency="recency_days", f_30="f_30", m_30="m_30", *, never: int = NEVER,
                  active_days: int = 30, champion_orders: int = 3, champion_spend: float = 300,
                  loyal_orders: int = 2, lapsed_days: int = 90) -> Column:
    """Six-way recency-frequency-monetary segment, first match wins.

    Never Purchased (recency = 999); Champion (recent, 3+ orders and 300+
    spend in 30 days); Loyal (recent, 2+ orders); Recent (recent, 1+ order);
    At Risk (recency above 90 with an order in 30 days); else Low Value.
    """
    r, f, m = _c(recency), _c(f_30), _c(m_30)
    recent = r <= active_days
    return (F.when(r == never, NEVER_PURCHASED)
            .when(recent & (f >= champion_orders) & (m >= champion_spend), CHAMPION)
            .when(recent & (f >= loyal_orders), LOYAL)
            .when(recent & (f >= 1), RECENT)
            .when((r > lapsed_days) & (f >= 1), AT_RISK)
            .otherwise(LOW_VALUE))


def segment_group(label="segment_label") -> Column:
    """Five model groups over the segment labels."""
    s = _c(label)
    return (F.when(s.isin(CHAMPION, LOYAL), "A_high_value")
            .when(s == RECENT, "B_recent")
            .when(s.isin(LOW_VALUE, AT_RISK), "C_low_or_risky")
            .when(s == NEVER_PURCHASED, "D_never")
            .otherwise("E_other"))


# Idle days above which a customer of each segment counts as churned.
SEGMENT_IDLE_LIMITS = {CHAMPION: 60, LOYAL: 60, RECENT: 45, LOW_VALUE: 90, AT_RISK: 90}


def segmented_churn(days="days_since_last_order", label="segment_label", *, never: int = NEVER,
                    limits: dict[str, int] = SEGMENT_IDLE_LIMITS) -> Column:
    """1 if never ordered, or idle longer than the segment's limit; else 0."""
    d, s = _c(days), _c(label)
    expr = F.when(d == never, 1)
    for seg, limit in limits.items():
        expr = expr.when((s == seg) & (d > limit), 1)
    return expr.otherwise(0).cast("int")


# Retention actions, first match wins: (action, channel, priority, reason).
ACTIONS = {
    "onboarding": ("Onboarding offer", "email", 4,
                   "No purchase on record: welcome the customer with a first-order offer."),
    "winback": ("Win-back coupon", "email", 1,
                "Churn risk is very high: send a coupon to win the customer back."),
    "reminder": ("Reminder message", "push", 2,
                 "Churn risk is elevated: remind the customer of the shop."),
    "upsell": ("Upsell recommendation", "email", 3,
               "Valuable customer who bought this week: suggest related products."),
    "nudge": ("Browse-to-buy nudge", "push", 4,
              "Recent single purchase: nudge browsing towards a second order."),
    "soft_winback": ("Soft win-back", "email", 3,
                     "Lapsed customer who still buys occasionally: gentle win-back."),
    "education": ("Education content", "email", 5,
                  "Low engagement: share content about the catalogue."),
    "none": ("No action", "none", 9, "No rule applies."),
}


def decide_action(p="churn_probability", segment="segment_label", recency="recency_days",
                  f_30="f_30", *, never: int = NEVER, coupon_p: float = 0.80,
                  reminder_p: float = 0.50, upsell_recency: int = 7) -> Column:
    """Struct of (recommended_action, action_reason, action_channel, action_priority)."""
    p, s, r, f = _c(p), _c(segment), _c(recency), _c(f_30)

    def pick(key: str) -> Column:
        action, channel, priority, reason = ACTIONS[key]
        return F.struct(F.lit(action).alias("recommended_action"),
                        F.lit(reason).alias("action_reason"),
                        F.lit(channel).alias("action_channel"),
                        F.lit(priority).cast("int").alias("action_priority"))

    return (F.when(r == never, pick("onboarding"))
            .when(p >= coupon_p, pick("winback"))
            .when(p >= reminder_p, pick("reminder"))
            .when(s.isin(CHAMPION, LOYAL) & (r <= upsell_recency), pick("upsell"))
            .when((s == RECENT) & (f <= 1), pick("nudge"))
            .when(s == AT_RISK, pick("soft_winback"))
            .when(s == LOW_VALUE, pick("education"))
            .otherwise(pick("none")))


def risk_band(p="churn_probability", *, high: float = 0.8, medium: float = 0.4) -> Column:
    """'high' from 0.8, 'medium' from 0.4, else 'low' (NULL included)."""
    p = _c(p)
    return F.when(p >= high, "high").when(p >= medium, "medium").otherwise("low")


# Propensity rules per action: (response, conversion given response, mean 14-day revenue).
PROPENSITY_BASE = {
    "Win-back coupon": (0.35, 0.12, 120.0),
    "Soft win-back": (0.25, 0.08, 120.0),
    "Reminder message": (0.22, 0.06, 80.0),
    "Upsell recommendation": (0.28, 0.15, 180.0),
    "Browse-to-buy nudge": (0.18, 0.05, 80.0),
    "Onboarding offer": (0.15, 0.03, 80.0),
    "Education content": (0.12, 0.02, 80.0),
    "No action": (0.0, 0.0, 80.0),
}
PROPENSITY_OTHER = (0.15, 0.04, 80.0)
# Segment bonus on both rates, and revenue factor per segment.
SEGMENT_BONUS = {CHAMPION: 0.06, LOYAL: 0.06, RECENT: 0.02}
REVENUE_FACTOR = {CHAMPION: 1.25, LOYAL: 1.25, LOW_VALUE: 0.75, NEVER_PURCHASED: 0.60}


def _lookup(key: Column, table: dict, default) -> Column:
    expr = None
    for k, v in table.items():
        expr = (F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def propensity(action="recommended_action", segment="segment_label", p="churn_probability",
               recency="recency_days", *, cap: float = 0.95) -> Column:
    """Struct of (response_prob, conversion_prob, expected_revenue) by the fixed rules."""
    a, s = _c(action), _c(segment)
    p = F.coalesce(_c(p), F.lit(0.0))
    r = F.coalesce(_c(recency), F.lit(NEVER))
    base_resp = _lookup(a, {k: v[0] for k, v in PROPENSITY_BASE.items()}, PROPENSITY_OTHER[0])
    base_conv = _lookup(a, {k: v[1] for k, v in PROPENSITY_BASE.items()}, PROPENSITY_OTHER[1])
    revenue = _lookup(a, {k: v[2] for k, v in PROPENSITY_BASE.items()}, PROPENSITY_OTHER[2])
    bonus = _lookup(s, SEGMENT_BONUS, 0.0)
    factor = _lookup(s, REVENUE_FACTOR, 1.0)
    excess = F.greatest(F.lit(0.0), p - F.lit(0.5))
    rec = (F.when(r <= 7, 0.05).when(r <= 30, 0.02).when(r == NEVER, -0.05)
           .when(r > 90, -0.03).otherwise(0.0))

    def clamp(x: Column) -> Column:
        return F.least(F.lit(cap), F.greatest(F.lit(0.0), x))

    resp = clamp(base_resp + bonus - F.lit(0.05) * excess)
    conv = clamp(base_conv + bonus + rec - F.lit(0.10) * excess)
    return F.struct(resp.alias("response_prob"), conv.alias("conversion_prob"),
                    (resp * conv * revenue * factor).alias("expected_revenue"))
