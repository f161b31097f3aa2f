"""Reference SQL of the jobs, for cross-checking them on an independent engine.

Each ``<QUERY>_SQL`` constant states in plain SQL (DuckDB dialect, over the
raw tables registered as views under their own names) what one job
returns. The test suite runs these on DuckDB and compares them with the
Spark jobs. Shared steps (clean tables, the daily panel) are written once
as CTE fragments and composed below.
"""

# UTC calendar date of a timestamp and of epoch milliseconds.
_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us({0}) / 86400000000) AS INTEGER))"
_UTC_DATE_MS = "(DATE '1970-01-01' + CAST(floor({0} / 86400000.0) AS INTEGER))"


def _utc_date(col: str) -> str:
    return _UTC_DATE.format(col)


# Clean orders: status lower-cased, timestamps renamed, one row per order id
# (the survivor sorts first on the other columns, ascending, NULLs last).
CLEAN_ORDERS_CTE = """
c_orders_all AS (
  SELECT order_id, customer_id, lower(order_status) AS order_status,
         order_purchase_timestamp AS order_purchase_ts, order_approved_at AS order_approved_ts,
         order_delivered_carrier_date AS order_delivered_carrier_ts,
         order_delivered_customer_date AS order_delivered_customer_ts,
         order_estimated_delivery_date AS order_estimated_delivery_ts
  FROM shop_orders),
c_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      customer_id NULLS LAST, order_status NULLS LAST, order_purchase_ts NULLS LAST,
      order_approved_ts NULLS LAST, order_delivered_carrier_ts NULLS LAST,
      order_delivered_customer_ts NULLS LAST, order_estimated_delivery_ts NULLS LAST) AS rn
    FROM c_orders_all) WHERE rn = 1),
c_valid AS (
  SELECT * FROM c_orders
  WHERE order_purchase_ts IS NOT NULL AND order_status IS NOT NULL
    AND order_status NOT IN ('canceled', 'unavailable'))"""

CLEAN_ITEMS_CTE = """
c_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY
      product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST,
      price NULLS LAST, freight_value NULLS LAST) AS rn
    FROM order_lines) WHERE rn = 1)"""

CLEAN_CUSTOMERS_CTE = """
c_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      customer_unique_id NULLS LAST, customer_zip_code_prefix NULLS LAST,
      customer_city NULLS LAST, customer_state NULLS LAST) AS rn
    FROM shop_customers) WHERE rn = 1)"""

CLEAN_PRODUCTS_CTE = """
c_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
      product_category_name NULLS LAST, product_name_length NULLS LAST,
      product_description_length NULLS LAST, product_photos_qty NULLS LAST,
      product_weight_g NULLS LAST, product_length_cm NULLS LAST,
      product_height_cm NULLS LAST, product_width_cm NULLS LAST) AS rn
    FROM shop_products) WHERE rn = 1)"""

CLEAN_REVIEWS_CTE = """
c_reviews AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY
      order_id NULLS LAST, review_score NULLS LAST, review_comment_title NULLS LAST,
      review_comment_message NULLS LAST, review_creation_date NULLS LAST,
      review_answer_timestamp NULLS LAST) AS rn
    FROM order_reviews) WHERE rn = 1)"""

CLEAN_PAYMENTS_CTE = """
c_payments AS (
  SELECT order_id, payment_sequential, lower(payment_type) AS payment_type,
         payment_installments, payment_value
  FROM order_payments)"""

CLEAN_EVENTS_CTE = """
c_events AS (
  SELECT make_timestamptz(timestamp_ms * 1000) AS event_time, visitorid AS user_id,
         lower(event) AS event_type, itemid AS product_id, transactionid AS transaction_id
  FROM web_events)"""

CLEAN_ORDERS_SQL = f"WITH {CLEAN_ORDERS_CTE}\nSELECT * FROM c_orders"
VALID_ORDERS_SQL = f"WITH {CLEAN_ORDERS_CTE}\nSELECT * FROM c_valid"
CLEAN_ORDER_ITEMS_SQL = f"WITH {CLEAN_ITEMS_CTE}\nSELECT * FROM c_items"
CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS_CTE}\nSELECT * FROM c_customers"
CLEAN_PAYMENTS_SQL = f"WITH {CLEAN_PAYMENTS_CTE}\nSELECT * FROM c_payments"
CLEAN_REVIEWS_SQL = f"WITH {CLEAN_REVIEWS_CTE}\nSELECT * FROM c_reviews"
CLEAN_PRODUCTS_SQL = f"WITH {CLEAN_PRODUCTS_CTE}\nSELECT * FROM c_products"
CLEAN_EVENTS_SQL = f"WITH {CLEAN_EVENTS_CTE}\nSELECT * FROM c_events"

# Sparse daily activity (full outer join of order and event days), the dense
# panel with trailing sums by row frames, and the observation end.
PANEL_CTES = f"""{CLEAN_ORDERS_CTE}, {CLEAN_PAYMENTS_CTE}, {CLEAN_EVENTS_CTE},
pay AS (SELECT order_id, sum(payment_value) AS paid FROM c_payments GROUP BY order_id),
od AS (
  SELECT v.customer_id, {_utc_date('v.order_purchase_ts')} AS d,
         count(*) AS daily_orders, coalesce(sum(p.paid), 0) AS daily_gmv
  FROM c_valid v LEFT JOIN pay p USING (order_id) GROUP BY 1, 2),
ev AS (
  SELECT user_id AS customer_id, {_utc_date('event_time')} AS d,
         count(*) FILTER (WHERE event_type = 'view') AS daily_views,
         count(*) FILTER (WHERE event_type = 'cart') AS daily_carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS daily_purchases,
         count(*) AS daily_events_total
  FROM c_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
daily AS (
  SELECT coalesce(od.customer_id, ev.customer_id) AS customer_id, coalesce(od.d, ev.d) AS feature_date,
         coalesce(od.daily_orders, 0) AS daily_orders, CAST(coalesce(od.daily_gmv, 0) AS DECIMAL(18,2)) AS daily_gmv,
         coalesce(ev.daily_views, 0) AS daily_views, coalesce(ev.daily_carts, 0) AS daily_carts,
         coalesce(ev.daily_purchases, 0) AS daily_purchases, coalesce(ev.daily_events_total, 0) AS daily_events_total
  FROM od FULL OUTER JOIN ev ON od.customer_id = ev.customer_id AND od.d = ev.d),
span AS (SELECT customer_id, min(feature_date) AS lo, max(feature_date) AS hi FROM daily GROUP BY 1),
dense AS (
  SELECT s.customer_id, CAST(g.d AS DATE) AS feature_date
  FROM span s, LATERAL generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)),
panel0 AS (
  SELECT x.customer_id, x.feature_date,
         coalesce(daily_orders, 0) AS daily_orders, CAST(coalesce(daily_gmv, 0) AS DECIMAL(18,2)) AS daily_gmv,
         coalesce(daily_views, 0) AS daily_views, coalesce(daily_carts, 0) AS daily_carts,
         coalesce(daily_purchases, 0) AS daily_purchases, coalesce(daily_events_total, 0) AS daily_events_total
  FROM dense x LEFT JOIN daily y USING (customer_id, feature_date)),
panel AS (
  SELECT *,
    CAST(coalesce(feature_date - max(CASE WHEN daily_orders > 0 THEN feature_date END) OVER w_run, 999) AS INTEGER) AS recency_days,
    {{rolling}}
  FROM panel0
  WINDOW w_run AS (PARTITION BY customer_id ORDER BY feature_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY customer_id ORDER BY feature_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY customer_id ORDER BY feature_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY customer_id ORDER BY feature_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
         w90 AS (PARTITION BY customer_id ORDER BY feature_date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)),
obs AS (
  SELECT CASE WHEN e IS NULL THEN p WHEN p IS NULL THEN e ELSE least(p, e) END AS obs_end
  FROM (SELECT max(feature_date) AS p FROM daily),
       (SELECT max({_utc_date('event_time')}) AS e FROM c_events))"""


def _rolling() -> str:
    cols = []
    for n in (7, 30, 60, 90):
        cols += [f"CAST(sum(daily_orders) OVER w{n} AS BIGINT) AS f_{n}",
                 f"CAST(sum(daily_gmv) OVER w{n} AS DECIMAL(18,2)) AS m_{n}",
                 f"CAST(sum(daily_views) OVER w{n} AS BIGINT) AS views_{n}",
                 f"CAST(sum(daily_events_total) OVER w{n} AS BIGINT) AS events_{n}"]
    return ",\n    ".join(cols)


PANEL_CTES = PANEL_CTES.replace("{rolling}", _rolling())

_PANEL_COLS = ", ".join(
    ["customer_id", "feature_date", "CAST(daily_orders AS BIGINT) AS daily_orders", "daily_gmv",
     "CAST(daily_views AS BIGINT) AS daily_views", "CAST(daily_carts AS BIGINT) AS daily_carts",
     "CAST(daily_purchases AS BIGINT) AS daily_purchases",
     "CAST(daily_events_total AS BIGINT) AS daily_events_total", "recency_days"]
    + [f"{s}_{n}" for n in (7, 30, 60, 90) for s in ("f", "m", "views", "events")])

CUSTOMER_FEATURE_PANEL_SQL = f"WITH {PANEL_CTES}\nSELECT {_PANEL_COLS} FROM panel"

# Labels and segments at the observation end.
LABEL_CTES = f"""{PANEL_CTES},
labels AS (
  SELECT customer_id, obs_end, last_order_date,
         CAST(coalesce(obs_end - last_order_date, 999) AS INTEGER) AS days_since_last_order
  FROM (SELECT customer_id, max(CASE WHEN daily_orders > 0 THEN feature_date END) AS last_order_date
        FROM panel GROUP BY 1), obs),
labels3 AS (
  SELECT *, CAST(CASE WHEN days_since_last_order = 999 OR days_since_last_order > 30 THEN 1 ELSE 0 END AS INTEGER) AS churn_30d,
            CAST(CASE WHEN days_since_last_order = 999 OR days_since_last_order > 60 THEN 1 ELSE 0 END AS INTEGER) AS churn_60d,
            CAST(CASE WHEN days_since_last_order = 999 OR days_since_last_order > 90 THEN 1 ELSE 0 END AS INTEGER) AS churn_90d
  FROM labels),
rfm AS (
  SELECT p.customer_id,
    CAST(coalesce(obs.obs_end - max(CASE WHEN daily_orders > 0 THEN feature_date END), 999) AS INTEGER) AS recency_days,
    CAST(coalesce(sum(daily_orders) FILTER (WHERE feature_date > obs.obs_end - 30), 0) AS BIGINT) AS f_30,
    CAST(coalesce(sum(daily_gmv) FILTER (WHERE feature_date > obs.obs_end - 30), 0) AS DECIMAL(18,2)) AS m_30,
    CAST(coalesce(sum(daily_views) FILTER (WHERE feature_date > obs.obs_end - 30), 0) AS BIGINT) AS views_30,
    CAST(coalesce(sum(daily_events_total) FILTER (WHERE feature_date > obs.obs_end - 30), 0) AS BIGINT) AS events_30
  FROM panel p, obs GROUP BY p.customer_id, obs.obs_end),
segments AS (
  SELECT *, CASE WHEN recency_days = 999 THEN 'Never Purchased'
                 WHEN recency_days <= 30 AND f_30 >= 3 AND m_30 >= 300 THEN 'Champion'
                 WHEN recency_days <= 30 AND f_30 >= 2 THEN 'Loyal'
                 WHEN recency_days <= 30 AND f_30 >= 1 THEN 'Recent'
                 WHEN recency_days > 90 AND f_30 >= 1 THEN 'At Risk'
                 ELSE 'Low Value' END AS segment_label
  FROM rfm)"""

CHURN_LABELS_MULTI_HORIZON_SQL = f"WITH {LABEL_CTES}\nSELECT * FROM labels3"

CHURN_LABEL_90D_LAST_PANEL_DATE_SQL = f"""WITH {PANEL_CTES}
SELECT customer_id, obs_end, last_order_date, CAST(obs_end - last_order_date AS INTEGER) AS days_since_last_order,
       CAST(CASE WHEN last_order_date IS NULL OR obs_end - last_order_date > 90 THEN 1 ELSE 0 END AS INTEGER) AS churn_90d
FROM (SELECT customer_id, max(CASE WHEN daily_orders > 0 THEN feature_date END) AS last_order_date FROM panel GROUP BY 1),
     (SELECT max(feature_date) AS obs_end FROM panel)"""

CUSTOMER_SEGMENTS_SQL = f"WITH {LABEL_CTES}\nSELECT * FROM segments"

CHURN_LABELS_SEGMENTED_SQL = f"""WITH {LABEL_CTES},
seg AS (
  SELECT l.customer_id, l.obs_end, l.last_order_date, l.days_since_last_order,
         coalesce(s.segment_label, 'Unknown') AS segment_label
  FROM labels l LEFT JOIN segments s USING (customer_id))
SELECT *, CAST(CASE WHEN days_since_last_order = 999 THEN 1
                    WHEN segment_label IN ('Champion', 'Loyal') AND days_since_last_order > 60 THEN 1
                    WHEN segment_label = 'Recent' AND days_since_last_order > 45 THEN 1
                    WHEN segment_label IN ('Low Value', 'At Risk') AND days_since_last_order > 90 THEN 1
                    ELSE 0 END AS INTEGER) AS churn_segmented
FROM seg"""

SEGMENT_CHURN_SUMMARY_SQL = f"""WITH {LABEL_CTES}
SELECT segment_label, count(*) AS n_customers, CAST(sum(m_30) AS DECIMAL(18,2)) AS spend_30d,
       count(*) FILTER (WHERE churn_30d = 1) AS churned_30d,
       count(*) FILTER (WHERE churn_60d = 1) AS churned_60d,
       count(*) FILTER (WHERE churn_90d = 1) AS churned_90d
FROM segments JOIN labels3 USING (customer_id) GROUP BY segment_label"""

# Month-end snapshots, transitions and the Markov matrix.
TRANSITION_CTES = f"""{LABEL_CTES},
months AS (
  SELECT CAST(date_trunc('month', obs_end) - INTERVAL (k) MONTH AS DATE) AS month_start
  FROM obs, range(0, 6) AS t(k)),
snap AS (
  SELECT m.month_start, p.customer_id, arg_max(p.recency_days, p.feature_date) AS recency_days,
         arg_max(p.f_30, p.feature_date) AS f_30, arg_max(p.m_30, p.feature_date) AS m_30
  FROM months m JOIN panel p ON p.feature_date <= last_day(m.month_start)
  GROUP BY 1, 2),
monthly AS (
  SELECT customer_id, month_start AS snapshot_month,
         CASE WHEN recency_days = 999 THEN 'Never Purchased'
              WHEN recency_days <= 30 AND f_30 >= 3 AND m_30 >= 300 THEN 'Champion'
              WHEN recency_days <= 30 AND f_30 >= 2 THEN 'Loyal'
              WHEN recency_days <= 30 AND f_30 >= 1 THEN 'Recent'
              WHEN recency_days > 90 AND f_30 >= 1 THEN 'At Risk'
              ELSE 'Low Value' END AS segment_label
  FROM snap),
transitions AS (
  SELECT customer_id, snapshot_month,
         lag(segment_label) OVER (PARTITION BY customer_id ORDER BY snapshot_month) AS prev_segment_label,
         segment_label
  FROM monthly)"""

SEGMENT_MARKOV_MATRIX_SQL = f"""WITH {TRANSITION_CTES},
c AS (SELECT prev_segment_label, segment_label, count(*) AS n FROM transitions
      WHERE prev_segment_label IS NOT NULL GROUP BY 1, 2)
SELECT prev_segment_label, segment_label, n,
       n / sum(n) OVER (PARTITION BY prev_segment_label) AS transition_prob
FROM c"""

# The share forecast, unrolled: each step multiplies the previous shares by the matrix.
def _forecast_sql(steps: int = 6) -> str:
    parts = [f"""WITH {TRANSITION_CTES},
m AS (SELECT prev_segment_label AS a, segment_label AS b, count(*) AS n FROM transitions
      WHERE prev_segment_label IS NOT NULL GROUP BY 1, 2),
mp AS (SELECT a, b, n / sum(n) OVER (PARTITION BY a) AS p FROM m),
latest AS (SELECT * FROM transitions WHERE snapshot_month = (SELECT max(snapshot_month) FROM transitions)),
start AS (SELECT segment_label AS a, count(*) / (SELECT count(*) FROM latest) AS s FROM latest GROUP BY 1),
labels_all AS (SELECT a AS l FROM start UNION SELECT a FROM mp UNION SELECT b FROM mp),
step_m AS (SELECT a, b, p FROM mp
           UNION ALL SELECT l, l, 1.0 FROM labels_all WHERE l NOT IN (SELECT a FROM mp)),
s0 AS (SELECT l, coalesce(s, 0.0) AS s FROM labels_all LEFT JOIN start ON start.a = labels_all.l)"""]
    for k in range(1, steps + 1):
        parts.append(f"""s{k} AS (
  SELECT x.l, coalesce(sum(prev.s * sm.p), 0.0) AS s
  FROM labels_all x LEFT JOIN step_m sm ON sm.b = x.l LEFT JOIN s{k - 1} prev ON prev.l = sm.a
  GROUP BY x.l)""")
    body = ",\n".join(parts)
    union = "\nUNION ALL ".join(f"SELECT CAST({k} AS INTEGER) AS step, l AS segment_label, s AS share FROM s{k}"
                                for k in range(1, steps + 1))
    return f"{body}\n{union}"


SEGMENT_SHARE_FORECAST_SQL = _forecast_sql()

CHURN_MODEL_DATASET_CTE = f"""{LABEL_CTES},
dataset AS (
  SELECT l.customer_id, p.feature_date, p.recency_days, p.f_30, p.m_30, p.views_30, p.events_30,
         p.f_90, p.m_90, p.views_90, p.events_90, l.churn_30d, l.churn_60d, l.churn_90d
  FROM labels3 l JOIN panel p ON p.customer_id = l.customer_id AND p.feature_date = l.obs_end)"""

CHURN_MODEL_DATASET_SQL = f"WITH {CHURN_MODEL_DATASET_CTE}\nSELECT * FROM dataset"

CHURN_MODEL_DATASET_SEGMENTED_SQL = f"""WITH {CHURN_MODEL_DATASET_CTE}
SELECT d.*, coalesce(s.segment_label, 'Unknown') AS segment_label,
       CASE WHEN coalesce(s.segment_label, 'Unknown') IN ('Champion', 'Loyal') THEN 'A_high_value'
            WHEN s.segment_label = 'Recent' THEN 'B_recent'
            WHEN s.segment_label IN ('Low Value', 'At Risk') THEN 'C_low_or_risky'
            WHEN s.segment_label = 'Never Purchased' THEN 'D_never'
            ELSE 'E_other' END AS segment_group
FROM dataset d LEFT JOIN segments s USING (customer_id)"""

FORWARD_CHAINING_CUTS_SQL = f"""WITH {PANEL_CTES},
d AS (SELECT DISTINCT feature_date FROM daily),
n AS (SELECT count(*) AS n FROM d),
dn AS (SELECT feature_date, row_number() OVER (ORDER BY feature_date) - 1 AS pos FROM d),
q AS (SELECT * FROM (VALUES (0.60), (0.75), (0.90)) AS t(quantile)),
c AS (SELECT CAST(quantile AS DOUBLE) AS quantile,
             CAST(least(greatest(1, CAST(floor(n * quantile) AS BIGINT)), n - 2) AS INTEGER) AS cut_index, n
      FROM q, n)
SELECT c.quantile, c.cut_index, dn.feature_date AS cut_date
FROM c LEFT JOIN dn ON dn.pos = CASE WHEN c.cut_index < 0 THEN c.n + c.cut_index ELSE c.cut_index END"""

# Co-purchase pairs and top-5 recommendations.
COPURCHASE_CTES = f"""{CLEAN_ITEMS_CTE},
k AS (SELECT order_id, product_id, count(*) AS k FROM c_items WHERE product_id IS NOT NULL GROUP BY 1, 2),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(sum(a.k * b.k) AS BIGINT) AS n
  FROM k a JOIN k b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY 1, 2)"""

COPURCHASE_PAIRS_SQL = f"WITH {COPURCHASE_CTES}\nSELECT * FROM pairs"

COPURCHASE_RECOMMENDATIONS_SQL = f"""WITH {COPURCHASE_CTES}
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_a ORDER BY n DESC, product_b) AS INTEGER) AS rank
  FROM pairs) WHERE rank <= 5"""

# Latest stored score per customer.
LATEST_SCORE_CTE = """
latest AS (
  SELECT customer_id, feature_date, churn_probability_90d FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY feature_date DESC, churn_probability_90d ASC NULLS LAST) AS rn
    FROM churn_scores) WHERE rn = 1)"""

LATEST_CHURN_SCORE_SQL = f"WITH {LATEST_SCORE_CTE}\nSELECT * FROM latest"


def _decision_case() -> str:
    from holdfast.functions.rules import ACTIONS

    def pick(key: str) -> str:
        action, channel, priority, reason = ACTIONS[key]
        reason = reason.replace("'", "''")
        return f"{{'a': '{action}', 'r': '{reason}', 'c': '{channel}', 'p': {priority}}}"

    return f"""CASE WHEN recency_days = 999 THEN {pick('onboarding')}
            WHEN churn_probability >= 0.80 THEN {pick('winback')}
            WHEN churn_probability >= 0.50 THEN {pick('reminder')}
            WHEN segment_label IN ('Champion', 'Loyal') AND recency_days <= 7 THEN {pick('upsell')}
            WHEN segment_label = 'Recent' AND f_30 <= 1 THEN {pick('nudge')}
            WHEN segment_label = 'At Risk' THEN {pick('soft_winback')}
            WHEN segment_label = 'Low Value' THEN {pick('education')}
            ELSE {pick('none')} END"""


CUSTOMER_ACTION_DECISIONS_SQL = f"""WITH {LABEL_CTES}, {LATEST_SCORE_CTE},
dd AS (
  SELECT l.customer_id, coalesce(s.segment_label, 'Unknown') AS segment_label,
         CAST(coalesce(s.recency_days, 999) AS INTEGER) AS recency_days,
         CAST(coalesce(s.f_30, 0) AS BIGINT) AS f_30, CAST(coalesce(s.m_30, 0) AS DECIMAL(18,2)) AS m_30,
         coalesce(CASE WHEN isnan(l.churn_probability_90d) THEN NULL ELSE l.churn_probability_90d END, 0.0)
           AS churn_probability
  FROM latest l LEFT JOIN segments s USING (customer_id)),
dec AS (SELECT *, {_decision_case()} AS d FROM dd)
SELECT customer_id, segment_label, recency_days, f_30, m_30, churn_probability,
       d.a AS recommended_action, d.r AS action_reason, d.c AS action_channel,
       CAST(d.p AS INTEGER) AS action_priority
FROM dec"""

PENDING_INTERVENTIONS_SQL = "SELECT * FROM retention_log WHERE outcome_ts IS NULL"

RECORD_INTERVENTION_OUTCOMES_SQL = """
SELECT l.intervention_id, l.run_id, l.action_ts, l.customer_id, l.segment_label, l.recency_days,
       l.churn_probability, l.recommended_action, l.action_reason, l.action_channel, l.action_priority,
       l.model_version, l.notes,
       CASE WHEN hit THEN o.responded ELSE l.responded END AS responded,
       CASE WHEN hit THEN o.converted_14d ELSE l.converted_14d END AS converted_14d,
       CASE WHEN hit THEN o.revenue_14d ELSE l.revenue_14d END AS revenue_14d,
       CASE WHEN hit THEN o.outcome_ts ELSE l.outcome_ts END AS outcome_ts,
       CASE WHEN hit THEN o.outcome_source ELSE l.outcome_source END AS outcome_source
FROM (SELECT r.*, (r.outcome_ts IS NULL AND a.intervention_id IS NOT NULL) AS hit,
             a.intervention_id AS o_id
      FROM retention_log r LEFT JOIN action_outcomes a USING (intervention_id)) l
LEFT JOIN action_outcomes o ON o.intervention_id = l.o_id"""

INTERVENTION_RESPONSE_PROPENSITY_SQL = """
WITH b AS (
  SELECT intervention_id, segment_label,
    coalesce(churn_probability, CAST(0 AS DOUBLE)) AS p, coalesce(recency_days, 999) AS r,
    CASE recommended_action WHEN 'Win-back coupon' THEN CAST(0.35 AS DOUBLE) WHEN 'Soft win-back' THEN CAST(0.25 AS DOUBLE)
      WHEN 'Reminder message' THEN CAST(0.22 AS DOUBLE) WHEN 'Upsell recommendation' THEN CAST(0.28 AS DOUBLE)
      WHEN 'Browse-to-buy nudge' THEN CAST(0.18 AS DOUBLE) WHEN 'Onboarding offer' THEN CAST(0.15 AS DOUBLE)
      WHEN 'Education content' THEN CAST(0.12 AS DOUBLE) WHEN 'No action' THEN CAST(0.0 AS DOUBLE) ELSE CAST(0.15 AS DOUBLE) END AS br,
    CASE recommended_action WHEN 'Win-back coupon' THEN CAST(0.12 AS DOUBLE) WHEN 'Soft win-back' THEN CAST(0.08 AS DOUBLE)
      WHEN 'Reminder message' THEN CAST(0.06 AS DOUBLE) WHEN 'Upsell recommendation' THEN CAST(0.15 AS DOUBLE)
      WHEN 'Browse-to-buy nudge' THEN CAST(0.05 AS DOUBLE) WHEN 'Onboarding offer' THEN CAST(0.03 AS DOUBLE)
      WHEN 'Education content' THEN CAST(0.02 AS DOUBLE) WHEN 'No action' THEN CAST(0.0 AS DOUBLE) ELSE CAST(0.04 AS DOUBLE) END AS bc,
    CASE recommended_action WHEN 'Win-back coupon' THEN CAST(120.0 AS DOUBLE) WHEN 'Soft win-back' THEN CAST(120.0 AS DOUBLE)
      WHEN 'Upsell recommendation' THEN CAST(180.0 AS DOUBLE) ELSE CAST(80.0 AS DOUBLE) END AS rev,
    CASE WHEN segment_label IN ('Champion', 'Loyal') THEN CAST(0.06 AS DOUBLE) WHEN segment_label = 'Recent' THEN CAST(0.02 AS DOUBLE)
      ELSE CAST(0.0 AS DOUBLE) END AS s,
    CASE WHEN segment_label IN ('Champion', 'Loyal') THEN CAST(1.25 AS DOUBLE) WHEN segment_label = 'Low Value' THEN CAST(0.75 AS DOUBLE)
      WHEN segment_label = 'Never Purchased' THEN CAST(0.60 AS DOUBLE) ELSE CAST(1.0 AS DOUBLE) END AS f
  FROM retention_log),
c AS (
  SELECT *, greatest(CAST(0 AS DOUBLE), p - CAST(0.5 AS DOUBLE)) AS x,
    CASE WHEN r <= 7 THEN CAST(0.05 AS DOUBLE) WHEN r <= 30 THEN CAST(0.02 AS DOUBLE) WHEN r = 999 THEN CAST(-0.05 AS DOUBLE) WHEN r > 90 THEN CAST(-0.03 AS DOUBLE)
      ELSE CAST(0.0 AS DOUBLE) END AS rt
  FROM b),
d AS (
  SELECT intervention_id, rev, f,
    least(CAST(0.95 AS DOUBLE), greatest(CAST(0 AS DOUBLE), br + s - CAST(0.05 AS DOUBLE) * x)) AS response_prob,
    least(CAST(0.95 AS DOUBLE), greatest(CAST(0 AS DOUBLE), bc + s + rt - CAST(0.10 AS DOUBLE) * x)) AS conversion_prob
  FROM c)
SELECT intervention_id, CAST(response_prob AS DOUBLE) AS response_prob,
       CAST(conversion_prob AS DOUBLE) AS conversion_prob,
       CAST(response_prob * conversion_prob * rev * f AS DOUBLE) AS expected_revenue
FROM d"""

INTERVENTION_EFFECTIVENESS_SQL = """
SELECT recommended_action, count(*) AS n_interventions,
       avg(CAST(responded AS INTEGER)) AS response_rate,
       avg(CAST(converted_14d AS INTEGER)) AS conversion_rate,
       CAST(CAST(avg(revenue_14d) AS DECIMAL(22,6)) AS DOUBLE) AS avg_revenue_14d
FROM retention_log WHERE outcome_ts IS NOT NULL GROUP BY recommended_action"""

INTERVENTION_EFFECTIVENESS_BY_SEGMENT_SQL = """
SELECT segment_label, recommended_action, count(*) AS n,
       avg(CAST(responded AS INTEGER)) AS response_rate,
       avg(CAST(converted_14d AS INTEGER)) AS conversion_rate,
       CAST(CAST(avg(revenue_14d) AS DECIMAL(22,6)) AS DOUBLE) AS avg_revenue_14d
FROM retention_log WHERE outcome_ts IS NOT NULL GROUP BY segment_label, recommended_action"""

# The plan's clock is the latest logged action; the budget day is its UTC date.
INTERVENTION_EXECUTION_PLAN_SQL = """
WITH now AS (SELECT max(action_ts) AS now FROM retention_log),
b AS (SELECT *, CASE WHEN churn_probability >= 0.8 THEN 'high' WHEN churn_probability >= 0.4 THEN 'medium'
                     ELSE 'low' END AS band FROM retention_log)
SELECT b.intervention_id, b.customer_id, b.segment_label, b.churn_probability, b.recommended_action,
       now.now AS planned_at, now.now + INTERVAL 1 HOUR AS scheduled_send_ts,
       t.channel, t.offer_type, t.message_template, 'planned' AS status
FROM b CROSS JOIN now
LEFT JOIN message_templates t ON t.segment_label = b.segment_label AND t.risk_band = b.band"""

COUPON_BUDGET_ALLOCATION_SQL = f"""
WITH today AS (SELECT max({_utc_date('action_ts')}) AS d FROM retention_log),
budget AS (SELECT coalesce((SELECT max(max_coupons) FROM coupon_budget, today WHERE budget_date = today.d), 5000) AS m),
f AS (SELECT intervention_id, customer_id, segment_label, churn_probability, recommended_action,
             CAST(CASE WHEN lower(recommended_action) LIKE '%coupon%' THEN 1 ELSE 0 END AS INTEGER) AS is_coupon
      FROM retention_log),
r AS (SELECT *, row_number() OVER (PARTITION BY is_coupon
                                   ORDER BY churn_probability DESC NULLS FIRST, intervention_id) AS priority_rank
      FROM f)
SELECT intervention_id, customer_id, segment_label, churn_probability, recommended_action,
       CASE WHEN is_coupon = 1 AND priority_rank > budget.m THEN 'send_reminder_email'
            ELSE recommended_action END AS final_action,
       is_coupon, priority_rank
FROM r, budget"""

ACTION_LOG_CONSTRAINT_CHECK_SQL = """
WITH d AS (SELECT intervention_id FROM retention_log GROUP BY 1 HAVING count(*) > 1),
v AS (
  SELECT intervention_id, unnest([
    CASE WHEN intervention_id IS NULL THEN 'null_intervention_id' END,
    CASE WHEN run_id IS NULL THEN 'null_run_id' END,
    CASE WHEN action_ts IS NULL THEN 'null_action_ts' END,
    CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
    CASE WHEN recommended_action IS NULL THEN 'null_recommended_action' END,
    CASE WHEN action_reason IS NULL THEN 'null_action_reason' END,
    CASE WHEN action_channel IS NULL THEN 'null_action_channel' END,
    CASE WHEN action_priority IS NULL THEN 'null_action_priority' END,
    CASE WHEN intervention_id IN (SELECT intervention_id FROM d) THEN 'duplicate_key' END]) AS violation
  FROM retention_log)
SELECT * FROM v WHERE violation IS NOT NULL"""

SCORED_LABELS_CTE = f"""{LABEL_CTES}, {LATEST_SCORE_CTE},
scored AS (SELECT l.churn_probability_90d AS p, x.churn_30d, x.churn_60d, x.churn_90d
           FROM latest l JOIN labels3 x USING (customer_id) WHERE l.churn_probability_90d IS NOT NULL)"""


def _ranking_sql(label: str) -> str:
    return f"""
  SELECT '{label}' AS label_name, count(*) AS n, CAST(sum({label}) AS BIGINT) AS n_positive,
    (SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                 ELSE sum(pos * neg_below + 0.5 * pos * neg) / (sum(pos) * sum(neg)) END
     FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
           FROM (SELECT p, sum({label}) AS pos, sum(1 - {label}) AS neg FROM scored GROUP BY p))) AS roc_auc,
    (SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                 ELSE sum(CASE WHEN pos > 0 THEN pos * tp / (tp + fp) ELSE 0 END) / sum(pos) END
     FROM (SELECT pos, neg, sum(pos) OVER (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
                  sum(neg) OVER (ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
           FROM (SELECT p, sum({label}) AS pos, sum(1 - {label}) AS neg FROM scored GROUP BY p))) AS average_precision
  FROM scored"""


SCORE_RANKING_METRICS_SQL = (f"WITH {SCORED_LABELS_CTE}\n"
                             + "\nUNION ALL".join(_ranking_sql(c) for c in ("churn_30d", "churn_60d", "churn_90d")))

CONFUSION_CTE = f"""{SCORED_LABELS_CTE},
cm AS (
  SELECT g.label, g.prediction, count(s.p) AS n
  FROM (SELECT * FROM (VALUES (0), (1)) a(label), (VALUES (0), (1)) b(prediction)) g
  LEFT JOIN scored s ON s.churn_90d = g.label AND CAST(s.p >= 0.5 AS INTEGER) = g.prediction
  GROUP BY 1, 2)"""

SCORE_CONFUSION_MATRIX_SQL = f"""WITH {CONFUSION_CTE}
SELECT CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction, n FROM cm"""

SCORE_CLASSIFICATION_REPORT_SQL = f"""WITH {CONFUSION_CTE},
c AS (SELECT
  CAST(sum(n) FILTER (WHERE label = 0 AND prediction = 0) AS DOUBLE) AS c00,
  CAST(sum(n) FILTER (WHERE label = 0 AND prediction = 1) AS DOUBLE) AS c01,
  CAST(sum(n) FILTER (WHERE label = 1 AND prediction = 0) AS DOUBLE) AS c10,
  CAST(sum(n) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE) AS c11 FROM cm),
k AS (
  SELECT '0' AS entry, coalesce(c00 / nullif(c00 + c10, 0), 0) AS precision,
         coalesce(c00 / nullif(c00 + c01, 0), 0) AS recall, c00 + c01 AS support, c00 + c01 + c10 + c11 AS total FROM c
  UNION ALL
  SELECT '1', coalesce(c11 / nullif(c11 + c01, 0), 0), coalesce(c11 / nullif(c11 + c10, 0), 0),
         c10 + c11, c00 + c01 + c10 + c11 FROM c),
kf AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM k)
SELECT entry, precision, recall, f1, CAST(support AS BIGINT) AS support FROM kf
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(max(total) AS BIGINT) FROM kf
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(max(total), 0), 0),
                 coalesce(sum(recall * support) / nullif(max(total), 0), 0),
                 coalesce(sum(f1 * support) / nullif(max(total), 0), 0), CAST(max(total) AS BIGINT) FROM kf
UNION ALL SELECT 'accuracy', coalesce((c00 + c11) / nullif(c00 + c01 + c10 + c11, 0), 0),
                 coalesce((c00 + c11) / nullif(c00 + c01 + c10 + c11, 0), 0),
                 coalesce((c00 + c11) / nullif(c00 + c01 + c10 + c11, 0), 0),
                 CAST(c00 + c01 + c10 + c11 AS BIGINT) FROM c"""

# ---------------------------------------------------------------- audit
ALL_CLEAN_CTES = (f"{CLEAN_ORDERS_CTE}, {CLEAN_ITEMS_CTE}, {CLEAN_CUSTOMERS_CTE}, {CLEAN_PAYMENTS_CTE}, "
                  f"{CLEAN_REVIEWS_CTE}, {CLEAN_PRODUCTS_CTE}, {CLEAN_EVENTS_CTE}")
_CLEAN_NAMES = (("orders", "c_orders"), ("order_items", "c_items"), ("customers", "c_customers"),
                ("payments", "c_payments"), ("reviews", "c_reviews"), ("products", "c_products"),
                ("events", "c_events"))


def _clean_columns() -> dict[str, list[tuple[str, str]]]:
    from holdfast.schemas import CLEAN_SCHEMAS
    return {t: [(f.name, f.dataType.simpleString()) for f in CLEAN_SCHEMAS[t].fields] for t, _ in _CLEAN_NAMES}


def _table_shape_sql() -> str:
    cols = _clean_columns()
    values = ", ".join(f"('{t}', '{c}', '{ty}', {len(cs)})" for t, cs in cols.items() for c, ty in cs)
    counts = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {v}"
                                for t, v in _CLEAN_NAMES)
    return f"""WITH {ALL_CLEAN_CTES},
counts AS ({counts}),
cols AS (SELECT * FROM (VALUES {values}) AS t(table_name, column_name, data_type, column_count))
SELECT table_name, column_name, data_type, row_count, CAST(column_count AS INTEGER) AS column_count
FROM cols JOIN counts USING (table_name)"""


def _null_profile_sql() -> str:
    cols = _clean_columns()
    parts = []
    for t, v in _CLEAN_NAMES:
        for c, ty in cols[t]:
            miss = f"{c} IS NULL" + (f" OR isnan({c})" if ty in ("double", "float") else "")
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {miss}) AS null_count, "
                         f"count(*) AS rows FROM {v}")
    return f"""WITH {ALL_CLEAN_CTES},
p AS ({' UNION ALL '.join(parts)})
SELECT table_name, column_name, null_count,
       CAST(round_even(100.0 * null_count / rows, 2) AS DOUBLE) AS null_pct FROM p"""


TABLE_SHAPE_SQL = _table_shape_sql()
NULL_PROFILE_SQL = _null_profile_sql()

_NUMERIC = (("order_items", "c_items", ("price", "freight_value")),
            ("products", "c_products", ("product_name_length", "product_description_length",
                                        "product_photos_qty", "product_weight_g", "product_length_cm",
                                        "product_height_cm", "product_width_cm")))
_NUMERIC_LONG = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM {src}"
    for t, src, cs in _NUMERIC for c in cs)

NUMERIC_SUMMARY_SQL = f"""WITH {CLEAN_ITEMS_CTE}, {CLEAN_PRODUCTS_CTE},
long AS ({_NUMERIC_LONG})
SELECT table_name, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY 1, 2"""

_TEXT = (("customers", "c_customers", ("customer_zip_code_prefix", "customer_city", "customer_state")),
         ("orders", "c_orders", ("order_status",)), ("products", "c_products", ("product_category_name",)),
         ("payments", "c_payments", ("payment_type",)), ("events", "c_events", ("event_type",)))

TOP_VALUES_SQL = f"""WITH {ALL_CLEAN_CTES},
long AS ({' UNION ALL '.join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {src}"
                            for t, src, cs in _TEXT for c in cs)}),
counts AS (SELECT table_name, column_name, value, count(*) AS n FROM long GROUP BY 1, 2, 3)
SELECT table_name, column_name, rank, value, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name, column_name
                                    ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 5"""

_KEYED = (("shop_orders", "order_id"), ("order_lines", "order_id, order_item_id"),
          ("shop_customers", "customer_id"), ("order_reviews", "review_id"), ("shop_products", "product_id"))

KEY_UNIQUENESS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS n_keys, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS surplus FROM {t}" for t, k in _KEYED)

_RAW = ("shop_orders", "order_lines", "shop_customers", "order_payments", "order_reviews", "shop_products",
        "web_events")

DUPLICATE_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS surplus FROM {t}" for t in _RAW)


def _raw_key_violations_sql() -> str:
    parts = []
    for t, k in _KEYED:
        cols = [c.strip() for c in k.split(",")]
        key = cols[0] if len(cols) == 1 else " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        parts.append(f"""SELECT '{t}' AS table_name, {key} AS key_value, CAST(sum(copies) AS BIGINT) AS n_rows,
       count(*) AS n_versions
FROM (SELECT *, count(*) AS copies FROM {t} GROUP BY ALL) GROUP BY {k} HAVING sum(copies) > 1""")
    return "\nUNION ALL\n".join(parts)


RAW_KEY_VIOLATIONS_SQL = _raw_key_violations_sql()

ORPHAN_ROWS_SQL = f"""WITH {ALL_CLEAN_CTES}
SELECT 'orders_customers' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM c_customers WHERE customer_id IS NOT NULL)) AS orphan_rows
FROM c_orders
UNION ALL
SELECT 'items_orders', count(*),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM c_orders WHERE order_id IS NOT NULL))
FROM c_items
UNION ALL
SELECT 'items_products', count(*),
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM c_products WHERE product_id IS NOT NULL))
FROM c_items
UNION ALL
SELECT 'events_products', count(*),
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM c_products WHERE product_id IS NOT NULL))
FROM c_events"""

DELIVERY_STATS_SQL = f"""WITH {CLEAN_ORDERS_CTE},
d AS (SELECT CAST(floor((epoch_us(order_delivered_customer_ts) - epoch_us(order_purchase_ts)) / 86400000000.0) AS BIGINT) AS days
      FROM c_orders WHERE order_purchase_ts IS NOT NULL AND order_delivered_customer_ts IS NOT NULL)
SELECT count(*) AS n, min(days) AS min_days, max(days) AS max_days,
       CAST(quantile_cont(days, 0.95) AS DOUBLE) AS p95_days,
       count(*) FILTER (WHERE days < 0) AS n_negative, count(*) FILTER (WHERE days > 180) AS n_over_180
FROM d"""

RANGE_VIOLATIONS_SQL = f"""WITH {CLEAN_ITEMS_CTE}, {CLEAN_PRODUCTS_CTE}
SELECT 'price_le_0' AS rule, count(*) FILTER (WHERE price <= 0) AS n FROM c_items
UNION ALL SELECT 'freight_lt_0', count(*) FILTER (WHERE freight_value < 0) FROM c_items
UNION ALL SELECT 'weight_le_0', count(*) FILTER (WHERE product_weight_g <= 0) FROM c_products
UNION ALL SELECT 'length_le_0', count(*) FILTER (WHERE product_length_cm <= 0) FROM c_products
UNION ALL SELECT 'height_le_0', count(*) FILTER (WHERE product_height_cm <= 0) FROM c_products
UNION ALL SELECT 'width_le_0', count(*) FILTER (WHERE product_width_cm <= 0) FROM c_products"""

PRICE_OUTLIERS_IQR_SQL = f"""WITH {CLEAN_ITEMS_CTE},
q AS (SELECT quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3 FROM c_items)
SELECT order_id, order_item_id, price,
       coalesce(CAST(price AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(price AS DOUBLE) > q3 + 1.5 * (q3 - q1), false) AS is_outlier
FROM c_items, q"""

MONTHLY_ORDER_COUNTS_SQL = f"""WITH {CLEAN_ORDERS_CTE},
m AS (SELECT last_day({_utc_date('order_purchase_ts')}) AS month_end FROM c_orders WHERE order_purchase_ts IS NOT NULL),
c AS (SELECT month_end, count(*) AS n FROM m GROUP BY 1),
g AS (SELECT last_day(CAST(x AS DATE)) AS month_end
      FROM (SELECT min(month_end) AS lo, max(month_end) AS hi FROM m),
           LATERAL generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(date_trunc('month', hi) AS TIMESTAMP),
                                   INTERVAL 1 MONTH) AS t(x))
SELECT g.month_end, coalesce(c.n, 0) AS n_orders FROM g LEFT JOIN c USING (month_end)"""

VALUE_DISTRIBUTION_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_EVENTS_CTE}
SELECT 'order_status' AS column_name, order_status AS value, count(*) AS n FROM c_orders
WHERE order_status IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'event_type', event_type, count(*) FROM c_events WHERE event_type IS NOT NULL GROUP BY 2"""

YEARLY_EVENT_COUNTS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT CAST(year({_utc_date('event_time')}) AS INTEGER) AS year, count(*) AS n FROM c_events
WHERE event_time IS NOT NULL GROUP BY 1"""


def _box_sql(measure: str, expr: str) -> str:
    return f"""SELECT '{measure}' AS measure, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT {expr} AS v FROM c_items WHERE price IS NOT NULL),
     (SELECT quantile_cont({expr}, 0.25) AS q1, quantile_cont({expr}, 0.5) AS median,
             quantile_cont({expr}, 0.75) AS q3 FROM c_items WHERE price IS NOT NULL)
GROUP BY q1, median, q3"""


PRICE_BOX_STATS_SQL = (f"WITH {CLEAN_ITEMS_CTE}\n{_box_sql('price', 'CAST(price AS DOUBLE)')}\nUNION ALL\n"
                       f"{_box_sql('log1p_price', 'ln(1 + CAST(price AS DOUBLE))')}")

PER_USER_CTE = f"""{CLEAN_EVENTS_CTE},
pu AS (SELECT user_id, count(*) AS n_events FROM c_events WHERE user_id IS NOT NULL GROUP BY 1)"""

EVENTS_PER_USER_SUMMARY_SQL = f"""WITH {PER_USER_CTE}
SELECT count(*) AS n_users, avg(n_events) AS mean, stddev_samp(n_events) AS std,
       CAST(min(n_events) AS DOUBLE) AS min, quantile_cont(n_events, 0.25) AS q1,
       quantile_cont(n_events, 0.5) AS median, quantile_cont(n_events, 0.75) AS q3,
       CAST(max(n_events) AS DOUBLE) AS max FROM pu"""

EVENTS_PER_USER_HISTOGRAM_SQL = f"""WITH {PER_USER_CTE},
s AS (SELECT CAST(min(n_events) AS DOUBLE) AS lo, CAST(max(n_events) AS DOUBLE) AS hi FROM pu),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((n_events - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 50) END AS bin
      FROM pu, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 50 AS lower, lo + g.bin * (hi - lo) / 50 AS upper,
       coalesce(c.n, 0) AS n
FROM range(1, 51) AS g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin"""

HEAVY_USERS_SQL = f"""WITH {PER_USER_CTE}
SELECT user_id, n_events FROM pu WHERE n_events > (SELECT quantile_cont(n_events, 0.999) FROM pu)"""

CUSTOMER_EVENT_ID_OVERLAP_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE}, {CLEAN_EVENTS_CTE},
c AS (SELECT DISTINCT customer_id AS id FROM c_customers WHERE customer_id IS NOT NULL),
e AS (SELECT DISTINCT user_id AS id FROM c_events WHERE user_id IS NOT NULL)
SELECT (SELECT count(*) FROM c) AS n_customer_ids, (SELECT count(*) FROM e) AS n_event_users,
       (SELECT count(*) FROM c JOIN e USING (id)) AS n_both,
       100.0 * (SELECT count(*) FROM c JOIN e USING (id)) / nullif((SELECT count(*) FROM e), 0) AS pct_of_event_users"""

TIME_COVERAGE_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_EVENTS_CTE}
SELECT 'orders' AS source, min(order_purchase_ts) AS min_ts, max(order_purchase_ts) AS max_ts FROM c_orders
UNION ALL SELECT 'events', min(event_time), max(event_time) FROM c_events"""

INVALID_TIMESTAMPS_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_EVENTS_CTE}
{' UNION ALL '.join(f"SELECT 'orders' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_invalid, count(*) AS n_rows FROM c_orders"
                    for c in ('order_purchase_ts', 'order_approved_ts', 'order_delivered_carrier_ts',
                              'order_delivered_customer_ts', 'order_estimated_delivery_ts'))}
UNION ALL SELECT 'events', 'event_time', count(*) FILTER (WHERE event_time IS NULL), count(*) FROM c_events"""

# ---------------------------------------------------------------- loads, layouts, exports, streams
RAW_TO_CLEAN_LOAD_SQL = f"""WITH {ALL_CLEAN_CTES}
{' UNION ALL '.join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {v}" for t, v in _CLEAN_NAMES)}"""

PANEL_TIME_LAYOUT_SQL = f"""WITH {PANEL_CTES}
SELECT customer_id, feature_date, CAST(daily_orders AS BIGINT) AS daily_orders, recency_days FROM panel"""
COMPACT_COLD_PANEL_SQL = PANEL_TIME_LAYOUT_SQL

EXPORT_PURCHASE_EVENTS_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_ITEMS_CTE}
SELECT v.order_purchase_ts AS event_time, v.customer_id, i.product_id, 'purchase' AS event_type,
       'sess_' || substr(md5(i.order_id || '|' || CAST(i.order_item_id AS VARCHAR)), 1, 16) AS session_id
FROM c_valid v JOIN c_items i USING (order_id)"""

STREAM_EVENT_INGEST_SQL = CLEAN_EVENTS_SQL

STREAM_DAILY_EVENT_COUNTS_SQL = f"""WITH {CLEAN_EVENTS_CTE}
SELECT user_id AS customer_id, {_utc_date('event_time')} AS feature_date,
       count(*) FILTER (WHERE event_type = 'view') AS daily_views,
       count(*) FILTER (WHERE event_type = 'cart') AS daily_carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS daily_purchases,
       count(*) AS daily_events_total
FROM c_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2"""

STREAM_RETURNING_RISK_ALERTS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
dated AS (SELECT customer_id, feature_date, min(churn_probability_90d) AS p FROM churn_scores
          WHERE customer_id IS NOT NULL AND feature_date IS NOT NULL GROUP BY 1, 2),
seen AS (SELECT row_number() OVER () AS n, user_id, event_time, {_utc_date('event_time')} AS day FROM c_events
         WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
judged AS (SELECT n, any_value(user_id) AS customer_id, any_value(event_time) AS event_time,
                  max(feature_date) AS feature_date
           FROM seen JOIN dated ON customer_id = user_id AND feature_date < day GROUP BY n)
SELECT customer_id, feature_date, p AS churn_probability_90d, min(event_time) AS first_event_time, count(*) AS n_events
FROM judged JOIN dated USING (customer_id, feature_date) WHERE p >= 0.5 AND NOT isnan(p) GROUP BY 1, 2, 3"""

DAILY_ROLLUPS_SQL_PATH_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_ITEMS_CTE}, {CLEAN_EVENTS_CTE},
b AS (SELECT 'web_' || user_id AS gid, {_utc_date('event_time')} AS d, count(*) AS total_events,
             count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type IN ('addtocart', 'add_to_cart')) AS adds_to_cart,
             count(*) FILTER (WHERE event_type IN ('transaction', 'purchase')) AS purchases,
             max(event_time) AS last_event_time
      FROM c_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
ov AS (SELECT o.order_id, o.customer_id, o.order_purchase_ts, sum(i.price + i.freight_value) AS order_value
       FROM c_orders o JOIN c_items i USING (order_id) WHERE o.order_purchase_ts IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT 'olist_' || customer_id AS gid, {_utc_date('order_purchase_ts')} AS d, count(*) AS num_orders,
             sum(order_value) AS total_spent FROM ov GROUP BY 1, 2)
SELECT coalesce(b.gid, s.gid) AS global_customer_id, coalesce(b.d, s.d) AS feature_date,
       coalesce(b.total_events, 0) AS total_events, coalesce(b.views, 0) AS views,
       coalesce(b.adds_to_cart, 0) AS adds_to_cart, coalesce(b.purchases, 0) AS purchases,
       coalesce(s.num_orders, 0) AS num_orders, CAST(coalesce(s.total_spent, 0) AS DECIMAL(18,2)) AS total_spent,
       b.last_event_time
FROM b FULL OUTER JOIN s ON b.gid = s.gid AND b.d = s.d"""

# Month-end panel rows, labelled 1 when no order follows within 90 days; only
# snapshots whose 90 days end on or before the observation end.
# Every customer at each month end from their first active day on, with the next order day.
FORWARD_CTES = f"""{PANEL_CTES},
month_ends AS (
  SELECT last_day(CAST(m AS DATE)) AS snapshot_date
  FROM (SELECT date_trunc('month', min(feature_date)) AS lo FROM daily WHERE daily_orders > 0), obs,
       LATERAL generate_series(CAST(lo AS TIMESTAMP), CAST(obs_end AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)),
ahead AS (
  SELECT s.customer_id, snapshot_date, obs_end,
         (SELECT min(d.feature_date) FROM daily d WHERE d.customer_id = s.customer_id AND d.daily_orders > 0
            AND d.feature_date > snapshot_date) - snapshot_date AS gap
  FROM span s JOIN month_ends ON s.lo <= snapshot_date, obs WHERE snapshot_date + 30 <= obs_end)"""


def _ahead(days: int) -> str:
    return (f"CAST(CASE WHEN snapshot_date + {days} > obs_end THEN NULL WHEN gap <= {days} THEN 0 ELSE 1 END AS INTEGER) "
            f"AS churn_{days}d")


CHURN_FORWARD_LABELS_SQL = f"""WITH {FORWARD_CTES}
SELECT customer_id, snapshot_date, {_ahead(30)}, {_ahead(60)}, {_ahead(90)} FROM ahead"""

FORWARD_CHURN_SNAPSHOTS_SQL = f"""WITH {FORWARD_CTES}
SELECT a.customer_id, snapshot_date AS feature_date,
       CAST(coalesce(snapshot_date - max(CASE WHEN daily_orders > 0 THEN feature_date END), 999) AS INTEGER) AS recency_days,
       {", ".join(f"coalesce(sum({m}) FILTER (WHERE feature_date > snapshot_date - {n}), 0) AS {s}_{n}"
                  for n in (30, 90) for s, m in (("f", "daily_orders"), ("m", "daily_gmv"), ("views", "daily_views"),
                                                 ("events", "daily_events_total")))},
       CAST(CASE WHEN gap <= 90 THEN 0 ELSE 1 END AS INTEGER) AS churn_forward
FROM ahead a JOIN daily d ON d.customer_id = a.customer_id AND d.feature_date <= snapshot_date
WHERE snapshot_date + 90 <= obs_end GROUP BY a.customer_id, snapshot_date, gap"""

CHURN_CLASS_BALANCE_SQL = f"""WITH {CHURN_MODEL_DATASET_CTE},
long AS (SELECT 'churn_30d' AS label_name, churn_30d AS class FROM dataset
         UNION ALL SELECT 'churn_60d', churn_60d FROM dataset UNION ALL SELECT 'churn_90d', churn_90d FROM dataset),
c AS (SELECT label_name, class, count(*) AS n, (SELECT count(*) FROM dataset) AS total FROM long GROUP BY 1, 2)
SELECT label_name, class, n, n / total AS share, total / (2.0 * n) AS weight FROM c"""

CHURN_SCORE_DRIFT_SQL = """
WITH s AS (SELECT feature_date, CASE WHEN NOT isnan(churn_probability_90d) THEN churn_probability_90d END AS p
           FROM (SELECT DISTINCT * FROM churn_scores)),
d AS (SELECT feature_date, count(p) AS n_scores, count(*) - count(p) AS n_missing, avg(p) AS mean_score,
             lag(feature_date) OVER (ORDER BY feature_date) AS before
      FROM s GROUP BY 1),
t AS (SELECT DISTINCT d.feature_date, d.before, p FROM d JOIN s ON s.feature_date IN (d.feature_date, d.before)
      WHERE p IS NOT NULL),
now_counts AS (SELECT feature_date, p, count(*) AS n FROM s WHERE p IS NOT NULL GROUP BY 1, 2),
c AS (SELECT t.feature_date, t.before, t.p, coalesce(a.n, 0) AS a, coalesce(b.n, 0) AS b
      FROM t LEFT JOIN now_counts a ON a.feature_date = t.feature_date AND a.p = t.p
      LEFT JOIN now_counts b ON b.feature_date = t.before AND b.p = t.p),
r AS (SELECT feature_date, sum(a) OVER w / nullif(sum(a) OVER e, 0) - sum(b) OVER w / nullif(sum(b) OVER e, 0) AS gap
      FROM c WINDOW w AS (PARTITION BY feature_date ORDER BY p), e AS (PARTITION BY feature_date))
SELECT feature_date, n_scores, n_missing, mean_score, (SELECT max(abs(gap)) FROM r WHERE r.feature_date = d.feature_date) AS drift
FROM d"""

SALES_REPORT_SQL_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_ITEMS_CTE}, {CLEAN_CUSTOMERS_CTE}
SELECT CAST(date_trunc('month', {_utc_date('order_purchase_ts')}) AS DATE) AS month, customer_state,
       count(*) AS n_orders, count(DISTINCT customer_unique_id) AS n_people,
       CAST(coalesce(sum((SELECT sum(price + freight_value) FROM c_items i WHERE i.order_id = v.order_id)), 0)
            AS DECIMAL(18,2)) AS sales
FROM c_valid v LEFT JOIN c_customers c ON c.customer_id = v.customer_id GROUP BY 1, 2"""

CUSTOMER_360_PROFILE_SQL = f"""WITH {LABEL_CTES}, {CLEAN_ITEMS_CTE}, {CLEAN_CUSTOMERS_CTE}, {CLEAN_PRODUCTS_CTE},
{CLEAN_REVIEWS_CTE}, {LATEST_SCORE_CTE},
o AS (SELECT customer_id, count(*) AS n, min({_utc_date('order_purchase_ts')}) AS lo, max({_utc_date('order_purchase_ts')}) AS hi
      FROM c_valid GROUP BY 1),
p AS (SELECT customer_id, sum(payment_value) AS paid FROM c_valid JOIN c_payments USING (order_id) GROUP BY 1),
r AS (SELECT customer_id, avg(review_score) AS score FROM c_valid JOIN c_reviews USING (order_id) GROUP BY 1),
t AS (SELECT customer_id, product_category_name AS category,
             row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_category_name) AS rn
      FROM c_valid JOIN c_items USING (order_id) JOIN c_products USING (product_id)
      WHERE product_category_name IS NOT NULL GROUP BY 1, 2),
a AS (SELECT customer_id, recommended_action, action_ts,
             row_number() OVER (PARTITION BY customer_id ORDER BY action_ts DESC, intervention_id DESC) AS rn
      FROM retention_log)
SELECT c.customer_id, customer_city, customer_state, coalesce(o.n, 0) AS n_orders, o.lo AS first_order_date,
       o.hi AS last_order_date, CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS total_paid, r.score AS avg_review_score,
       t.category AS top_category, coalesce(s.segment_label, 'Unknown') AS segment_label,
       l.churn_probability_90d, a.recommended_action AS last_action, a.action_ts AS last_action_ts
FROM c_customers c LEFT JOIN o USING (customer_id) LEFT JOIN p USING (customer_id) LEFT JOIN r USING (customer_id)
LEFT JOIN (SELECT * FROM t WHERE rn = 1) t USING (customer_id) LEFT JOIN segments s USING (customer_id)
LEFT JOIN latest l USING (customer_id) LEFT JOIN (SELECT * FROM a WHERE rn = 1) a USING (customer_id)"""

CUSTOMER_EXPERIENCE_FEATURES_SQL = f"""WITH {PANEL_CTES}, {CLEAN_REVIEWS_CTE},
stars AS (SELECT customer_id, {_utc_date('review_creation_date')} AS d, review_score AS v
          FROM c_reviews JOIN c_orders USING (order_id) WHERE review_score IS NOT NULL),
delays AS (SELECT customer_id, {_utc_date('order_delivered_customer_ts')} AS d,
                  {_utc_date('order_delivered_customer_ts')} - {_utc_date('order_estimated_delivery_ts')} AS v FROM c_orders),
spread_stars AS (SELECT customer_id, d + CAST(k AS INTEGER) AS d, avg(v) AS v FROM stars, range(0, 90) AS t(k) GROUP BY 1, 2),
spread_delays AS (SELECT customer_id, d + CAST(k AS INTEGER) AS d, avg(v) AS v FROM delays, range(0, 90) AS t(k) GROUP BY 1, 2)
SELECT p.customer_id, p.feature_date, 2 * events_30 - events_60 AS activity_velocity,
       s.v AS avg_review_score_recent, y.v AS avg_delay_days_recent
FROM panel p LEFT JOIN spread_stars s ON s.customer_id = p.customer_id AND s.d = p.feature_date
LEFT JOIN spread_delays y ON y.customer_id = p.customer_id AND y.d = p.feature_date"""

GENERATE_INTERVENTIONS_RUN_ID_SQL = """
SELECT DISTINCT action_ts, model_version,
       'run_' || substr(md5(epoch_us(action_ts)::VARCHAR || ':' || coalesce(model_version, '')), 1, 10) AS run_id
FROM retention_log
"""

VISITOR_SESSIONS_SQL = f"""WITH {CLEAN_EVENTS_CTE},
marked AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM c_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM marked)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_events,
       count(DISTINCT product_id) AS n_products, count(DISTINCT transaction_id) AS n_orders
FROM numbered GROUP BY user_id, session"""

FEED_VOLUME_ANOMALIES_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_REVIEWS_CTE}, {CLEAN_EVENTS_CTE},
stamps AS (
  SELECT 'orders' AS feed, {_utc_date('order_purchase_ts')} AS day FROM c_orders
  UNION ALL SELECT 'reviews', {_utc_date('review_creation_date')} FROM c_reviews
  UNION ALL SELECT 'events', {_utc_date('event_time')} FROM c_events),
days AS (SELECT feed, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM stamps GROUP BY feed),
counts AS (SELECT d.feed, d.day, count(s.day) AS n FROM days d LEFT JOIN stamps s ON s.feed = d.feed AND s.day = d.day GROUP BY 1, 2),
before AS (
  SELECT feed, day, n, count(*) OVER w AS known, quantile_cont(n, 0.25) OVER w AS q1, quantile_cont(n, 0.75) OVER w AS q3
  FROM counts WINDOW w AS (PARTITION BY feed ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
fences AS (SELECT *, CASE WHEN known = 28 THEN q1 - 1.5 * (q3 - q1) END AS low,
                  CASE WHEN known = 28 THEN q3 + 1.5 * (q3 - q1) END AS high FROM before)
SELECT feed, day AS feature_date, n AS n_rows, low, high, n < low OR n > high AS is_anomaly FROM fences"""

ID_RECONCILIATION_SQL = f"""WITH {CLEAN_CUSTOMERS_CTE}, {CLEAN_PRODUCTS_CTE}, {CLEAN_ORDERS_CTE}, {CLEAN_ITEMS_CTE}, {CLEAN_EVENTS_CTE},
mentions AS (
  SELECT 'customer' AS id_type, customer_id AS id, 1 AS spot FROM c_customers
  UNION ALL SELECT 'customer', customer_id, 2 FROM c_orders
  UNION ALL SELECT 'customer', user_id, 3 FROM c_events
  UNION ALL SELECT 'product', product_id, 1 FROM c_products
  UNION ALL SELECT 'product', product_id, 2 FROM c_items
  UNION ALL SELECT 'product', product_id, 3 FROM c_events)
SELECT id_type, id, bool_or(spot = 1) AS in_master, bool_or(spot = 2) AS in_orders, bool_or(spot = 3) AS in_events
FROM mentions WHERE id IS NOT NULL GROUP BY id_type, id"""

LOAD_TABLE_SQL = CLEAN_REVIEWS_SQL

OBSERVED_ACTION_OUTCOMES_SQL = f"""WITH {CLEAN_ORDERS_CTE}, {CLEAN_PAYMENTS_CTE}, {CLEAN_EVENTS_CTE},
acts AS (SELECT intervention_id, customer_id, action_ts, action_ts + INTERVAL 336 HOUR AS ends
         FROM retention_log WHERE outcome_ts IS NULL),
judged AS (SELECT * FROM acts WHERE ends <= (SELECT max(event_time) FROM c_events)),
sales AS (
  SELECT j.intervention_id, count(DISTINCT o.order_id) AS orders, sum(p.payment_value) AS paid
  FROM judged j JOIN c_valid o ON o.customer_id = j.customer_id AND o.order_purchase_ts > j.action_ts AND o.order_purchase_ts <= j.ends
  LEFT JOIN c_payments p ON p.order_id = o.order_id GROUP BY 1),
clicks AS (
  SELECT DISTINCT j.intervention_id FROM judged j
  JOIN c_events e ON e.user_id = j.customer_id AND e.event_time > j.action_ts AND e.event_time <= j.ends)
SELECT j.intervention_id, s.orders IS NOT NULL OR c.intervention_id IS NOT NULL AS responded, s.orders IS NOT NULL AS converted_14d,
       CAST(coalesce(s.paid, 0) AS DECIMAL(18,2)) AS revenue_14d, j.ends AS outcome_ts, 'observed' AS outcome_source
FROM judged j LEFT JOIN sales s USING (intervention_id) LEFT JOIN clicks c USING (intervention_id)"""

WINBACK_RECOMMENDATIONS_SQL = f"""WITH {COPURCHASE_CTES}, {CLEAN_ORDERS_CTE}, {LATEST_SCORE_CTE},
at_risk AS (SELECT customer_id FROM latest WHERE churn_probability_90d >= 0.5 AND NOT isnan(churn_probability_90d)),
bought AS (SELECT DISTINCT o.customer_id, i.product_id FROM c_valid o JOIN c_items i USING (order_id)
           WHERE o.customer_id IN (SELECT customer_id FROM at_risk) AND i.product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS lines FROM c_items WHERE product_id IS NOT NULL GROUP BY 1),
scores AS (SELECT b.customer_id, p.product_b AS product_id, CAST(sum(p.n) AS BIGINT) AS score
           FROM bought b JOIN pairs p ON p.product_a = b.product_id GROUP BY 1, 2),
ranked AS (
  SELECT r.customer_id, s.product_id, coalesce(x.score, 0) AS score, CAST(row_number() OVER (
           PARTITION BY r.customer_id ORDER BY coalesce(x.score, 0) DESC, s.lines DESC, s.product_id) AS INTEGER) AS rank
  FROM at_risk r CROSS JOIN sold s LEFT JOIN scores x ON x.customer_id = r.customer_id AND x.product_id = s.product_id
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = r.customer_id AND b.product_id = s.product_id))
SELECT customer_id, rank, product_id, score FROM ranked WHERE rank <= 5"""
