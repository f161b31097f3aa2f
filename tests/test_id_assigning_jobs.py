"""Jobs that assign new surrogate ids: every other column against DuckDB, ids distinct."""

from __future__ import annotations

import os

from holdfast.plans import customers, reference_sql, retention
from tests.compare import assert_same_table, duck

# The run's targets: the 500 riskiest decisions plus the first 300 upsell rows by customer,
# repeats of (customer, action) removed.
TARGETS_SQL = f"""WITH d AS ({reference_sql.CUSTOMER_ACTION_DECISIONS_SQL}),
risky AS (SELECT * FROM d ORDER BY churn_probability DESC, customer_id LIMIT 500),
ups AS (SELECT * FROM d WHERE segment_label IN ('Champion', 'Loyal')
          AND recommended_action = 'Upsell recommendation' ORDER BY customer_id LIMIT 300)
SELECT DISTINCT customer_id, segment_label, recency_days, churn_probability, recommended_action,
       action_reason, action_channel, action_priority
FROM (SELECT * FROM risky UNION ALL SELECT * FROM ups)"""

TRANSITIONS_SQL = f"""WITH {reference_sql.TRANSITION_CTES}
SELECT customer_id, snapshot_month, prev_segment_label, segment_label,
       coalesce(prev_segment_label IS NOT NULL AND prev_segment_label <> segment_label, false) AS transitioned
FROM transitions"""


def test_generate_interventions_selects_the_run_targets(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = retention.generate_interventions(spark, data_dir)
    cols = ["customer_id", "segment_label", "recency_days", "churn_probability", "recommended_action",
            "action_reason", "action_channel", "action_priority"]
    assert_same_table(got.select(*cols), duck(data_dir), TARGETS_SQL, "generate_interventions")
    n = got.count()
    assert got.select("intervention_id").distinct().count() == n
    assert got.select("run_id").distinct().count() == 1
    assert got.where("outcome_ts IS NOT NULL OR notes IS NOT NULL").count() == 0
    # A rerun of the same run replaces its rows instead of adding copies.
    again = retention.generate_interventions(spark, data_dir)
    assert again.count() == n


def test_monthly_transitions_match_reference(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = customers.monthly_segment_transitions(spark, data_dir)
    cols = ["customer_id", "snapshot_month", "prev_segment_label", "segment_label", "transitioned"]
    assert_same_table(got.select(*cols), duck(data_dir), TRANSITIONS_SQL, "monthly_segment_transitions")
    assert got.select("transition_id").distinct().count() == got.count()
