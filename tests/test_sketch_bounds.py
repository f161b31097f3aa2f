"""Sketch quantiles stay within their rank-error bound of the exact ranks."""

from __future__ import annotations

import os

import numpy as np

from holdfast.plans import audit, reference_sql
from tests.compare import duck


def _rank_ok(values: np.ndarray, q: float, p: float, tolerance: float) -> bool:
    """The rank of q lies within tolerance of the target rank p(n-1).

    A value held by the column ranks anywhere over the positions holding it;
    a value between two neighbours ranks linearly between their positions.
    """
    values = np.sort(values)
    target = p * (len(values) - 1)
    lo = np.searchsorted(values, q, side="left")
    hi = np.searchsorted(values, q, side="right") - 1
    if lo <= hi:
        return (lo - tolerance) <= target <= (hi + tolerance)
    i = lo - 1
    rank = i + (q - values[i]) / (values[i + 1] - values[i])
    return abs(rank - target) <= tolerance


def test_approx_events_per_user_quantiles_within_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    counts = np.array([r[0] for r in duck(data_dir).sql(
        f"WITH {reference_sql.PER_USER_CTE} SELECT n_events FROM pu").fetchall()], dtype=float)
    rows = audit.approx_events_per_user_quantiles(spark, data_dir).collect()
    assert {r["p"] for r in rows} == {0.5, 0.9, 0.99, 0.999}
    for r in rows:
        assert r["n_users"] == len(counts)
        assert _rank_ok(counts, r["value"], r["p"], 0.001 * len(counts)), r


def test_approx_numeric_summary_within_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = duck(data_dir)
    exact = {(t, c): r for t, c, *r in con.sql(reference_sql.NUMERIC_SUMMARY_SQL).fetchall()}
    long = con.sql(f"WITH {reference_sql.CLEAN_ITEMS_CTE}, {reference_sql.CLEAN_PRODUCTS_CTE} "
                   f"{reference_sql._NUMERIC_LONG}").fetchall()
    for r in audit.approx_numeric_summary(spark, data_dir).collect():
        key = (r["table_name"], r["column_name"])
        count, mean, std, mn = exact[key][:4]
        assert r["count"] == count and abs(r["mean"] - mean) < 1e-6 and r["min"] == mn
        values = np.array([v for t, c, v in long if (t, c) == key and v is not None], dtype=float)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(values, r[name], p, 0.001 * len(values)), (key, name)
