"""Cohorts, drift, calibration and fairness against reference SQL and hand-worked cases."""

from __future__ import annotations

import os

import pytest

from lendscope.operators.calibration import isotonic, pool_adjacent
from lendscope.plans import cohorts, decisions
from tests.oracle import assert_matches

CASES = [
    (cohorts.loan_vintage_default_rates, cohorts.LOAN_VINTAGE_DEFAULT_RATES_SQL),
    (cohorts.branch_risk_profile, cohorts.BRANCH_RISK_PROFILE_SQL),
    (cohorts.decision_fairness_audit, cohorts.DECISION_FAIRNESS_AUDIT_SQL),
    (decisions.score_drift_by_month, decisions.SCORE_DRIFT_BY_MONTH_SQL),
    (decisions.score_calibration, decisions.SCORE_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, root), root, sql)


def test_falling_rates_are_pooled():
    assert pool_adjacent([1, 1, 2, 1], [0, 1, 0, 1]) == [(0, 1, 0), (1, 3, 1), (3, 1, 1)]
    assert pool_adjacent([1, 1, 1], [1, 0, 0]) == [(0, 3, 1)]


def test_pools_reach_across_score_ranges(spark):
    rows = [("m", i / 20, (i * 7) % 3, (i * 5) % 4 + 1) for i in range(20)]
    counts = spark.createDataFrame(rows, "model string, score double, pos long, neg long")
    one, many = (
        [tuple(r) for r in isotonic(counts, ["model"], ranges=n).orderBy("score").collect()] for n in (1, 16)
    )
    assert one == many
    rates = [r[-1] for r in one]
    assert rates == sorted(rates)
    assert sum(r[2] * r[4] for r in one) == pytest.approx(sum(r[3] for r in one))
