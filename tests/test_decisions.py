"""Decision-log monitoring and current-view jobs against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.operators import evaluation as ev
from lendscope.plans import current, decisions
from tests.oracle import assert_matches

CASES = [
    (decisions.confusion_matrix, decisions.CONFUSION_MATRIX_SQL),
    (decisions.threshold_metrics, decisions.THRESHOLD_METRICS_SQL),
    (decisions.roc_auc, decisions.ROC_AUC_SQL),
    (decisions.roc_curve, decisions.ROC_CURVE_SQL),
    (decisions.model_leaderboard, decisions.MODEL_LEADERBOARD_SQL),
    (decisions.threshold_sweep, decisions.THRESHOLD_SWEEP_SQL),
    (decisions.decision_log_leaderboard, decisions.DECISION_LOG_LEADERBOARD_SQL),
    (decisions.decision_band_mix, decisions.DECISION_BAND_MIX_SQL),
    (decisions.risk_decisions, decisions.RISK_DECISION_SQL),
    (decisions.risk_bands, decisions.RISK_BAND_SQL),
    (decisions.decision_outcome_backtest, decisions.DECISION_OUTCOME_BACKTEST_SQL),
    (current.portfolio_current_view, current.PORTFOLIO_CURRENT_VIEW_SQL),
    (current.portfolio_current_table, current.PORTFOLIO_CURRENT_VIEW_SQL),
    (current.outcome_status_table, current.OUTCOME_LATEST_STATUS_SQL),
    (current.outcome_latest_status, current.OUTCOME_LATEST_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, job, sql):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(job(spark, root), root, sql)


def test_approx_auc_within_tolerance(spark, sf001):
    exact = {r["model_name"]: r["roc_auc"] for r in decisions.roc_auc(spark, sf001).collect()}
    approx = {r["model_name"]: r["roc_auc"] for r in decisions.approx_roc_auc(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k in exact:
        assert abs(exact[k] - approx[k]) <= 0.005


# Hand-worked scores with ties: eight (label, score) pairs.
TIED = [(1, 0.9), (1, 0.75), (0, 0.75), (1, 0.5), (0, 0.5), (0, 0.25), (0, 0.2), (0, 0.1)]


def _counts(spark, rows):
    pairs = spark.createDataFrame([("m", l, s) for l, s in rows], "model_name string, label int, score double")
    return ev.score_counts(pairs, ["model_name"])


def test_tied_scores_metrics(spark):
    m = ev.threshold_metrics(_counts(spark, TIED), ["model_name"], 0.5).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (3, 2, 0, 3)
    assert m.f1 == pytest.approx(0.75)
    assert m.roc_auc == pytest.approx(13 / 15)


def test_no_predicted_positives_give_zero_rates(spark):
    m = ev.threshold_metrics(_counts(spark, TIED), ["model_name"], 0.95).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_auc_null_with_one_class(spark):
    m = ev.roc_auc(_counts(spark, [(1, 0.3), (1, 0.6)]), ["model_name"]).first()
    assert m.roc_auc is None


def test_auc_exact_across_bucket_edges(spark):
    # Many distinct scores spread over few buckets against brute force.
    import random

    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 5)) for _ in range(3000)]
    got = ev.roc_auc(_counts(spark, rows), ["model_name"], buckets=7).first().roc_auc
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_roc_curve_across_bucket_edges_matches_single_bucket(spark):
    import random

    rng = random.Random(3)
    rows = [(rng.randint(0, 1), rng.choice([0.1, 0.2, 0.3, 0.35, 0.5, 0.6, 0.61, 0.8, 0.95])) for _ in range(500)]
    c = _counts(spark, rows)
    a = sorted(tuple(r) for r in ev.roc_curve(c, ["model_name"], buckets=1).collect())
    b = sorted(tuple(r) for r in ev.roc_curve(c, ["model_name"], buckets=5).collect())
    assert a == b


def test_risk_bands_at_edges(spark):
    from lendscope.functions import risk_band

    df = spark.createDataFrame([(0.0,), (0.25,), (0.5,), (0.75,), (1.0,)], "p double")
    got = [r[0] for r in df.select(risk_band(F.col("p"))).collect()]
    assert got == ["Low", "Low", "Moderate", "High", "Critical"]


def test_ranges_spread_scores_that_lie_close_together(spark):
    """A model that gives tiny scores only: many ranges hold them, and the curve is the same with one range."""
    scores = spark.range(5000).select(
        F.lit("tiny").alias("model_name"), (F.col("id") * 4e-8).alias("score"), (F.col("id") % 7 == 0).cast("int").alias("label")
    )
    counts = ev.score_counts(scores, ["model_name"])
    sizes = ev.with_score_range(counts, "score", 50, "part").groupBy("part").count().collect()
    assert len(sizes) > 40 and max(r["count"] for r in sizes) < 300
    one, many = (ev.roc_auc(counts, ["model_name"], buckets=n).first() for n in (1, 50))
    assert one == many
