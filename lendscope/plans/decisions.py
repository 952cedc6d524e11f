"""Monitoring of production scoring decisions against known outcomes.

Scored pairs join each logged decision with a non-null score to the outcome of
its loan's latest record in ``loan_book``. The label side has one row per loan;
the join is planned by Spark (sort-merge, or broadcast when adaptive execution
measures the label side as small), and skewed loans are split by adaptive
skew-join handling. Every metric then comes from a compact table of positives
and negatives per (model, score).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope import portfolio as P
from lendscope.functions.risk import risk_band, risk_decision, round_half_even, utc_month
from lendscope.operators import evaluation as ev
from lendscope.operators.calibration import isotonic
from lendscope.operators.drift import stability_index
from lendscope.operators.versions import latest_status
from lendscope.sources.csv_sink import write_csv
from lendscope.sources.tables import new_output_dir, read_table

MODEL = ["model_name"]
VERSION = ["model_name", "model_version"]


def loan_labels(book: DataFrame) -> DataFrame:
    """(loan_id, label): the target of each loan's latest ingested record.

    ``max_by`` keeps fixed-width buffers, so this is a hash aggregate with
    map-side combining (records tied on ingested_at are identical).
    """
    return book.groupBy(P.LOAN_KEY).agg(F.max_by(P.TARGET, P.LOAN_VERSION).alias("label"))


def scored_pairs(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Decisions with a score and a known label for their loan."""
    return decisions.where(F.col("score").isNotNull()).join(labels, P.LOAN_KEY).where(
        F.col("label").isNotNull()
    )


def decision_pairs(spark: SparkSession, root: str) -> DataFrame:
    book = read_table(spark, root, "loan_book").select(P.LOAN_KEY, P.LOAN_VERSION, P.TARGET)
    decisions = read_table(spark, root, "decision_log")
    return scored_pairs(decisions, loan_labels(book))


def model_counts(spark: SparkSession, root: str, keys=MODEL) -> DataFrame:
    return ev.score_counts(decision_pairs(spark, root), keys).persist(StorageLevel.MEMORY_AND_DISK)


_PAIRS_SQL = """
latest AS (
  SELECT loan_id, loan_status AS label FROM (
    SELECT loan_id, loan_status,
           row_number() OVER (PARTITION BY loan_id ORDER BY ingested_at DESC) AS rn
    FROM loan_book) WHERE rn = 1
), pairs AS (
  SELECT d.*, l.label FROM decision_log d JOIN latest l USING (loan_id)
  WHERE d.score IS NOT NULL AND l.label IS NOT NULL
)"""

# Mann-Whitney form of the AUC: mean rank of positives, ties at their average rank.
_AUC_SQL = """
sc AS (
  SELECT {keys}, score, sum(label) AS pos, count(*) - sum(label) AS neg, count(*) AS cnt
  FROM pairs GROUP BY {keys}, score
), rk AS (
  SELECT *, coalesce(sum(cnt) OVER (PARTITION BY {keys} ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM sc
), auc AS (
  SELECT {keys}, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
           (sum(pos * (below + (cnt + 1) / 2.0)) - sum(pos) * (sum(pos) + 1) / 2.0)
           / (sum(pos) * sum(neg)) END AS roc_auc
  FROM rk GROUP BY {keys}
)"""


def _confusion_sql(keys: str, threshold: str) -> str:
    return f"""
conf AS (
  SELECT {keys}, count(*) AS rows,
         count(*) FILTER (WHERE label = 1 AND score >= {threshold}) AS tp,
         count(*) FILTER (WHERE label = 0 AND score >= {threshold}) AS fp,
         count(*) FILTER (WHERE label = 0 AND score < {threshold}) AS tn,
         count(*) FILTER (WHERE label = 1 AND score < {threshold}) AS fn
  FROM pairs GROUP BY {keys}
), rates AS (
  SELECT *, CASE WHEN rows > 0 THEN (tp + tn) / rows ELSE 0.0 END AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
         CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM conf
)"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual-by-predicted counts per model at threshold 0.5, zero cells included."""
    return ev.confusion_matrix(model_counts(spark, root), MODEL, 0.5)


CONFUSION_MATRIX_SQL = f"""
WITH {_PAIRS_SQL}, {_confusion_sql("model_name", "0.5")}
SELECT model_name, CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted,
       CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp WHEN p = 0 THEN fn ELSE tp END AS rows
FROM conf, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(a, p)
"""


def threshold_metrics(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, rates and exact AUC per model at a threshold."""
    return ev.threshold_metrics(model_counts(spark, root), MODEL, threshold)


THRESHOLD_METRICS_SQL = f"""
WITH {_PAIRS_SQL}, {_confusion_sql("model_name", "0.5")}, {_AUC_SQL.format(keys="model_name")}
SELECT r.model_name, rows, tp, fp, tn, fn, accuracy, precision, recall, f1, roc_auc
FROM rates r JOIN auc USING (model_name)
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC per model, with its positive and negative counts."""
    return ev.roc_auc(model_counts(spark, root), MODEL)


ROC_AUC_SQL = f"""
WITH {_PAIRS_SQL}, {_AUC_SQL.format(keys="model_name")}
SELECT model_name, positives, negatives, roc_auc FROM auc
"""


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC per model from 10,000 score bins, for very large decision logs."""
    return ev.approx_roc_auc(model_counts(spark, root), MODEL)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points per model, collinear inner points dropped, (0, 0) prepended."""
    return ev.roc_curve(model_counts(spark, root), MODEL)


ROC_CURVE_SQL = f"""
WITH {_PAIRS_SQL},
sc AS (SELECT model_name, score, sum(label) AS pos, count(*) - sum(label) AS neg
       FROM pairs GROUP BY model_name, score),
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         lead(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS np,
         lead(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS nn,
         row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS i,
         sum(pos) OVER (PARTITION BY model_name) AS tot_p,
         sum(neg) OVER (PARTITION BY model_name) AS tot_n
  FROM sc WINDOW w AS (PARTITION BY model_name ORDER BY score DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT model_name, score AS threshold,
       CASE WHEN tot_n > 0 THEN fp / tot_n END AS fpr,
       CASE WHEN tot_p > 0 THEN tp / tot_p END AS tpr
FROM c WHERE i = 1 OR np IS NULL OR np <> pos OR nn <> neg
UNION ALL
SELECT model_name, 'inf'::DOUBLE,
       CASE WHEN sum(neg) > 0 THEN 0.0 END, CASE WHEN sum(pos) > 0 THEN 0.0 END
FROM sc GROUP BY model_name
"""


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Metrics rounded half to even to 4 decimals, ranked by unrounded AUC."""
    order = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_name").asc())
    return metrics.select(
        "model_name",
        F.row_number().over(order).cast("int").alias("rank"),
        *[round_half_even(F.col(c), 4).alias(c)
          for c in ("accuracy", "precision", "recall", "f1", "roc_auc")],
    )


def model_leaderboard(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One rounded metric row per model at 0.5, best AUC first; exported as CSV."""
    board = leaderboard(threshold_metrics(spark, root, 0.5))
    write_csv(board.orderBy("rank"), out_dir or new_output_dir(spark, "leaderboard"), single_file=True)
    return board


MODEL_LEADERBOARD_SQL = f"""
WITH {_PAIRS_SQL}, {_confusion_sql("model_name", "0.5")}, {_AUC_SQL.format(keys="model_name")}
SELECT r.model_name,
       CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, r.model_name) AS INTEGER) AS rank,
       round_even(accuracy, 4) AS accuracy, round_even(precision, 4) AS precision,
       round_even(recall, 4) AS recall, round_even(f1, 4) AS f1, round_even(roc_auc, 4) AS roc_auc
FROM rates r JOIN auc USING (model_name)
"""


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Metrics per model at every slider threshold 0.10, 0.15, ..., 0.90."""
    return ev.threshold_sweep(model_counts(spark, root), MODEL, ev.threshold_grid())


THRESHOLD_SWEEP_SQL = f"""
WITH {_PAIRS_SQL},
grid AS (SELECT CAST(round(0.10 + 0.05 * i, 2) AS DOUBLE) AS t FROM range(17) r(i)),
conf AS (
  SELECT model_name, t AS threshold,
         count(*) FILTER (WHERE label = 1 AND score >= t) AS tp,
         count(*) FILTER (WHERE label = 0 AND score >= t) AS fp,
         count(*) FILTER (WHERE label = 0 AND score < t) AS tn,
         count(*) FILTER (WHERE label = 1 AND score < t) AS fn
  FROM pairs, grid GROUP BY model_name, t
)
SELECT model_name, threshold, tp, fp, tn, fn,
       (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM conf
"""


def decision_log_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Every model version on its own decisions: AUC and metrics at the logged thresholds."""
    pairs = decision_pairs(spark, root)
    counts = ev.score_counts(pairs, [*VERSION, "threshold"]).persist(StorageLevel.MEMORY_AND_DISK)
    rates = ev.with_rates(ev.confusion_counts(counts, VERSION, F.col("threshold")))
    by_score = counts.groupBy(*VERSION, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    auc = ev.roc_auc(by_score, VERSION).select(*VERSION, "roc_auc")
    order = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model_version").asc())
    return rates.join(auc, VERSION, "left").select(
        *VERSION,
        "rows",
        "roc_auc",
        F.row_number().over(order).cast("int").alias("rank"),
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


DECISION_LOG_LEADERBOARD_SQL = f"""
WITH {_PAIRS_SQL}, {_AUC_SQL.format(keys="model_name, model_version")},
conf AS (
  SELECT model_name, model_version, count(*) AS rows,
         count(*) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
         count(*) FILTER (WHERE label = 0 AND score < threshold) AS tn,
         count(*) FILTER (WHERE label = 1 AND score < threshold) AS fn
  FROM pairs GROUP BY model_name, model_version
)
SELECT c.model_name, c.model_version, rows, roc_auc,
       CAST(row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, c.model_version) AS INTEGER) AS rank,
       (tp + tn) / rows AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM conf c JOIN auc USING (model_name, model_version)
"""


def band_mix(decisions: DataFrame) -> DataFrame:
    """Monthly decisions per model and risk band, with the share within model and month."""
    scored = decisions.where(F.col("score").isNotNull())
    counted = scored.groupBy(
        "model_name", utc_month(scored, "decided_at").alias("month"), risk_band(F.col("score")).alias("risk_band")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return with_month_share(counted)


def with_month_share(counted: DataFrame) -> DataFrame:
    total = F.sum("rows").over(Window.partitionBy("model_name", "month"))
    return counted.select("model_name", "month", "risk_band", "rows", (F.col("rows") / total).alias("share"))


def decision_band_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count of decisions per model and risk band."""
    return band_mix(read_table(spark, root, "decision_log"))


DECISION_BAND_MIX_SQL = """
WITH b AS (
  SELECT model_name, CAST(date_trunc('month', decided_at) AS DATE) AS month,
         CASE WHEN score <= 0.25 THEN 'Low' WHEN score <= 0.5 THEN 'Moderate'
              WHEN score <= 0.75 THEN 'High' ELSE 'Critical' END AS risk_band
  FROM decision_log WHERE score IS NOT NULL
)
SELECT model_name, month, risk_band, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, month) AS share
FROM b GROUP BY model_name, month, risk_band
"""


def risk_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Each logged score turned into the decision at its own threshold."""
    d = read_table(spark, root, "decision_log").where(F.col("score").isNotNull())
    return d.select("decision_id", risk_decision(F.col("score"), F.col("threshold")).alias("risk_decision"))


RISK_DECISION_SQL = """
SELECT decision_id, CASE WHEN score >= threshold THEN 'Higher risk' ELSE 'Lower risk' END
       AS risk_decision
FROM decision_log WHERE score IS NOT NULL
"""


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each logged score placed in its risk band (edges belong to the lower band)."""
    d = read_table(spark, root, "decision_log").where(F.col("score").isNotNull())
    return d.select("decision_id", risk_band(F.col("score")).alias("risk_band"))


RISK_BAND_SQL = """
SELECT decision_id, CASE WHEN score <= 0.25 THEN 'Low' WHEN score <= 0.5 THEN 'Moderate'
                         WHEN score <= 0.75 THEN 'High' ELSE 'Critical' END AS risk_band
FROM decision_log WHERE score IS NOT NULL
"""


def outcome_labels(outcomes: DataFrame) -> DataFrame:
    """(loan_id, label): 1 if the latest status is default, 0 if repaid; others left out."""
    status = latest_status(outcomes)
    return status.where(F.col("status").isin("default", "repaid")).select(
        P.LOAN_KEY, F.when(F.col("status") == "default", 1).otherwise(0).alias("label")
    )


def decision_outcome_backtest(spark: SparkSession, root: str) -> DataFrame:
    """AUC of every model version against the latest servicer outcome of each loan."""
    labels = outcome_labels(read_table(spark, root, "loan_outcomes"))
    pairs = scored_pairs(read_table(spark, root, "decision_log"), labels)
    auc = ev.roc_auc(ev.score_counts(pairs, VERSION), VERSION)
    return auc.select(
        *VERSION,
        (F.col("positives") + F.col("negatives")).alias("rows"),
        "positives",
        "roc_auc",
    )


DECISION_OUTCOME_BACKTEST_SQL = """
WITH st AS (
  SELECT loan_id, lower(trim(status_text, ' \t')) AS status,
         row_number() OVER (PARTITION BY loan_id
                            ORDER BY reported_at DESC, received_at DESC, event_id DESC) AS rn
  FROM loan_outcomes
), lab AS (
  SELECT loan_id, CASE WHEN status = 'default' THEN 1 ELSE 0 END AS label
  FROM st WHERE rn = 1 AND status IN ('default', 'repaid')
), pairs AS (
  SELECT d.*, l.label FROM decision_log d JOIN lab l USING (loan_id) WHERE d.score IS NOT NULL
), """ + _AUC_SQL.format(keys="model_name, model_version").lstrip() + """
SELECT model_name, model_version, positives + negatives AS rows, positives, roc_auc FROM auc
"""


def score_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly shift of each model version's scores against its first month in production."""
    scored = read_table(spark, root, "decision_log").where(F.col("score").isNotNull() & ~F.isnan("score"))
    monthly = scored.select(*VERSION, utc_month(scored, "decided_at").alias("month"), "score")
    return stability_index(monthly, VERSION, "month")


SCORE_DRIFT_BY_MONTH_SQL = """
WITH d AS (
  SELECT model_name, model_version, CAST(date_trunc('month', decided_at) AS DATE) AS month, score
  FROM decision_log WHERE score IS NOT NULL AND NOT isnan(score)
), base AS (
  SELECT * FROM d WHERE month = (SELECT min(month) FROM d e
    WHERE e.model_name = d.model_name AND e.model_version = d.model_version)
), ranked AS (
  SELECT model_name, model_version, score,
         count(*) OVER (PARTITION BY model_name, model_version ORDER BY score) AS up_to,
         count(*) OVER (PARTITION BY model_name, model_version) AS total
  FROM base
), edges AS (
  SELECT model_name, model_version, k, min(score) AS edge
  FROM ranked, range(1, 10) r(k) WHERE 10 * up_to >= k * total GROUP BY ALL
), scores AS (SELECT DISTINCT model_name, model_version, score FROM d),
bins AS (
  SELECT s.model_name, s.model_version, s.score, count(*) FILTER (WHERE edge < s.score) AS bin
  FROM scores s JOIN edges e USING (model_name, model_version) GROUP BY ALL
), months AS (SELECT model_name, model_version, month, count(*) AS rows FROM d GROUP BY ALL),
n AS (
  SELECT model_name, model_version, month, bin, count(*) AS n
  FROM d JOIN bins USING (model_name, model_version, score) GROUP BY ALL
), p AS (
  SELECT m.*, b AS bin, greatest(coalesce(n.n, 0) / m.rows, 0.0001) AS p
  FROM months m CROSS JOIN range(10) r(b) LEFT JOIN n ON n.model_name = m.model_name
    AND n.model_version = m.model_version AND n.month = m.month AND n.bin = b
), pq AS (
  SELECT *, first_value(p) OVER (PARTITION BY model_name, model_version, bin ORDER BY month) AS q FROM p
)
SELECT model_name, model_version, month, rows, sum((p - q) * ln(p / q)) AS psi
FROM pq GROUP BY model_name, model_version, month, rows
"""


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """The default probability that each logged score of a model version stands for."""
    pairs = decision_pairs(spark, root).where(~F.isnan("score"))
    return isotonic(ev.score_counts(pairs, VERSION), VERSION).withColumnRenamed("positives", "defaults").select(
        *VERSION, "score", "rows", "defaults", "calibrated"
    )


SCORE_CALIBRATION_SQL = f"""
WITH {_PAIRS_SQL}, sc AS (
  SELECT model_name, model_version, score, count(*) AS rows, sum(label) AS defaults
  FROM pairs WHERE NOT isnan(score) GROUP BY ALL
), total AS (
  SELECT *, sum(rows) OVER w AS n, sum(defaults) OVER w AS k
  FROM sc WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score)
), spans AS (
  SELECT a.model_name, a.model_version, a.score AS low, b.score AS high,
         (b.k - a.k + a.defaults) / (b.n - a.n + a.rows) AS rate
  FROM total a JOIN total b ON a.model_name = b.model_name AND a.model_version = b.model_version AND a.score <= b.score
), least_rates AS (
  SELECT model_name, model_version, low, high, min(rate) OVER (
    PARTITION BY model_name, model_version, low ORDER BY high ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS rate
  FROM spans
), fitted AS (
  SELECT model_name, model_version, high AS score, max(rate) AS calibrated FROM least_rates GROUP BY ALL
)
SELECT model_name, model_version, score, rows, CAST(defaults AS BIGINT) AS defaults, calibrated
FROM sc JOIN fitted USING (model_name, model_version, score)
"""
