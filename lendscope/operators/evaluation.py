"""Evaluation of scored (label, score) pairs: confusion counts, metrics, ROC.

Every metric is computed from one compact table of positives and negatives per
distinct score (per model). Building it is a single aggregation with map-side
combining, so a model holding a third of all decisions costs no more than any
other. Exact ROC running sums then use two levels: score ranges give offsets
from a table of at most ``buckets`` rows per model, and a window within each
(model, range) adds the running sum of its own scores. The ranges come from a
quantile sketch, so each holds about as many distinct scores as any other,
however close together the scores lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def score_counts(
    pairs: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label"
) -> DataFrame:
    """Positives and negatives per (keys..., score) over (label, score) pairs."""
    y = F.col(label).cast("long")
    return pairs.groupBy(*keys, score).agg(
        F.sum(y).alias("pos"), F.sum(F.lit(1) - y).alias("neg")
    )


def _bucket(score: Column, buckets: int) -> Column:
    # Monotone in the score; scores outside [0, 1] fall into the end buckets.
    return F.least(F.lit(buckets - 1), F.greatest(F.lit(0), F.floor(score * buckets))).cast("int")


def with_score_range(counts: DataFrame, score: str, ranges: int, column: str) -> DataFrame:
    """``counts`` with the number of the range its score lies in, ascending with the score.

    The edges are quantiles of the distinct scores, so ranges are about equally full.
    """
    steps = F.array(*[F.lit(i / ranges) for i in range(ranges)])
    edges = counts.agg(F.percentile_approx(F.col(score).cast("double"), steps, 10 * ranges)).first()[0] or []
    inner = sorted({e for e in edges if abs(e) < float("inf")})
    splits = [float("-inf"), *inner, float("inf")]
    if len(splits) < 3:  # no score lies between two others
        return counts.withColumn(column, F.lit(0.0))
    ranged = counts.withColumn("__score", F.col(score).cast("double"))
    return Bucketizer(splits=splits, inputCol="__score", outputCol=column, handleInvalid="keep").transform(ranged).drop("__score")


def cumulative_counts(
    counts: DataFrame, keys: Sequence[str], score: str = "score", buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Running totals in descending score order, per keys.

    Input: one row per (keys..., score) with ``pos`` and ``neg``. Output adds
    ``tp`` and ``fp`` (pairs scoring at least this score), ``next_pos`` and
    ``next_neg`` (the counts at the next lower score, NULL for the lowest),
    ``is_first`` (the highest score) and the keys' ``total_pos`` and ``total_neg``.
    """
    keys = list(keys)
    c = with_score_range(counts, score, buckets, "__b")
    per_bucket = c.groupBy(*keys, "__b").agg(
        F.sum("pos").alias("__bpos"),
        F.sum("neg").alias("__bneg"),
        F.max_by(F.struct(F.col("pos").alias("p"), F.col("neg").alias("n")), F.col(score)).alias(
            "__top"
        ),
    )
    down = Window.partitionBy(*keys).orderBy(F.col("__b").desc())
    before = down.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys,
        "__b",
        F.coalesce(F.sum("__bpos").over(before), F.lit(0)).alias("__pos_before"),
        F.coalesce(F.sum("__bneg").over(before), F.lit(0)).alias("__neg_before"),
        F.lead("__top").over(down).alias("__next_top"),
        (F.row_number().over(down) == 1).alias("__top_bucket"),
        F.sum("__bpos").over(all_buckets).alias("total_pos"),
        F.sum("__bneg").over(all_buckets).alias("total_neg"),
    )
    inside = Window.partitionBy(*keys, "__b").orderBy(F.col(score).desc())
    running = inside.rowsBetween(Window.unboundedPreceding, 0)
    c = c.select(
        "*",
        F.sum("pos").over(running).alias("__tp_in"),
        F.sum("neg").over(running).alias("__fp_in"),
        F.lead("pos").over(inside).alias("__np"),
        F.lead("neg").over(inside).alias("__nn"),
        (F.row_number().over(inside) == 1).alias("__first_in"),
    )
    j = c.join(offsets, [*keys, "__b"])
    return j.select(
        *keys,
        score,
        "pos",
        "neg",
        (F.col("__pos_before") + F.col("__tp_in")).alias("tp"),
        (F.col("__neg_before") + F.col("__fp_in")).alias("fp"),
        F.coalesce(F.col("__np"), F.col("__next_top.p")).alias("next_pos"),
        F.coalesce(F.col("__nn"), F.col("__next_top.n")).alias("next_neg"),
        (F.col("__top_bucket") & F.col("__first_in")).alias("is_first"),
        "total_pos",
        "total_neg",
    )


def roc_auc(counts: DataFrame, keys: Sequence[str], score: str = "score",
            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact AUC per keys: P(random positive outscores random negative), ties half.

    Returns keys, positives, negatives, roc_auc (NULL when a class is absent).
    """
    cum = cumulative_counts(counts, keys, score, buckets)
    contrib = F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)
    agg = cum.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(contrib).alias("__area"),
    )
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        *keys,
        "positives",
        "negatives",
        F.when(pn > 0, F.col("__area") / pn).alias("roc_auc"),
    )


def approx_roc_auc(counts: DataFrame, keys: Sequence[str], score: str = "score",
                   bins: int = 10_000) -> DataFrame:
    """AUC from fixed-width score bins over [0, 1]; pairs within a bin count half.

    The second stage works on at most ``bins`` rows per key, whatever the data
    size. The error is at most half the share of positive-negative pairs that
    share a bin; scores with at most four decimals are exact at 10,000 bins.
    """
    keys = list(keys)
    b = counts.groupBy(*keys, _bucket(F.col(score), bins).alias("__bin")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    down = Window.partitionBy(*keys).orderBy(F.col("__bin").desc())
    running = down.rowsBetween(Window.unboundedPreceding, 0)
    cum = b.withColumn("tp", F.sum("pos").over(running))
    contrib = F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)
    agg = cum.groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(contrib).alias("a")
    )
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*keys, "positives", "negatives", F.when(pn > 0, F.col("a") / pn).alias("roc_auc"))


def roc_curve(counts: DataFrame, keys: Sequence[str], score: str = "score",
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """ROC points per keys, one per distinct score, collinear inner points dropped.

    A point is dropped when the class counts at its score equal those at the
    next lower score (zero second difference of both tp and fp); the first and
    last points stay, and (0, 0) at threshold +infinity is prepended.
    """
    keys = list(keys)
    cum = cumulative_counts(counts, keys, score, buckets)
    is_last = F.col("next_pos").isNull()
    same_step = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    kept = cum.where(F.col("is_first") | is_last | ~same_step)
    points = kept.select(
        *keys,
        F.col(score).cast("double").alias("threshold"),
        F.when(F.col("total_neg") > 0, F.col("fp") / F.col("total_neg")).alias("fpr"),
        F.when(F.col("total_pos") > 0, F.col("tp") / F.col("total_pos")).alias("tpr"),
    )
    origin = (
        counts.groupBy(*keys)
        .agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N"))
        .select(
            *keys,
            F.lit(float("inf")).alias("threshold"),
            F.when(F.col("__N") > 0, F.lit(0.0)).alias("fpr"),
            F.when(F.col("__P") > 0, F.lit(0.0)).alias("tpr"),
        )
    )
    return origin.unionByName(points)


def confusion_counts(counts: DataFrame, keys: Sequence[str], threshold: Column | float,
                     score: str = "score") -> DataFrame:
    """tp, fp, tn, fn per keys with predicted positive when score >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    hit = F.col(score) >= t
    return counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(hit, F.col("pos"))), F.lit(0)).cast("long").alias("tp"),
        F.coalesce(F.sum(F.when(hit, F.col("neg"))), F.lit(0)).cast("long").alias("fp"),
        F.coalesce(F.sum(F.when(~hit, F.col("neg"))), F.lit(0)).cast("long").alias("tn"),
        F.coalesce(F.sum(F.when(~hit, F.col("pos"))), F.lit(0)).cast("long").alias("fn"),
    )


def with_rates(confusion: DataFrame) -> DataFrame:
    """Add rows, accuracy, precision, recall and F1; zero denominators give 0."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    return confusion.select(
        "*",
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("rows"),
        ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def confusion_matrix(counts: DataFrame, keys: Sequence[str], threshold: float = 0.5,
                     score: str = "score") -> DataFrame:
    """Four rows (actual, predicted, rows) per keys, zero cells included."""
    c = confusion_counts(counts, keys, threshold, score)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")),
    )
    return c.select(*keys, F.explode(cells).alias("cell")).select(
        *keys, "cell.actual", "cell.predicted", "cell.rows"
    )


def threshold_metrics(counts: DataFrame, keys: Sequence[str], threshold: float = 0.5,
                      score: str = "score") -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and exact AUC per keys."""
    rates = with_rates(confusion_counts(counts, keys, threshold, score))
    auc = roc_auc(counts, keys, score).select(*keys, "roc_auc")
    return rates.join(auc, list(keys), "left").select(
        *keys, "rows", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1", "roc_auc"
    )


def threshold_grid(start: float = 0.10, stop: float = 0.90, step: float = 0.05) -> list[float]:
    """Slider thresholds, each the double nearest its two-decimal value."""
    n = int(round((stop - start) / step))
    return [float(f"{start + i * step:.2f}") for i in range(n + 1)]


def threshold_sweep(counts: DataFrame, keys: Sequence[str], thresholds: Sequence[float],
                    score: str = "score") -> DataFrame:
    """Confusion counts and rates per keys at every threshold.

    Works on the per-score count table, so the threshold grid multiplies only
    distinct scores, never rows.
    """
    grid = F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold")
    crossed = counts.select("*", grid)
    conf = confusion_counts(crossed, [*keys, "threshold"], F.col("threshold"), score)
    return with_rates(conf).select(
        *keys, "threshold", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"
    )
