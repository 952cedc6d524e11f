"""Shift of a score distribution over time, as population stability index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.evaluation import cumulative_counts

#: Shares below this count as this, so that an empty bin has a finite logarithm.
SMALLEST_SHARE = 0.0001


def stability_index(scores: DataFrame, keys: Sequence[str], period: str, score: str = "score", bins: int = 10) -> DataFrame:
    """Rows and stability index (``psi``) per keys and period, against the first period of the keys.

    Bin edges are quantiles of the first period. They are taken from running totals
    over distinct scores, so no task holds all scores of a period.
    """
    keys = list(keys)
    counts = scores.groupBy(*keys, period, score).agg(F.count("*").alias("rows"))
    starts = scores.groupBy(*keys).agg(F.min(period).alias(period))
    base = counts.join(starts, [*keys, period]).select(*keys, score, F.col("rows").alias("pos"), F.lit(0).alias("neg"))
    total = F.col("total_pos")
    up_to = total - F.col("tp") + F.col("pos")
    edges = cumulative_counts(base, keys, score).groupBy(*keys).agg(
        F.array(*(F.min(F.when(up_to * bins >= total * k, F.col(score))) for k in range(1, bins))).alias("edges")
    )
    bin_no = F.size(F.filter("edges", lambda e: e < F.col(score)))
    binned = counts.join(edges, keys).withColumn("bin", bin_no).groupBy(*keys, period).agg(
        F.sum("rows").alias("rows"),
        F.array(*(F.coalesce(F.sum(F.when(F.col("bin") == b, F.col("rows"))), F.lit(0)) for b in range(bins))).alias("n"),
    )
    shares = binned.withColumn("p", F.transform("n", lambda n: F.greatest(n / F.col("rows"), F.lit(SMALLEST_SHARE))))
    first = F.first("p").over(Window.partitionBy(*keys).orderBy(period))  # one row per period
    terms = F.zip_with("p", "q", lambda p, q: (p - q) * F.ln(p / q))
    return shares.withColumn("q", first).select(
        *keys, period, "rows", F.aggregate(terms, F.lit(0.0), lambda a, x: a + x).alias("psi")
    )
