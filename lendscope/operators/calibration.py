"""Isotonic calibration: the rising function of the score that fits the outcomes best.

Adjacent scores whose default rates fall are pooled until the rates rise throughout.
Pooling inside narrow score ranges first does not change the result, so each range is
a group of its own, and only the pools that remain are brought together per model.
Their rates are strictly rising fractions of whole counts, so within a range of n
rows there can be no more than about n^(2/3) of them, and with real outcomes there
are far fewer.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pool_adjacent(rows: Sequence[int], positives: Sequence[int]) -> list[tuple[int, int, int]]:
    """``(first, rows, positives)`` of each pool, for counts listed by rising score."""
    pools: list[tuple[int, int, int]] = []
    for first, (n, k) in enumerate(zip(map(int, rows), map(int, positives))):
        # Whole numbers are cross-multiplied, so rates compare exactly.
        while pools and pools[-1][2] * n >= k * pools[-1][1]:
            first, m, j = pools.pop()
            n, k = n + m, k + j
        pools.append((first, n, k))
    return pools


def _pooled(group: pd.DataFrame) -> pd.DataFrame:
    """``group`` by rising ``low``, each row with the start and the rate of its pool."""
    group = group.sort_values("low", ignore_index=True)
    pools = pool_adjacent(group["rows"], group["positives"])
    starts = pd.Series({first: group["low"][first] for first, _, _ in pools})
    rates = pd.Series({first: k / n for first, n, k in pools})
    return group.assign(pool=starts.reindex(group.index).ffill(), rate=rates.reindex(group.index).ffill())


def isotonic(counts: DataFrame, keys: Sequence[str], score: str = "score", ranges: int = 4096) -> DataFrame:
    """``counts`` (``pos`` and ``neg`` per keys and score) with the ``calibrated`` probability of each score.

    Scores are probabilities; a NULL or NaN score must be left out beforehand.
    """
    keys = list(keys)
    listed = counts.select(
        *keys, F.col(score).alias("low"), (F.col("pos") + F.col("neg")).alias("rows"), F.col("pos").alias("positives"),
        F.least(F.lit(ranges - 1), F.greatest(F.lit(0), F.floor(F.col(score) * ranges))).cast("int").alias("range"),
    )
    schema = listed.drop("range").schema.add("pool", "double").add("rate", "double")
    narrow = listed.groupBy(*keys, "range").applyInPandas(lambda g: _pooled(g.drop(columns="range")), schema).drop("rate")
    pools = narrow.groupBy(*keys, F.col("pool").alias("low")).agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives")
    )
    rates = pools.groupBy(*keys).applyInPandas(_pooled, schema).select(*keys, F.col("low").alias("pool"), F.col("rate").alias("calibrated"))
    return narrow.join(rates, [*keys, "pool"]).select(
        *keys, F.col("low").alias(score), "rows", "positives", "calibrated"
    )
