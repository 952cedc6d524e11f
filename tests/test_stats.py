"""Exact medians by narrowing, against NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from lendscope.operators import stats


@pytest.mark.parametrize("counted_rows", [200_000, 0])
def test_medians_are_exact(spark, monkeypatch, counted_rows):
    """With no rows to count at once, ranges are narrowed until nothing is left to narrow."""
    monkeypatch.setattr(stats, "_COUNTED_ROWS", counted_rows)
    rng = random.Random(9)
    n = 5001
    columns = {
        "spread": [rng.gauss(0, 1e6) for _ in range(n)],
        "ties": [rng.choice([1.0, 1.0, 2.0, 7.5]) for _ in range(n)],
        "halves": [0.0] * (n // 2) + [rng.random() + 1 for _ in range(n - n // 2)],
        "gaps": [rng.choice([None, math.nan, 3.25, -4.0]) for _ in range(n)],
        "two": [5.0, 8.0] + [None] * (n - 2),
        "none": [None] * n,
        "ends": [rng.choice([-math.inf, math.inf, 0.5]) for _ in range(n)],
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    want = {c: [v for v in values if v is not None and not math.isnan(v)] for c, values in columns.items()}
    assert stats.medians(table, list(columns)) == {c: float(np.median(v)) if v else None for c, v in want.items()}
    assert stats.medians(table.limit(0), ["two"]) == {"two": None} and stats.medians(table, []) == {}
