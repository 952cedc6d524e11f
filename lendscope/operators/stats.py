"""Column statistics computed in few distributed passes.

Exact medians are found by narrowing: a quantile sketch names a range that must hold
the middle, and only the values in that range are counted one by one. Memory is
bounded for any number of rows and distinct values, and all requested columns share
each pass. Modes and level counts use
a grouped count over an unpivoted (column, level) view: partial aggregation
collapses hot levels on the map side before the shuffle, so a level holding a
third of all rows costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import as_double, col, missing


#: Steps of the quantile grid that narrows a range, and the accuracy of the sketch behind it.
_GRID, _SKETCH = 100, 1000
#: A range is narrowed further while more rows than this may lie in it.
_COUNTED_ROWS = 200_000


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each numeric column (mean of the two middle values); None if all are missing."""
    ranges = {c: (float("-inf"), float("inf")) for c in columns}
    rows: dict[str, int] = {}
    wide = list(columns)
    while wide:
        narrowed = []
        for c, (below, inside, grid) in _survey(df, {c: ranges[c] for c in wide}).items():
            count, old = rows.setdefault(c, inside), ranges[c]
            if not count:
                continue
            # One step of the grid on either side covers the error of the sketch.
            first = ((count - 1) // 2 - below) * _GRID // inside - 1
            last = (count // 2 - below + 1) * _GRID // inside + 2
            ranges[c] = (grid[first] if first > 0 else old[0], grid[last] if last < _GRID else old[1])
            if inside > _COUNTED_ROWS * _GRID // 5 and ranges[c] != old:
                narrowed.append(c)
        wide = narrowed
    found = _middle_values(df, {c: ranges[c] for c in columns if rows[c]}, rows)
    return {c: found.get(c) for c in columns}


def _survey(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> dict[str, tuple[int, int, list[float]]]:
    """Per column how many values lie below its range and inside, and quantiles of the latter."""
    steps = F.array(*[F.lit(i / _GRID) for i in range(_GRID + 1)])
    parts = []
    for i, (c, (low, high)) in enumerate(ranges.items()):
        x = as_double(df, c)
        inside = x.between(low, high)
        parts += [
            F.count_if(x < low).alias(f"b{i}"), F.count_if(inside).alias(f"n{i}"),
            F.percentile_approx(F.when(inside, x), steps, _SKETCH).alias(f"q{i}"),
        ]
    row = df.agg(*parts).first()
    return {c: (row[f"b{i}"], row[f"n{i}"], row[f"q{i}"]) for i, c in enumerate(ranges)}


def _middle_values(df: DataFrame, ranges: dict[str, tuple[float, float]], rows: dict[str, int]) -> dict[str, float]:
    """Median of each column, whose middle values lie in its range, from counts of the values there."""
    if not ranges:
        return {}

    def value(c: str, low: float, high: float) -> Column:
        x = as_double(df, c)
        return F.struct(F.lit(c).alias("column"), F.when(x >= low, x).alias("value"), (x <= high).alias("counts"))

    values = df.select(F.explode(F.array(*[value(c, *bounds) for c, bounds in ranges.items()])).alias("x")).select("x.*")
    counted = values.where("counts").groupBy("column", "value").count().collect()
    out = {}
    for c in ranges:
        # What lies below the range has no value and comes first.
        upto, middle = 0, []
        ranks = ((rows[c] - 1) // 2, rows[c] // 2)
        for v, n in sorted(((r["value"], r["count"]) for r in counted if r["column"] == c), key=lambda x: (x[0] is not None, x[0])):
            middle += [v for rank in ranks if upto <= rank < upto + n]
            upto += n
        out[c] = sum(middle) / 2
    return out


def approx_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 100_000
) -> dict[str, float | None]:
    """Median of each numeric column from a quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per column, so the memory is
    fixed at any scale; rank error is at most ``1 / accuracy`` of the count.
    """
    if not columns:
        return {}
    row = df.agg(
        *[
            F.percentile_approx(as_double(df, c), 0.5, accuracy).alias(f"m{i}")
            for i, c in enumerate(columns)
        ]
    ).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def null_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Missing cells (NULL, or NaN in floating columns) per column, one scan."""
    if not columns:
        return {}
    row = df.agg(
        *[F.count_if(missing(df, c)).alias(f"n{i}") for i, c in enumerate(columns)]
    ).first()
    return {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}


def level_counts(
    df: DataFrame, columns: Sequence[str], label: str | None = None
) -> DataFrame:
    """Rows per (column_name, level), NULL being a level of its own.

    Levels are the exact text of each value. With ``label`` set, ``positives``
    counts the rows whose 0/1 label is 1.
    """
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("level"))
                for c in columns
            ]
        )
    ).alias("pair")
    keep = [pairs] + ([col(label).alias("__label")] if label else [])
    stacked = df.select(*keep).select("pair.column_name", "pair.level", *(["__label"] if label else []))
    aggs = [F.count(F.lit(1)).alias("rows")]
    if label:
        aggs.append(F.sum(F.col("__label").cast("long")).alias("positives"))
    return stacked.groupBy("column_name", "level").agg(*aggs)


def modes_from_counts(counts: DataFrame) -> dict[str, str]:
    """Most frequent non-null level per column, ties to the smallest level."""
    best = (
        counts.where(F.col("level").isNotNull())
        .groupBy("column_name")
        .agg(F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("level"))).alias("best"))
        .collect()
    )
    return {r["column_name"]: r["best"]["level"] for r in best}


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null text of each column (ties to the smallest); None if all null."""
    if not columns:
        return {}
    found = modes_from_counts(level_counts(df, columns))
    return {c: found.get(c) for c in columns}


def filled_moments(
    df: DataFrame, columns: Sequence[str], fill: dict[str, float | None]
) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column after filling its nulls.

    Computed from the non-null count, mean and variance in one scan, then
    combined with the fill value analytically (a numerically stable pooling),
    so no second pass over the filled data is needed.
    """
    if not columns:
        return {}
    exprs = []
    for i, c in enumerate(columns):
        x = as_double(df, c)
        exprs += [
            F.count(x).alias(f"k{i}"),
            F.avg(x).alias(f"a{i}"),
            F.var_pop(x).alias(f"v{i}"),
        ]
    exprs.append(F.count(F.lit(1)).alias("n"))
    row = df.agg(*exprs).first()
    n = int(row["n"])
    out: dict[str, tuple[float, float]] = {}
    for i, c in enumerate(columns):
        k = int(row[f"k{i}"])
        m = fill.get(c)
        if k == 0 or m is None or n == 0:
            out[c] = (float("nan"), 1.0)
            continue
        a, v = float(row[f"a{i}"]), float(row[f"v{i}"] or 0.0)
        nulls = n - k
        mean = (k * a + nulls * m) / n
        var = (k * (v + (a - mean) ** 2) + nulls * (m - mean) ** 2) / n
        sd = var**0.5 if var > 0 else 0.0
        out[c] = (mean, sd if sd > 0 else 1.0)
    return out
