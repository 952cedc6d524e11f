"""Correlation of every predictor, and every dummy level, with default.

Numeric predictors are median-filled and correlated with the 0/1 label in one
aggregate pass. Categorical predictors never materialise dummy columns: one
grouped pass counts rows ``m`` and positives ``s`` per (column, level), and the
Pearson correlation of the level's dummy with the label follows from counts::

    r = (n*s - m*P) / sqrt(m*(n-m) * P*(n-P))

so a column with thousands of levels costs one shuffle of its distinct levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import as_double, col
from lendscope.operators import stats
from lendscope.operators.profile import UNKNOWN_LEVEL


def target_correlations(
    df: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Pearson correlation of each feature with the 0/1 ``label`` on ``df``'s rows.

    ``df`` holds labeled rows only. Numeric features are filled with their median;
    categorical ones with their mode, then one dummy per level except the
    smallest. Undefined correlations (a constant feature) give no row.
    Returns (feature, correlation).
    """
    spark = df.sparkSession
    y = F.col(label).cast("double")
    med = stats.medians(df, numeric)
    num_exprs = []
    for i, c in enumerate(numeric):
        if med[c] is None:
            continue
        x = F.coalesce(as_double(df, c), F.lit(float(med[c])))
        num_exprs.append(
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias(f"r{i}")
        )
    parts: list[DataFrame] = []
    if num_exprs:
        row = df.agg(*num_exprs).first()
        numeric_rows = [
            (c, row[f"r{i}"]) for i, c in enumerate(numeric) if med[c] is not None
        ]
        numeric_rows = [(c, r) for c, r in numeric_rows if r is not None]
        parts.append(spark.createDataFrame(numeric_rows, "feature string, correlation double"))
    if categorical:
        parts.append(_level_correlations(df, label, categorical))
    if not parts:
        return spark.createDataFrame([], "feature string, correlation double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _level_correlations(df: DataFrame, label: str, categorical: Sequence[str]) -> DataFrame:
    counts = stats.level_counts(df, categorical, label=label)
    # Fold the NULL level into the column's mode (ties to the smallest level).
    best = (
        counts.where(F.col("level").isNotNull())
        .groupBy("column_name")
        .agg(F.min(F.struct((-F.col("rows")).alias("neg"), F.col("level"))).alias("b"))
        .select("column_name", F.col("b.level").alias("mode"))
    )
    with_mode = counts.join(best, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("level"), F.col("mode"), F.lit(UNKNOWN_LEVEL)).alias("level"),
        "rows",
        "positives",
    )
    folded = with_mode.groupBy("column_name", "level").agg(
        F.sum("rows").alias("m"), F.sum("positives").alias("s")
    )
    totals = Window.partitionBy("column_name")
    first_level = Window.partitionBy("column_name").orderBy("level")
    m, s = F.col("m").cast("double"), F.col("s").cast("double")
    n, p = F.col("n"), F.col("p")
    r = F.try_divide(n * s - m * p, F.sqrt(m * (n - m) * p * (n - p)))
    return (
        folded.withColumn("n", F.sum("m").over(totals).cast("double"))
        .withColumn("p", F.sum("s").over(totals).cast("double"))
        .withColumn("first", F.row_number().over(first_level) == 1)
        .where(~F.col("first"))
        .select(
            F.concat(F.col("column_name"), F.lit("_"), F.col("level")).alias("feature"),
            r.alias("correlation"),
        )
        .where(F.col("correlation").isNotNull() & ~F.isnan("correlation"))
    )


def top_correlations(correlations: DataFrame, top_n: int = 25) -> DataFrame:
    """The ``top_n`` features by absolute correlation (ties by name), ranked from 1.

    The sort key is rounded to 12 decimals so that mathematically equal
    correlations, which differ only by summation order, tie and break by name.
    """
    strength = F.round(F.abs(F.col("correlation")), 12)
    order = Window.orderBy(strength.desc(), F.col("feature").asc())
    return (
        correlations.orderBy(strength.desc(), F.col("feature").asc())
        .limit(top_n)
        .withColumn("rank", F.row_number().over(order).cast("int"))
    )
