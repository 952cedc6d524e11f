"""Portfolio profiling: headline figures, distributions and typical applicants.

Every operator reads the table in one or two aggregate passes; only the
aggregated statistics (one row, or one row per class or level) are collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.columns import as_double, col, is_integral_type, missing, value
from lendscope.operators import stats
from lendscope.operators.target import choose_positive_label, distinct_target_values, label_text
from lendscope.sources.tables import stored

UNKNOWN_LEVEL = "Unknown"

#: Most target classes whose fences are sent to every task.
BROADCAST_CLASSES = 10_000


def portfolio_summary(
    spark: SparkSession, df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Rows, predictor count, missing cells over all columns, and the default class."""
    missing_total = sum((F.count_if(missing(df, c)) for c in df.columns), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("rows"), missing_total.alias("missing")).first()
    positive = choose_positive_label(distinct_target_values(df, target))
    return spark.createDataFrame(
        [(int(row["rows"]), len(predictors), int(row["missing"]), label_text(positive))],
        "rows bigint, predictors int, missing_cells bigint, positive_label string",
    )


def class_distribution(df: DataFrame, target: str) -> DataFrame:
    """Rows and share per target value; NULL (or NaN) is a class of its own."""
    counts = df.groupBy(value(df, target).alias(target)).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(target, "rows", (F.col("rows") / total).alias("share"))


def missing_by_column(df: DataFrame) -> DataFrame:
    """Columns with missing cells, most missing first (ties by name), ranked from 1."""
    counts = stats.null_counts(df, df.columns)
    rows = sorted(((c, n) for c, n in counts.items() if n > 0), key=lambda kv: (-kv[1], kv[0]))
    spark = df.sparkSession
    return spark.createDataFrame(
        [(c, n, i) for i, (c, n) in enumerate(rows, start=1)],
        "column_name string, missing bigint, rank int",
    )


def histogram_by_class(df: DataFrame, column: str, target: str, bins: int = 20) -> DataFrame:
    """Equal-width bin counts of ``column`` per target class, bins shared by all classes.

    The maximum falls in the last bin; a constant column has one bin of width 0.
    """
    x = as_double(df, column)
    lo_hi = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    schema = "{t} int, bin int, bin_start double, bin_end double, rows bigint".format(t=target)
    if lo is None:
        return df.sparkSession.createDataFrame([], schema)
    width = (hi - lo) / bins
    if hi == lo:
        bin_no = F.lit(1)
    else:
        bin_no = F.least(F.lit(bins), F.floor((x - F.lit(lo)) / F.lit(width)) + 1).cast("int")
    counted = (
        df.where(x.isNotNull())
        .groupBy(value(df, target).alias(target), bin_no.alias("bin"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select(
        col(target),
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
        "rows",
    )


def box_stats_by_class(df: DataFrame, column: str, target: str) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts per target class.

    Quartiles interpolate linearly between order statistics. A second pass compares
    every value with the fences of its class; as long as the classes are few, they go to
    each task and the table is not shuffled.
    """
    x = as_double(df, column)
    t = value(df, target)
    base = df.select(t.alias("__class"), x.alias("__x"))
    quartiles = base.groupBy("__class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile(F.col("__x"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    ).select(
        "__class",
        "rows",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    quartiles = stored(quartiles, "quartiles")
    fences = quartiles.select(
        F.col("__class").alias("__k"),
        (F.col("q1") - 1.5 * F.col("iqr")).alias("lo_fence"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("hi_fence"),
    )
    if quartiles.count() <= BROADCAST_CLASSES:
        fences = F.broadcast(fences)
    joined = base.join(fences, base["__class"].eqNullSafe(fences["__k"]), "left")
    xv = F.col("__x")
    whiskers = joined.groupBy("__class").agg(
        F.min(F.when(xv >= F.col("lo_fence"), xv)).alias("lower_whisker"),
        F.max(F.when(xv <= F.col("hi_fence"), xv)).alias("upper_whisker"),
        F.count_if((xv < F.col("lo_fence")) | (xv > F.col("hi_fence"))).alias("outliers"),
    ).withColumnRenamed("__class", "__w")
    result = quartiles.join(whiskers, quartiles["__class"].eqNullSafe(whiskers["__w"]), "left")
    return result.select(
        F.col("__class").alias(target),
        "rows",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        "outliers",
    )


def approx_box_stats_by_class(
    df: DataFrame, column: str, target: str, accuracy: int = 10_000
) -> DataFrame:
    """Quartiles per target class from a bounded quantile sketch.

    Each quartile is a value of the class with rank error at most
    ``1 / accuracy`` of its row count; memory per class is fixed.
    """
    x = as_double(df, column)
    t = value(df, target)
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(t.alias(target))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            col(target),
            "rows",
            F.col("q")[0].alias("q1"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("q3"),
        )
    )


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null exact levels per column, positioned in code-point order."""
    counts = stats.level_counts(df, columns).where(F.col("level").isNotNull())
    order = Window.partitionBy("column_name").orderBy("level")
    return counts.select(
        "column_name", "level", F.row_number().over(order).cast("int").alias("position")
    )


def dummy_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dummy features per level; the smallest level of each column is dropped."""
    counts = stats.level_counts(df, columns).where(F.col("level").isNotNull())
    order = Window.partitionBy("column_name").orderBy("level")
    return counts.select(
        "column_name",
        "level",
        F.concat(F.col("column_name"), F.lit("_"), F.col("level")).alias("feature"),
        (F.row_number().over(order) == 1).alias("dropped"),
        "rows",
    )


def typical_values(
    df: DataFrame, predictors: Sequence[str], numeric: Sequence[str], approx: bool = False
) -> dict[str, object]:
    """Median of numeric predictors (0.0 if all null) and mode of the others ('Unknown')."""
    categorical = [c for c in predictors if c not in set(numeric)]
    med = stats.approx_medians(df, numeric) if approx else stats.medians(df, numeric)
    mod = stats.modes(df, categorical)
    out: dict[str, object] = {}
    for c in predictors:
        if c in med:
            out[c] = float(med[c]) if med[c] is not None else 0.0
        else:
            out[c] = mod[c] if mod[c] is not None else UNKNOWN_LEVEL
    return out


def input_defaults(
    df: DataFrame, predictors: Sequence[str], numeric: Sequence[str], approx: bool = False
) -> DataFrame:
    """The typical applicant as a one-row table (numeric columns as double)."""
    values = typical_values(df, predictors, numeric, approx)
    fields = [
        T.StructField(c, T.DoubleType() if c in set(numeric) else T.StringType(), True)
        for c in predictors
    ]
    return df.sparkSession.createDataFrame([tuple(values[c] for c in predictors)], T.StructType(fields))


def input_ranges(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Allowed range, default and step per numeric predictor for the applicant form."""
    exprs = []
    for i, c in enumerate(numeric):
        x = as_double(df, c)
        exprs += [
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.percentile(x, F.lit(0.5)).alias(f"md{i}"),
        ]
    row = df.agg(*exprs).first()
    rows = []
    for i, c in enumerate(numeric):
        integer = is_integral_type(df.schema[c].dataType)
        mn, mx, med = row[f"lo{i}"], row[f"hi{i}"], row[f"md{i}"]
        if mn is None:
            rows.append((c, integer, None, None, 0.0, None))
            continue
        spread = mx - mn
        if spread == 0:
            lower, upper = mn - 1.0, mx + 1.0
        else:
            lower, upper = mn - 0.25 * spread, mx + 0.25 * spread
        step = max(spread / 100.0, 0.01)
        default = float(med)
        if integer:
            lower, upper = float(math.floor(lower)), float(math.ceil(upper))
            default = float(round(default))
            step = float(max(1, round(step)))
        rows.append((c, integer, float(lower), float(upper), default, float(step)))
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, is_integer boolean, lower double, upper double, "
        "`default` double, step double",
    )


def approx_level_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null levels per text column (HyperLogLog++), one scan."""
    row = df.agg(
        *[F.approx_count_distinct(col(c), rsd).alias(f"d{i}") for i, c in enumerate(columns)]
    ).first()
    return df.sparkSession.createDataFrame(
        [(c, int(row[f"d{i}"])) for i, c in enumerate(columns)], "column_name string, levels bigint"
    )
