"""Row filters and missing-value filling for explorer exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import as_double, col, is_numeric_type, missing
from lendscope.operators import stats
from lendscope.operators.profile import UNKNOWN_LEVEL


def category_filter(df: DataFrame, selections: Mapping[str, Sequence[object]]) -> DataFrame:
    """Rows whose value, as text, is among the selected levels of every column.

    Rows NULL in a filtered column are dropped; an empty selection keeps nothing.
    The conditions are plain predicates, so Parquet scans can push them down.
    """
    cond: Column = F.lit(True)
    for name, levels in selections.items():
        texts = [str(v) for v in levels]
        c = col(name)
        test = (c if df.schema[name].dataType.simpleString() == "string" else c.cast("string"))
        cond = cond & (test.isin(texts) if texts else F.lit(False))
    return df.where(cond)


def write_filtered(df: DataFrame, selections: Mapping[str, Sequence[object]], path: str) -> tuple[DataFrame, int, int]:
    """Write the rows that :func:`category_filter` keeps as Parquet; return them with the kept and total row counts.

    The filter runs once. Counting needs no column, so for Parquet tables it reads the
    row counts that the files carry.
    """
    category_filter(df, selections).write.parquet(path)
    kept = df.sparkSession.read.parquet(path)
    return kept, kept.count(), df.count()


def clean_median_mode(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Fill every missing cell with its column's median (numeric) or mode (others).

    Statistics come from ``df`` itself. Numeric columns holding NULL or NaN become
    double; an all-null numeric column stays NULL. Text columns take the most
    frequent value, ties to the smallest, or 'Unknown' when all are NULL.
    Columns without missing cells keep their values and types.
    """
    names = [c for c in df.columns if c not in set(exclude)]
    nulls = stats.null_counts(df, names)
    gaps = [c for c in names if nulls[c] > 0]
    numeric = [c for c in gaps if is_numeric_type(df.schema[c].dataType)]
    text = [c for c in gaps if df.schema[c].dataType.simpleString() == "string"]
    other = [c for c in gaps if c not in set(numeric) and c not in set(text)]
    med = stats.medians(df, numeric)
    mod = stats.modes(df, text)
    other_modes = {}
    if other:
        row = df.agg(*[F.mode(col(c), True).alias(f"o{i}") for i, c in enumerate(other)]).first()
        other_modes = {c: row[f"o{i}"] for i, c in enumerate(other)}
    out = []
    for c in df.columns:
        if c in med:
            filled = as_double(df, c)
            if med[c] is not None:
                filled = F.coalesce(filled, F.lit(float(med[c])))
            out.append(filled.alias(c))
        elif c in mod:
            fill = mod[c] if mod[c] is not None else UNKNOWN_LEVEL
            out.append(F.coalesce(col(c), F.lit(fill)).alias(c))
        elif c in other_modes and other_modes[c] is not None:
            out.append(F.coalesce(col(c), F.lit(other_modes[c])).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def fill_with(df: DataFrame, defaults: Mapping[str, object], numeric: Sequence[str]) -> DataFrame:
    """Replace NULL (and NaN) predictors with given defaults; numeric ones become double.

    Columns named in ``defaults`` but absent from ``df`` are added with the default.
    """
    nums = set(numeric)
    out = [col(c) for c in df.columns if c not in defaults]
    for c, d in defaults.items():
        if c in df.columns:
            base = as_double(df, c) if c in nums else col(c).cast("string")
        else:
            base = F.lit(None).cast("double" if c in nums else "string")
        fill = F.lit(float(d)) if c in nums else F.lit(str(d))
        out.append(F.coalesce(base, fill).alias(c))
    return df.select(*out)


def missing_mask(df: DataFrame, name: str) -> Column:
    return missing(df, name)
