"""Feature preprocessing learned on training rows and applied anywhere.

Numeric predictors are median-filled and standardised (population deviation,
1 when constant); categorical ones are mode-filled and one-hot encoded with
every training level kept, unseen levels giving an all-zero block. Statistics
come from distributed aggregates (one pass for numeric moments and medians, one
grouped count for levels), and the fitted result is a chain of stock Spark ML
stages, so it saves, loads and streams with no custom classes:

``SQLTransformer`` (fills and scaling as literals) -> ``StringIndexerModel`` ->
``OneHotEncoderModel`` -> ``VectorAssembler``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import quote
from lendscope.operators import stats
from lendscope.operators.schema import split_roles

FEATURES = "features"


def sql_double(v: float) -> str:
    """A double literal that round-trips exactly."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def sql_text(v: str) -> str:
    """A string literal safe for any text (quotes, tabs, non-ASCII)."""
    return f"CAST(X'{v.encode('utf-8').hex()}' AS STRING)"


@dataclass
class FeatureStats:
    """Everything learned from the training rows."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    modes: dict[str, str]
    levels: dict[str, list[str]] = field(default_factory=dict)

    def names(self) -> list[str]:
        """Name of every feature slot: numeric columns, then column_level."""
        out = list(self.numeric)
        for c in self.categorical:
            out += [f"{c}_{lv}" for lv in self.levels[c]]
        return out

    def slots(self) -> dict[str, tuple[int, int]]:
        """First feature slot and number of slots of each predictor."""
        out = {c: (i, 1) for i, c in enumerate(self.numeric)}
        at = len(self.numeric)
        for c in self.categorical:
            out[c] = (at, len(self.levels[c]))
            at += len(self.levels[c])
        return out

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> FeatureStats:
        return cls(**json.loads(text))


def fit_stats(df: DataFrame, predictors: Sequence[str], max_levels: int | None = None) -> FeatureStats:
    """Learn medians, moments, modes and levels from ``df`` (the training rows).

    Columns all null in ``df`` are dropped. A caller may set ``max_levels`` to refuse
    categorical columns with more levels, such as identifiers.
    """
    numeric, categorical = split_roles(df, predictors)
    med = stats.medians(df, numeric)
    numeric = [c for c in numeric if med[c] is not None]
    moments = stats.filled_moments(df, numeric, med)
    levels: dict[str, list[str]] = {}
    modes: dict[str, str] = {}
    if categorical:
        counts = stats.level_counts(df, categorical).where(F.col("level").isNotNull())
        per_col = counts.groupBy("column_name").count()
        wide = {r[0]: r[1] for r in per_col.where(F.col("count") > max_levels).collect()} if max_levels else {}
        if wide:
            raise ValueError(f"too many levels to one-hot encode: {wide} (max_levels={max_levels})")
        found: dict[str, list[tuple[int, str]]] = {}
        for r in counts.collect():
            found.setdefault(r["column_name"], []).append((int(r["rows"]), r["level"]))
        for c in categorical:
            if c not in found:
                continue
            levels[c] = sorted(lv for _, lv in found[c])
            modes[c] = min(found[c], key=lambda t: (-t[0], t[1]))[1]
        categorical = [c for c in categorical if c in levels]
    return FeatureStats(
        numeric=numeric,
        categorical=categorical,
        medians={c: float(med[c]) for c in numeric},
        means={c: moments[c][0] for c in numeric},
        scales={c: moments[c][1] for c in numeric},
        modes=modes,
        levels=levels,
    )


def _num_name(i: int) -> str:
    return f"__num_{i}"


def _cat_name(i: int) -> str:
    return f"__cat_{i}"


def fill_statement(st: FeatureStats) -> str:
    """SQL that fills and scales numeric predictors and fills categorical ones."""
    parts = ["*"]
    for i, c in enumerate(st.numeric):
        x = f"try_cast({quote(c)} AS DOUBLE)"
        clean = f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"
        parts.append(
            f"(coalesce({clean}, {sql_double(st.medians[c])}) - {sql_double(st.means[c])}) "
            f"/ {sql_double(st.scales[c])} AS {_num_name(i)}"
        )
    for i, c in enumerate(st.categorical):
        parts.append(f"coalesce(CAST({quote(c)} AS STRING), {sql_text(st.modes[c])}) AS {_cat_name(i)}")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def build_stages(st: FeatureStats, sample: DataFrame) -> list[Transformer]:
    """Fitted stages turning predictor columns into the ``features`` vector.

    ``sample`` supplies the input schema only; no rows are read.
    """
    stages: list[Transformer] = [SQLTransformer(statement=fill_statement(st))]
    inputs = [_num_name(i) for i in range(len(st.numeric))]
    if st.categorical:
        cats = [_cat_name(i) for i in range(len(st.categorical))]
        idx = [f"__idx_{i}" for i in range(len(st.categorical))]
        hot = [f"__hot_{i}" for i in range(len(st.categorical))]
        # One indexer per column: a multi-column indexer pads shorter label lists.
        for c, src, dst in zip(st.categorical, cats, idx):
            stages.append(
                StringIndexerModel.from_labels(st.levels[c], inputCol=src, outputCol=dst, handleInvalid="keep")
            )
        empty = PipelineModel(stages=list(stages)).transform(sample.limit(0))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=True).fit(empty))
        inputs += hot
    if not inputs:
        raise ValueError("no usable predictor: every column is all null")
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES))
    return stages


@dataclass
class Preprocessing:
    """Fitted preprocessing: its statistics and the stock stages applying them."""

    stats: FeatureStats
    stages: list[Transformer]

    def transform(self, df: DataFrame) -> DataFrame:
        return PipelineModel(stages=list(self.stages)).transform(df)

    def names(self) -> list[str]:
        return self.stats.names()


def fit_preprocessing(df: DataFrame, predictors: Sequence[str],
                      max_levels: int | None = None) -> Preprocessing:
    st = fit_stats(df, predictors, max_levels)
    return Preprocessing(st, build_stages(st, df.select(*[F.col(quote(c)) for c in predictors])))
