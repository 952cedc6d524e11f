"""Default models: L2 logistic regression and random forest, with scoring.

A fitted model is a ``PipelineModel`` of the preprocessing stages followed by
the classifier, so it is applied with one ``transform`` (no shuffle) and saved
or loaded with Spark's own writers on shared storage. Feature names travel
beside it as a small JSON document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import col
from lendscope.functions.risk import risk_band, risk_decision
from lendscope.operators.features import FEATURES, FeatureStats, Preprocessing

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"

# Forest settings: 300 trees and at least 2 rows per leaf by default. Spark
# trees need a depth bound: each level aggregates split statistics for every
# node of every tree, so 6 levels and 32 bins keep 300 trees tractable.
FOREST_TREES = 300
FOREST_MIN_ROWS_PER_LEAF = 2
FOREST_MAX_DEPTH = 6
FOREST_MAX_BINS = 32
#: Most pairs of a row and a tree to grow at once. Spark stores for each how often the tree drew the row.
FOREST_PAIRS = 500_000_000
#: Most rows a task should hold while trees grow. Each task writes split statistics for every node, so few tasks write less.
FOREST_TASK_ROWS = 500_000


@dataclass
class FittedModel:
    """A named classifier with its preprocessing, ready to score."""

    name: str
    pipeline: PipelineModel
    stats: FeatureStats

    def feature_names(self) -> list[str]:
        return self.stats.names()

    @property
    def classifier(self):
        return self.pipeline.stages[-1]

    @property
    def forests(self) -> list[RandomForestClassificationModel]:
        """The parts of a random forest; one unless it was too large to grow at once."""
        return [s for s in self.pipeline.stages if isinstance(s, RandomForestClassificationModel)]

    def save(self, path: str) -> str:
        spark = SparkSession.getActiveSession()
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        meta = spark.createDataFrame([(self.name, self.stats.to_json())], "name string, stats string")
        meta.coalesce(1).write.mode("overwrite").json(f"{path}/meta")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        meta = spark.read.json(f"{path}/meta").first()
        return cls(meta["name"], PipelineModel.read().session(spark).load(f"{path}/pipeline"), FeatureStats.from_json(meta["stats"]))


def spread_evenly(df: DataFrame) -> DataFrame:
    """``df`` spread evenly over the session's shuffle partitions.

    An iterative fit passes over its rows hundreds of times, so one shuffle that
    evens out the partitions pays at any size, and the number of partitions follows
    from the session's settings alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def cached_rows(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> tuple[DataFrame, int]:
    cached = df.persist(level)
    return cached, cached.count()


def training_frame(df: DataFrame) -> tuple[DataFrame, int]:
    """Cache ``df`` for iterative fitting, spread evenly, and count it."""
    return cached_rows(spread_evenly(df))


#: Most rows in a file of training rows. Readers reckon a file as 4 MB or more, and so give a task about 30 files.
FILE_ROWS = 10_000


def write_evenly(df: DataFrame, rows: int, path: str) -> DataFrame:
    """Write the ``rows`` rows of ``df`` in files so small that reading them spreads them over all cores.

    Unlike a shuffle, this leaves no second copy of the rows on the executors' disks.
    """
    share = math.ceil(rows / df.sparkSession.sparkContext.defaultParallelism)
    df.write.option("maxRecordsPerFile", max(1, min(FILE_ROWS, share))).parquet(path)
    return df.sparkSession.read.parquet(path)


def feature_frame(
    train: DataFrame, prep: Preprocessing, label: str = "label", weight_col: str | None = None, spread: bool = True,
) -> tuple[DataFrame, int]:
    """Cache features, label and weight of ``train`` for iterative fitting, spread evenly, and count them.

    The predictors are shuffled, not the wider feature vectors made from them. Rows that are
    read from the files of ``write_evenly`` need no ``spread``; where memory runs short, their
    features are made again from the files and not written to disk.
    """
    extra = [label, *([weight_col] if weight_col else [])]
    needed = dict.fromkeys([*prep.stats.numeric, *prep.stats.categorical, *extra])
    rows = train.select(*(col(c) for c in needed))
    features = prep.transform(spread_evenly(rows) if spread else rows)
    features = features.select(FEATURES, *(col(c).cast("double").alias(c) for c in extra))
    return cached_rows(features, StorageLevel.MEMORY_AND_DISK if spread else StorageLevel.MEMORY_ONLY)


#: Rounds of reweighted least squares; each reads the rows twice.
LOGISTIC_ROUNDS = 20


def _penalised_loss(totals: Row, coefficients: np.ndarray) -> float:
    return totals["loss"] + 0.5 * float(coefficients @ coefficients)


def solve_logistic(features: DataFrame, label: str, weight: Column, tol: float = 1e-5) -> tuple[np.ndarray, float]:
    """Coefficients and intercept that minimise summed (weighted) log-loss + 0.5 * |w|^2.

    Newton's method: each round fits a ridge regression to the linear scores, moved and
    weighted by how far the probabilities are off. Curvature is known exactly, so a few
    rounds reach the minimum that a first-order solver approaches in hundreds.
    """
    coefficients, intercept, model = None, 0.0, None
    least = float("inf")
    for _ in range(LOGISTIC_ROUNDS):
        scored = model.transform(features) if model else features.withColumn("linear", F.lit(0.0))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("linear")))
        curve = F.greatest(p * (1 - p), F.lit(1e-12))
        loss = F.log1p(F.exp(-F.abs("linear"))) + F.greatest("linear", F.lit(0.0)) - F.col(label) * F.col("linear")
        moved = scored.select(
            FEATURES, (weight * curve).alias("curve"), (F.col("linear") + (F.col(label) - p) / curve).alias("goal"),
            (weight * loss).alias("loss"),
        )
        goal, mass = F.col("goal"), F.col("curve")
        totals = moved.agg(
            F.sum(mass).alias("mass"), F.sum("loss").alias("loss"), (F.sum(mass * goal) / F.sum(mass)).alias("mean"),
            (F.sum(mass * goal * goal) / F.sum(mass)).alias("square"),
        ).first()
        reached = _penalised_loss(totals, coefficients if model else np.zeros(1))
        if not reached <= least * (1 + 1e-9):
            raise ArithmeticError("the logistic fit moves away from its minimum")
        least = reached
        # The regression divides its penalty by the summed weights and the deviation of its goal.
        deviation = (totals["square"] - totals["mean"] ** 2) ** 0.5
        model = LinearRegression(
            featuresCol=FEATURES, labelCol="goal", weightCol="curve", predictionCol="linear", solver="normal",
            regParam=deviation / totals["mass"], elasticNetParam=0.0, standardization=False,
        ).fit(moved)
        before, coefficients = coefficients, model.coefficients.toArray()
        shift = np.abs(coefficients - (before if before is not None else 0)).max(initial=abs(model.intercept - intercept))
        intercept = model.intercept
        if shift < tol * max(1.0, np.abs(coefficients).max(initial=0)):
            return coefficients, intercept
    raise ArithmeticError("the logistic fit does not settle")


def logistic_model(spark: SparkSession, coefficients: np.ndarray, intercept: float, label: str) -> LogisticRegressionModel:
    """A stock logistic model with the given coefficients: a fit whose bounds leave no other choice."""
    d = len(coefficients)
    rows = [(float(i), Vectors.dense([float(i)] * d)) for i in (0, 1)]
    fixed, constant = Matrices.dense(1, d, coefficients.tolist()), Vectors.dense([intercept])
    return LogisticRegression(
        featuresCol=FEATURES, labelCol=label, family="binomial", standardization=False, regParam=0.0, maxIter=1,
        lowerBoundsOnCoefficients=fixed, upperBoundsOnCoefficients=fixed,
        lowerBoundsOnIntercepts=constant, upperBoundsOnIntercepts=constant,
    ).fit(spark.createDataFrame(rows, [label, FEATURES]))


#: Most features that the regression behind each Newton step takes.
NEWTON_FEATURES = 4096


def fit_logistic(
    train: DataFrame, prep: Preprocessing, label: str = "label", weight_col: str | None = None,
    frame: tuple[DataFrame, int] | None = None,
) -> FittedModel:
    """Logistic model minimising summed (weighted) log-loss + 0.5 * |w|^2; the intercept is not penalised.

    Where Newton's method does not settle, or features are too many for it, Spark's
    first-order solver takes over. ``frame`` is the ``feature_frame`` of ``train``, if the
    caller keeps one for several fits.
    """
    features, rows = frame or feature_frame(train, prep, label, weight_col)
    try:
        if len(prep.names()) > NEWTON_FEATURES:
            raise ArithmeticError("too many features")
        solved = solve_logistic(features, label, F.col(weight_col) if weight_col else F.lit(1.0))
        model = logistic_model(train.sparkSession, *solved, label)
    except ArithmeticError:
        total = features.agg(F.sum(weight_col)).first()[0] if weight_col else rows
        solver = LogisticRegression(
            featuresCol=FEATURES, labelCol=label, maxIter=2000, tol=1e-12, regParam=1.0 / total, standardization=False,
            family="binomial",
        )
        model = (solver.setWeightCol(weight_col) if weight_col else solver).fit(features)
    if not frame:
        features.unpersist()
    return FittedModel(LOGISTIC, PipelineModel(stages=[*prep.stages, model]), prep.stats)


def fit_forest(
    train: DataFrame, prep: Preprocessing, label: str = "label", weight_col: str | None = None,
    trees: int = FOREST_TREES, max_depth: int = FOREST_MAX_DEPTH, max_bins: int = FOREST_MAX_BINS,
    seed: int = 42, pairs: int = FOREST_PAIRS, frame: tuple[DataFrame, int] | None = None,
) -> FittedModel:
    """Random forest: Gini, bootstrap, sqrt(p) features per split, 2+ rows per leaf.

    Trees do not depend on each other, so where rows times trees exceed ``pairs``, the
    forest grows in parts and the storage needed follows the rows alone. ``frame`` is the
    ``feature_frame`` of ``train``, if the caller keeps one for several fits.
    """
    features, rows = frame or feature_frame(train, prep, label, weight_col)
    cores = train.sparkSession.sparkContext.defaultParallelism
    grown = features.coalesce(cores * max(1, math.ceil(rows / (cores * FOREST_TASK_ROWS))))
    parts = max(1, min(trees, math.ceil(rows * trees / pairs)))
    forests = []
    for i in range(parts):
        # Rows find their node again at each level: remembering it takes thrice the storage and no less time.
        rf = RandomForestClassifier(
            featuresCol=FEATURES, labelCol=label, numTrees=trees * (i + 1) // parts - trees * i // parts, maxDepth=max_depth,
            maxBins=max_bins, minInstancesPerNode=FOREST_MIN_ROWS_PER_LEAF, featureSubsetStrategy="sqrt", impurity="gini",
            bootstrap=True, seed=seed + 1_000_003 * i, maxMemoryInMB=1024, cacheNodeIds=False,
        )
        if weight_col:
            rf.setWeightCol(weight_col)
        if i:
            rf.setPredictionCol(f"prediction_{i}").setRawPredictionCol(f"rawPrediction_{i}").setProbabilityCol(f"probability_{i}")
        forests.append(rf.fit(grown))
    if not frame:
        features.unpersist()
    return FittedModel(FOREST, PipelineModel(stages=[*prep.stages, *forests]), prep.stats)


def default_probability(model: FittedModel, df: DataFrame, column: str = "default_probability") -> DataFrame:
    """``df`` with the model's probability of default appended (row-wise, no shuffle)."""
    scored = model.pipeline.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    if len(model.forests) > 1:
        votes = [vector_to_array(F.col(f.getProbabilityCol()))[1] * f.getNumTrees for f in model.forests]
        prob = sum(votes[1:], votes[0]) / sum(f.getNumTrees for f in model.forests)
    return scored.select(*[F.col(f"`{c}`") for c in df.columns], prob.alias(column))


def score(model: FittedModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Append default_probability, risk_decision and risk_band to every row."""
    scored = default_probability(model, df)
    p = F.col("default_probability")
    return scored.withColumn("risk_decision", risk_decision(p, threshold)).withColumn(
        "risk_band", risk_band(p)
    )


def coefficients(model: FittedModel) -> list[tuple[str, float]]:
    """(feature, coefficient) of a logistic model, then ('intercept', b)."""
    lr = model.classifier
    if not hasattr(lr, "coefficients"):
        raise ValueError(f"{model.name} has no coefficients")
    names = model.feature_names()
    return list(zip(names, lr.coefficients.toArray().tolist())) + [("intercept", float(lr.intercept))]


def importances(model: FittedModel) -> list[tuple[str, float]]:
    """(feature, importance): forest impurity importances or absolute coefficients."""
    clf = model.classifier
    names = model.feature_names()
    if len(model.forests) > 1:
        # Trees without a split tell nothing about importance.
        sizes = [sum(t.depth > 0 for t in f.trees) for f in model.forests]
        values = (sum(f.featureImportances.toArray() * n for f, n in zip(model.forests, sizes)) / max(1, sum(sizes))).tolist()
    elif hasattr(clf, "featureImportances"):
        values = clf.featureImportances.toArray().tolist()
    elif hasattr(clf, "coefficients"):
        values = [abs(v) for v in clf.coefficients.toArray().tolist()]
    else:
        raise ValueError(f"{model.name} exposes no feature importance")
    return list(zip(names, values))
