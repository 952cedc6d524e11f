"""Split, preprocessing and model jobs: SQL cross-checks and independent solves."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lendscope import portfolio as P
from lendscope.operators import features as fx
from lendscope.operators import models as md
from lendscope.plans import modeling
from tests.oracle import assert_matches

CASES = [
    (modeling.stratified_split_counts, modeling.STRATIFIED_SPLIT_SQL),
    (modeling.impute_numeric, modeling.IMPUTE_NUMERIC_SQL),
    (modeling.standardize, modeling.STANDARDIZE_SQL),
    (modeling.impute_categorical, modeling.IMPUTE_CATEGORICAL_SQL),
    (modeling.one_hot_encode, modeling.ONE_HOT_ENCODE_SQL),
    (modeling.feature_names, modeling.FEATURE_NAMES_SQL),
    (modeling.class_weights, modeling.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_unseen_level_is_all_zero(spark):
    fit = spark.createDataFrame([("a",), ("b",)], "c string")
    prep = fx.fit_preprocessing(fit, ["c"])
    apply = spark.createDataFrame([("a",), ("z",), (None,)], "c string")
    got = [r[0] for r in prep.transform(apply).select(vector_to_array("features")).collect()]
    assert got == [[1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_scaling_uses_population_deviation_and_constant_columns(spark):
    fit = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, k double")
    prep = fx.fit_preprocessing(fit, ["x", "k"])
    got = [r[0] for r in prep.transform(fit).select(vector_to_array("features")).collect()]
    assert got == [[-1.0, 0.0], [1.0, 0.0]]


def test_awkward_names_save_and_load(spark, tmp_path):
    # Column names with a dot and a space, a level with a quote and a tab.
    df = spark.createDataFrame(
        [(1.0, "it's", 0), (2.0, "b\t", 1), (3.0, "it's", 1), (None, "b\t", 0)],
        "`a.b` double, `loan amount` string, label int",
    )
    prep = fx.fit_preprocessing(df, ["a.b", "loan amount"])
    model = md.fit_logistic(df, prep)
    path = str(tmp_path / "m")
    model.save(path)
    loaded = md.FittedModel.load(spark, path)
    a = [r[-1] for r in md.default_probability(model, df).collect()]
    b = [r[-1] for r in md.default_probability(loaded, df).collect()]
    assert a == b
    assert loaded.feature_names() == ["a.b", "loan amount_b\t", "loan amount_it's"]


def _newton(X, y, w=None, iters=50):
    n, d = X.shape
    w = np.ones(n) if w is None else w
    A = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-A @ beta))
        g = A.T @ (w * (p - y)) + reg @ beta
        H = A.T @ (A * (w * p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(H, g)
    return beta


def test_logistic_matches_newton_solve(spark, sf001):
    book = modeling.book(spark, sf001)
    model = modeling.fit_portfolio_logistic(book)
    rows = modeling.training_rows(book)
    feats = model.pipeline.transform(rows).select(vector_to_array("features").alias("f"), "label").toPandas()
    X = np.array(feats["f"].tolist())
    y = feats["label"].to_numpy(dtype=float)
    beta = _newton(X, y)
    coef = dict(md.coefficients(model))
    got = np.array([coef[n] for n in model.feature_names()] + [coef["intercept"]])
    assert np.max(np.abs(got - beta)) < 1e-4


def test_weighted_logistic_matches_newton_solve(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(400, 3))
    y = (X[:, 0] + rng.normal(size=400) > 1.2).astype(int)
    pdf = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(X, y)]
    df = spark.createDataFrame(pdf, "a double, b double, c double, label int")
    df = modeling.with_class_weights(df)
    prep = fx.fit_preprocessing(df, ["a", "b", "c"])
    model = md.fit_logistic(df, prep, weight_col="weight")
    feats = model.pipeline.transform(df).select(vector_to_array("features").alias("f"), "label", "weight").toPandas()
    beta = _newton(np.array(feats["f"].tolist()), feats["label"].to_numpy(float), feats["weight"].to_numpy(float))
    coef = dict(md.coefficients(model))
    got = np.array([coef[n] for n in model.feature_names()] + [coef["intercept"]])
    assert np.max(np.abs(got - beta)) < 1e-4


def test_class_weights_balance_totals(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    w = {r.label: r.weight for r in modeling.class_weight_table(df).collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


@pytest.mark.parametrize("most_features", [4096, 0])
def test_separable_classes_are_fitted(spark, monkeypatch, most_features):
    """Both solvers reach the same finite minimum where a line parts the classes."""
    monkeypatch.setattr(md, "NEWTON_FEATURES", most_features)
    df = spark.range(400).select((F.col("id") / 100).alias("a"), (F.col("id") >= 150).cast("int").alias("label"))
    prep = fx.fit_preprocessing(df, ["a"])
    model = md.fit_logistic(df, prep)
    rows = model.pipeline.transform(df).select(vector_to_array("features").alias("f"), "label").toPandas()
    beta = _newton(np.array(rows["f"].tolist()), rows["label"].to_numpy(float))
    assert [v for _, v in md.coefficients(model)] == pytest.approx(beta.tolist(), abs=1e-3)
