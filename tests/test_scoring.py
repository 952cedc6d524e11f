"""Scores of partly filled forms, and what the models say about their features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope import portfolio as P
from lendscope.operators import features as fx
from lendscope.operators import models as md
from lendscope.plans import modeling, profiling, scoring


def test_unspecified_fields_take_typical_values(spark, sf0001):
    """Each applicant scores as if their gaps had been filled by hand from the typical applicant."""
    typical = profiling.input_defaults(spark, sf0001).first().asDict()
    applicants = spark.read.parquet(f"{sf0001}/applicant_batches.parquet")
    filled = applicants.select("applicant_row_id", *[F.coalesce(F.when(~F.isnan(c), F.col(c)) if kind == "double" else F.col(c), F.lit(typical[c])).alias(c)
                                                     for c, kind in applicants.dtypes if c in P.PREDICTORS])
    model = modeling.fit_portfolio_logistic(modeling.book(spark, sf0001))
    want = {r[0]: r[1] for r in md.score(model, filled).select("applicant_row_id", "default_probability").collect()}
    got = {r.applicant_row_id: r.default_probability for r in scoring.score_with_defaults(spark, sf0001).collect()}
    assert got.keys() == want.keys() and all(got[i] == pytest.approx(want[i], abs=1e-9) for i in want)


def test_importance_ranks_the_largest_coefficients(spark, sf0001):
    got = [(r["rank"], r.feature, r.importance) for r in modeling.feature_importance(spark, sf0001).orderBy("rank").collect()]
    weights = dict(md.coefficients(modeling.fit_portfolio_logistic(modeling.book(spark, sf0001))))
    weights.pop("intercept")
    largest = sorted((abs(w) for w in weights.values()), reverse=True)[:20]
    assert [rank for rank, _, _ in got] == list(range(1, 21))
    assert [v for *_, v in got] == pytest.approx(largest, abs=1e-6)
    assert all(abs(weights[feature]) == pytest.approx(value, abs=1e-6) for _, feature, value in got)


def test_forest_learns_what_decides_the_outcome(spark):
    rows = spark.range(600).select(
        (F.col("id") % 10).cast("double").alias("a"), F.pmod(F.xxhash64("id"), F.lit(7)).cast("double").alias("noise"),
        (F.col("id") % 10 > 6).cast("int").alias("label"),
    )
    model = md.fit_forest(rows, fx.fit_preprocessing(rows, ["a", "noise"]), trees=9)
    importance = dict(md.importances(model))
    assert importance["a"] > 0.9 and sum(importance.values()) == pytest.approx(1)
    assert model.classifier.getNumTrees == 9
    wrong = md.score(model, rows).where((F.col("default_probability") >= 0.5) != (F.col("label") == 1))
    assert wrong.isEmpty()


def test_large_forest_grows_in_parts_without_stored_nodes(spark, tmp_path):
    rows = spark.range(600).select(
        (F.col("id") % 10).cast("double").alias("a"), F.pmod(F.xxhash64("id"), F.lit(7)).cast("double").alias("noise"),
        (F.col("id") % 10 > 6).cast("int").alias("label"),
    )
    model = md.fit_forest(rows, fx.fit_preprocessing(rows, ["a", "noise"]), trees=10, pairs=2400)
    assert [f.getNumTrees for f in model.forests] == [3, 3, 4]
    assert not any(f.getCacheNodeIds() for f in model.forests)
    importance = dict(md.importances(model))
    assert importance["a"] > 0.9 and sum(importance.values()) == pytest.approx(1)
    scored = md.score(model, rows)
    assert scored.where((F.col("default_probability") >= 0.5) != (F.col("label") == 1)).isEmpty()
    again = md.score(md.FittedModel.load(spark, model.save(str(tmp_path))), rows)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))


def test_forest_grows_in_few_tasks(spark, monkeypatch):
    """Each task writes the statistics of every node, so tasks follow the cores and rows, not the shuffle partitions."""
    rows = spark.range(400).select((F.col("id") % 10).cast("double").alias("a"), (F.col("id") % 10 > 6).cast("int").alias("label"))
    tasks, fit = [], md.RandomForestClassifier.fit
    monkeypatch.setattr(md.RandomForestClassifier, "fit", lambda self, df: tasks.append(df.rdd.getNumPartitions()) or fit(self, df))
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 4 * cores)
    try:
        md.fit_forest(rows, fx.fit_preprocessing(rows, ["a"]), trees=2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tasks == [cores]
