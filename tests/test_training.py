"""Training jobs on any table: held-out metrics, thresholds, saved models and unusable targets."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from lendscope.operators import models as md
from lendscope.operators.features import fit_preprocessing
from lendscope.plans import modeling, scoring, validation
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def shops(spark):
    """Made-up shops that close more often the higher their rent."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        rent, town = rng.random(), rng.choice(["north", "south", None])
        rows.append((i, rent, town, "closed" if rent + rng.gauss(0, 0.3) > 0.7 else "open"))
    return spark.createDataFrame(rows, "shop long, rent double, town string, state string")


@pytest.fixture(scope="module")
def trained(spark, shops, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("training") / "run")
    return modeling.train_and_compare(
        shops, out, trees=5, max_depth=3, target="state", predictors=["rent", "town"], key=["shop"]
    )


def test_models_beat_chance_on_held_out_rows(trained):
    for row in trained.metrics.collect():
        assert row["train_rows"] == 480 and row["test_rows"] == 120
        assert row["roc_auc"] > 0.6


def test_other_thresholds_need_no_new_scores(trained):
    rows = trained.metrics_at([0.3, 0.7]).orderBy("model", "threshold").collect()
    assert [r["threshold"] for r in rows] == [0.3, 0.7] * 2
    for low, high in zip(rows[::2], rows[1::2]):
        assert low["tp"] >= high["tp"] and low["fp"] >= high["fp"]
        assert low["roc_auc"] == high["roc_auc"]
        assert low["tp"] + low["fn"] == low["test_positives"]
        assert low["test_rows"] == 120


def test_loaded_models_score_alike(spark, shops, trained):
    for name, model in trained.models.items():
        loaded = md.FittedModel.load(spark.newSession(), trained.model_paths[name])
        before, after = (
            {r["shop"]: r["default_probability"] for r in md.default_probability(m, shops).collect()}
            for m in (model, loaded)
        )
        assert before == after


def test_both_models_learn_from_one_shuffle_of_the_rows(shops, tmp_path, monkeypatch):
    frames, persist = [], type(shops).persist
    monkeypatch.setattr(type(shops), "persist", lambda df, *level: frames.append(df.columns) or persist(df, *level))
    modeling.train_and_compare(
        shops, str(tmp_path / "run"), trees=2, max_depth=2, target="state", predictors=["rent", "town"], key=["shop"]
    )
    assert sum("features" in columns for columns in frames) == 1


def test_training_keeps_no_second_copy_of_the_rows(spark, shops, tmp_path, monkeypatch):
    plans, persist = [], type(shops).persist

    def noted(df, *level):
        if "features" in df.columns:
            plans.append((df._jdf.queryExecution().executedPlan().toString(), df.rdd.getNumPartitions()))
        return persist(df, *level)

    monkeypatch.setattr(type(shops), "persist", noted)
    monkeypatch.setattr(modeling, "new_output_dir", lambda _, name: str(tmp_path / name))
    modeling.train_and_compare(
        shops.coalesce(1), str(tmp_path / "run"), trees=2, max_depth=2, target="state", predictors=["rent", "town"], key=["shop"]
    )
    [(plan, tasks)] = plans
    assert "Exchange" not in plan
    assert tasks >= spark.sparkContext.defaultParallelism
    assert [p.name for p in tmp_path.iterdir()] == ["run"]


def test_features_of_stored_rows_never_go_to_disk(shops, tmp_path):
    rows = md.write_evenly(shops.select("rent", "town", (F.col("state") == "closed").cast("int").alias("label")), 600, str(tmp_path / "rows"))
    features, count = md.feature_frame(rows, fit_preprocessing(rows, ["rent", "town"]), spread=False)
    assert count == 600 and features.storageLevel.useMemory and not features.storageLevel.useDisk
    features.unpersist()


def test_saved_and_loaded_scores_need_no_join(spark, sf0001, trained, monkeypatch):
    model = modeling.fit_portfolio_logistic(modeling.book(spark, sf0001))
    path = model.save(f"{trained.out_dir}/portfolio")
    result = modeling.TrainingResult({model.name: model, "again": model}, None, {model.name: path, "again": path}, "", None)
    monkeypatch.setattr(modeling, "train_and_compare", lambda *_: result)
    scores = modeling.model_save_load(spark, sf0001, trained.out_dir)
    assert "Join" not in scores._jdf.queryExecution().optimizedPlan().toString()
    assert scores.count() == 2 * modeling.applicants(spark, sf0001).count()
    assert scores.where(~F.col("score_saved").eqNullSafe(F.col("score_loaded"))).isEmpty()


def test_files_are_written(spark, trained):
    for name in ["leaderboard", "roc_curve", "confusion_matrix"]:
        assert spark.read.csv(f"{trained.out_dir}/{name}", header=True).count() > 0


def test_preprocessing_ignores_held_out_rows(spark, shops, trained, tmp_path):
    split = modeling.split_portfolio(shops, target="state", predictors=["rent", "town"], key=["shop"])
    held_out = split.where("split = 'test'").select("shop")
    changed = shops.join(held_out.withColumn("out", F.lit(1)), "shop", "left").select(
        "shop", F.when(F.col("out") == 1, 99.0).otherwise(F.col("rent")).alias("rent"), "town", "state"
    )
    again = modeling.train_and_compare(
        changed, str(tmp_path / "run"), trees=2, max_depth=2, target="state", predictors=["rent", "town"], key=["shop"]
    )
    before, after = (r.models[md.LOGISTIC].stats for r in (trained, again))
    assert before.medians == after.medians and before.levels == after.levels
    assert before.means["rent"] == pytest.approx(after.means["rent"], rel=1e-12)


def test_explained_factors_multiply_to_the_odds(spark, sf0001):
    factors = scoring.applicant_score_explanation(spark, sf0001)
    scores = scoring.score_applicants(spark, sf0001).select("applicant_row_id", "default_probability")
    per_row = factors.groupBy("applicant_row_id").agg(F.sum(F.ln("odds_factor")).alias("x"), F.count("*").alias("n"))
    rows = per_row.join(scores, "applicant_row_id").collect()
    assert {r["n"] for r in rows} == {11}
    gaps = [r["x"] - math.log(r["default_probability"] / (1 - r["default_probability"])) for r in rows]
    assert max(gaps) - min(gaps) < 1e-6


def test_each_quarter_sees_earlier_records_only(spark, sf0001):
    result = validation.walk_forward_validation(spark, sf0001).cache()
    assert_matches(
        result.select("quarter", "train_rows", "test_rows", "test_positives"), sf0001, validation.WALK_FORWARD_ROWS_SQL
    )
    assert all(0 < r["mean_probability"] < 1 for r in result.collect())
