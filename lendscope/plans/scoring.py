"""Scoring jobs: applicants, partially filled forms, batches and the portfolio.

Scoring is a row-wise ``transform`` of a fitted pipeline: it runs in the same
stage as the scan, with no shuffle, and so scales with the number of input
partitions. Models are fitted once per job (or loaded, never refitted, where
the job scores with a saved model).
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import portfolio as P
from lendscope.operators import models as md
from lendscope.operators import profile
from lendscope.operators.cleaning import fill_with
from lendscope.operators.features import FEATURES
from lendscope.operators.schema import split_roles
from lendscope.operators.target import labeled_rows
from lendscope.plans import modeling
from lendscope.plans.current import current_portfolio
from lendscope.sources.csv_sink import write_csv
from lendscope.sources.tables import new_output_dir, read_table

SCORE_COLUMNS = ["default_probability", "risk_decision", "risk_band"]


class MissingPredictorsError(ValueError):
    """An applicant batch lacks predictors the model needs; all are named."""

    def __init__(self, missing: list[str]):
        super().__init__("missing predictors: " + ", ".join(missing))
        self.missing = missing


def conform(batch: DataFrame, predictors: list[str], keep: list[str] = ()) -> DataFrame:
    """Predictor columns in training order (plus ``keep``); fails naming every missing one."""
    missing = [c for c in predictors if c not in batch.columns]
    if missing:
        raise MissingPredictorsError(missing)
    return batch.select(*[F.col(f"`{c}`") for c in [*keep, *predictors]])


def score_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Default probability, decision at 0.5 and risk band of every applicant."""
    model = modeling.fit_portfolio_logistic(read_table(spark, root, "loan_book"))
    batch = conform(read_table(spark, root, "applicant_batches"), list(P.PREDICTORS), ["applicant_row_id"])
    return md.score(model, batch).select("applicant_row_id", *SCORE_COLUMNS)


def applicant_score_explanation(spark: SparkSession, root: str) -> DataFrame:
    """How far each predictor raises or lowers an applicant's odds of default against the average loan.

    Above 1 the predictor raises the odds. The factors of an applicant multiply to their
    odds of default, up to one constant that is the same for all.
    """
    book = read_table(spark, root, "loan_book")
    model = modeling.fit_portfolio_logistic(book)
    known = model.pipeline.transform(labeled_rows(book, P.TARGET).select(*P.PREDICTORS))
    means = known.select(Summarizer.mean(F.col(FEATURES))).first()[0].toArray()
    weights = model.classifier.coefficients.toArray()
    slots = model.stats.slots()
    factors = []
    for name in P.PREDICTORS:
        start, count = slots.get(name, (0, 0))
        own = slice(start, start + count)
        terms = F.zip_with(
            F.slice("slots", start + 1, count), F.lit(weights[own].tolist()).cast("array<double>"), lambda x, w: x * w
        )
        term = F.aggregate(terms, F.lit(-float(weights[own] @ means[own])), lambda total, x: total + x)
        factors.append(F.struct(F.lit(name).alias("predictor"), F.exp(term).alias("odds_factor")))
    applicants = model.pipeline.transform(
        conform(read_table(spark, root, "applicant_batches"), list(P.PREDICTORS), ["applicant_row_id"])
    ).select("applicant_row_id", vector_to_array(F.col(FEATURES)).alias("slots"))
    return applicants.select("applicant_row_id", F.explode(F.array(*factors)).alias("f")).select("applicant_row_id", "f.*")


def score_with_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Fill unspecified applicant fields with the portfolio's typical values, then score."""
    book = read_table(spark, root, "loan_book")
    numeric, _ = split_roles(book, list(P.PREDICTORS))
    defaults = profile.typical_values(book, P.PREDICTORS, numeric)
    app = read_table(spark, root, "applicant_batches").select("applicant_row_id", *P.PREDICTORS)
    filled = fill_with(app, defaults, numeric).select("applicant_row_id", *P.PREDICTORS)
    model = modeling.fit_portfolio_logistic(book)
    return md.score(model, filled)


def portfolio_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Default probability and risk band of every loan in the current portfolio."""
    book = read_table(spark, root, "loan_book")
    model = modeling.fit_portfolio_logistic(book)
    current = current_portfolio(book).select(P.LOAN_KEY, *P.PREDICTORS)
    return md.score(model, current).select(P.LOAN_KEY, *SCORE_COLUMNS)


def score_batches_with_saved_model(
    spark: SparkSession, model_path: str, batch: DataFrame, out_dir: str
) -> DataFrame:
    """Load a saved model (never refit), conform and score a batch, export per batch_id.

    One CSV folder per ``batch_id`` holds all input columns plus the score
    columns.
    """
    model = md.FittedModel.load(spark, model_path)
    conform(batch, list(P.PREDICTORS))
    scored = md.score(model, batch)
    export = scored.withColumn("batch", F.col("batch_id"))
    write_csv(export, out_dir, partition_by="batch")
    return scored.withColumn("model", F.lit(model.name))


def applicant_batch_scoring(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Batch job: score every applicant with the best saved model of the benchmark."""
    out = out_dir or new_output_dir(spark, "batch-scoring")
    result = modeling.train_and_compare(read_table(spark, root, "loan_book"), f"{out}/training")
    best, _ = result.best_model()
    batch = read_table(spark, root, "applicant_batches")
    scored = score_batches_with_saved_model(spark, result.model_paths[best], batch, f"{out}/scored")
    return scored.select("applicant_row_id", "batch_id", "model", *SCORE_COLUMNS)


def portfolio_overview(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Headline figures beside the best model's held-out AUC; profile tables written alongside."""
    out = out_dir or new_output_dir(spark, "overview")
    book = read_table(spark, root, "loan_book")
    summary = profile.portfolio_summary(spark, book, P.TARGET, P.PREDICTORS).first()
    write_csv(profile.class_distribution(book, P.TARGET), f"{out}/class_distribution", single_file=True)
    write_csv(profile.missing_by_column(book), f"{out}/missing_by_column", single_file=True)
    for c in P.NUMERIC_PREDICTORS:
        write_csv(profile.histogram_by_class(book, c, P.TARGET), f"{out}/histogram_by_class/{c}", single_file=True)
        write_csv(profile.box_stats_by_class(book, c, P.TARGET), f"{out}/box_stats_by_class/{c}", single_file=True)
    result = modeling.train_and_compare(book, f"{out}/training")
    best, auc = result.best_model()
    return spark.createDataFrame(
        [(summary["rows"], summary["predictors"], summary["missing_cells"], summary["positive_label"], best, auc)],
        "rows bigint, predictors int, missing_cells bigint, positive_label string, best_model string, "
        "best_auc double",
    )
