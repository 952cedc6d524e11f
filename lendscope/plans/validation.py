"""Walk-forward validation of the default model, quarter by quarter."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope import portfolio as P
from lendscope.functions.risk import epoch_micros, utc_date
from lendscope.operators import evaluation as ev
from lendscope.operators import models as md
from lendscope.operators.target import TargetError
from lendscope.operators.versions import latest_by_key
from lendscope.plans.modeling import fit_portfolio_logistic
from lendscope.sources.tables import new_output_dir, read_table


def _micros(day: datetime.date) -> int:
    return (day - datetime.date(1970, 1, 1)).days * 86_400_000_000


def walk_forward_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train on what was known before each quarter and test on that quarter's applications.

    Records ingested later never reach a quarter's model. Quarters whose earlier
    records lack a class have no model and no row. Scored test rows are written once
    per quarter, so a lost executor costs no more than the quarter at work.
    """
    out = out_dir or new_output_dir(spark, "walk-forward")
    book = read_table(spark, root, "loan_book").select(
        P.LOAN_KEY, P.LOAN_VERSION, P.TARGET, "application_ts", *P.PREDICTORS
    )
    # Each version of a loan holds from its arrival until the next one, so one table tells what was known at any time.
    versions = latest_by_key(book, [P.LOAN_KEY, P.LOAN_VERSION], [])
    versions = versions.withColumn("known_from", epoch_micros(versions, P.LOAN_VERSION)).withColumn(
        "known_until", F.lead("known_from").over(Window.partitionBy(P.LOAN_KEY).orderBy("known_from"))
    ).where(F.col(P.TARGET).isNotNull())
    versions.withColumn("quarter", F.trunc(utc_date(versions, "application_ts"), "quarter")).write.parquet(f"{out}/loans")
    versions = spark.read.parquet(f"{out}/loans")
    loans = versions.where("known_until is null")
    scored = []
    for (quarter,) in loans.select("quarter").distinct().orderBy("quarter").collect():
        start = _micros(quarter)
        known = versions.where((F.col("known_from") < start) & (F.col("known_until").isNull() | (F.col("known_until") >= start)))
        try:
            model = fit_portfolio_logistic(known)
        except TargetError:
            continue
        rows = md.default_probability(model, loans.where(F.col("quarter") == quarter), "score")
        rows.select(
            "quarter", F.lit(known.count()).cast("bigint").alias("train_rows"), F.col(P.TARGET).alias("label"), "score"
        ).write.parquet(f"{out}/scored/{quarter}")
        scored.append(spark.read.parquet(f"{out}/scored/{quarter}"))
    if not scored:
        return spark.createDataFrame(
            [], "quarter date, train_rows bigint, test_rows bigint, test_positives bigint, mean_probability double, roc_auc double"
        )
    tested = reduce(DataFrame.union, scored)
    keys = ["quarter", "train_rows"]
    auc = ev.roc_auc(ev.score_counts(tested, keys), keys)
    return tested.groupBy(*keys).agg(F.avg("score").alias("mean_probability")).join(auc, keys).select(
        *keys, (F.col("positives") + F.col("negatives")).alias("test_rows"),
        F.col("positives").alias("test_positives"), "mean_probability", "roc_auc",
    )


WALK_FORWARD_ROWS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY ingested_at DESC) AS rn FROM loan_book
), tests AS (
  SELECT CAST(date_trunc('quarter', application_ts) AS DATE) AS quarter, count(*) AS test_rows,
         CAST(sum(loan_status) AS BIGINT) AS test_positives
  FROM ranked WHERE rn = 1 AND loan_status IS NOT NULL GROUP BY 1
), known AS (
  SELECT quarter, loan_status,
         row_number() OVER (PARTITION BY quarter, loan_id ORDER BY ingested_at DESC) AS rn
  FROM tests JOIN loan_book ON ingested_at < quarter
)
SELECT quarter, count(*) AS train_rows, any_value(test_rows) AS test_rows, any_value(test_positives) AS test_positives
FROM known JOIN tests USING (quarter) WHERE rn = 1 AND loan_status IS NOT NULL
GROUP BY quarter HAVING count(DISTINCT loan_status) = 2
"""
