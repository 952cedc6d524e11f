"""Default rates of groups of loans: application cohorts, branches and age groups.

Each job first reduces the loan book to the current record of every loan, on the few
columns it needs. Decisions are summed up per loan before they meet the loans, so a
loan that was scored very often is one row in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope import portfolio as P
from lendscope.functions.risk import RISK_BANDS, risk_band, utc_month
from lendscope.operators.versions import latest_by_key
from lendscope.sources.tables import read_table


def current_loans(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Loan key, target and ``columns`` of every loan's latest record."""
    book = read_table(spark, root, "loan_book").select(P.LOAN_KEY, P.LOAN_VERSION, P.TARGET, *columns)
    return latest_by_key(book, [P.LOAN_KEY], [P.LOAN_VERSION]).drop(P.LOAN_VERSION)


def usable_scores(decisions: DataFrame) -> DataFrame:
    """Decisions whose score is a number."""
    return decisions.where(F.col("score").isNotNull() & ~F.isnan("score"))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole)


def loan_vintage_default_rates(spark: SparkSession, root: str) -> DataFrame:
    """Default rate by application month and loan grade, over loans with a known outcome."""
    loans = current_loans(spark, root, "application_ts", "loan_grade").where(F.col(P.TARGET).isNotNull())
    cohorts = loans.groupBy(utc_month(loans, "application_ts").alias("vintage"), "loan_grade").agg(
        F.count("*").alias("loans"), F.count_if(F.col(P.TARGET) == 1).alias("defaults")
    )
    return cohorts.withColumn("default_rate", F.col("defaults") / F.col("loans"))


_CURRENT_SQL = """
current_loans AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY ingested_at DESC) AS rn
    FROM loan_book) WHERE rn = 1
)"""

LOAN_VINTAGE_DEFAULT_RATES_SQL = f"""
WITH {_CURRENT_SQL}
SELECT CAST(date_trunc('month', application_ts) AS DATE) AS vintage, loan_grade, count(*) AS loans,
       count(*) FILTER (WHERE loan_status = 1) AS defaults,
       count(*) FILTER (WHERE loan_status = 1) / count(*) AS default_rate
FROM current_loans WHERE loan_status IS NOT NULL GROUP BY 1, 2
"""


def branch_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Default rate, mean production score and risk-band mix of each originating branch.

    Branches without scored loans have no mean score and no shares.
    """
    bands = {f"{band.lower()}_share": band for band in RISK_BANDS}
    scored = usable_scores(read_table(spark, root, "decision_log"))
    per_loan = scored.groupBy(P.LOAN_KEY).agg(
        F.count("*").alias("decisions"), F.sum("score").alias("score"),
        *(F.count_if(risk_band(F.col("score")) == band).alias(name) for name, band in bands.items()),
    )
    branches = current_loans(spark, root, "branch_code").join(per_loan, P.LOAN_KEY, "left").groupBy("branch_code").agg(
        F.count("*").alias("loans"), F.count(P.TARGET).alias("labeled_loans"),
        F.count_if(F.col(P.TARGET) == 1).alias("defaults"),
        F.coalesce(F.sum("decisions"), F.lit(0)).alias("decisions"),
        *(F.sum(name).alias(name) for name in ["score", *bands]),
    )
    decisions = F.col("decisions")
    return branches.select(
        "branch_code", "loans", "labeled_loans",
        _share(F.col("defaults"), F.col("labeled_loans")).alias("default_rate"),
        "decisions", _share(F.col("score"), decisions).alias("mean_score"),
        *(_share(F.col(name), decisions).alias(name) for name in bands),
    )


BRANCH_RISK_PROFILE_SQL = f"""
WITH {_CURRENT_SQL}, loans AS (
  SELECT branch_code, count(*) AS loans, count(loan_status) AS labeled_loans, avg(loan_status) AS default_rate
  FROM current_loans GROUP BY branch_code
), scores AS (
  SELECT branch_code, count(*) AS decisions, avg(score) AS mean_score,
         avg(CAST(score <= 0.25 AS INTEGER)) AS low_share,
         avg(CAST(score > 0.25 AND score <= 0.5 AS INTEGER)) AS moderate_share,
         avg(CAST(score > 0.5 AND score <= 0.75 AS INTEGER)) AS high_share,
         avg(CAST(score > 0.75 AS INTEGER)) AS critical_share
  FROM decision_log JOIN current_loans USING (loan_id)
  WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY branch_code
)
SELECT branch_code, loans, labeled_loans, default_rate, coalesce(decisions, 0) AS decisions, mean_score,
       low_share, moderate_share, high_share, critical_share
FROM loans LEFT JOIN scores USING (branch_code)
"""


def decision_fairness_audit(spark: SparkSession, root: str) -> DataFrame:
    """How production models treat applicants of each age decade.

    ``approval_ratio`` compares a group's share of approved decisions with that of the
    whole model; error rates use decisions whose loan has a known outcome. A rate
    without any decision to divide by is NULL.
    """
    loans = current_loans(spark, root, "person_age")
    decisions = usable_scores(read_table(spark, root, "decision_log")).join(loans, P.LOAN_KEY)
    flagged = F.col("score") >= F.col("threshold")
    good, bad = F.col(P.TARGET) == 0, F.col(P.TARGET) == 1
    groups = decisions.groupBy(
        "model_name", (F.floor(F.col("person_age") / 10) * 10).cast("bigint").alias("age_group")
    ).agg(
        F.count("*").alias("decisions"), F.count_if(flagged).alias("flagged"),
        F.count_if(good).alias("good"), F.count_if(good & flagged).alias("good_flagged"),
        F.count_if(bad).alias("bad"), F.count_if(bad & ~flagged).alias("bad_passed"),
    )
    model = Window.partitionBy("model_name")  # one row per age decade
    approved = F.col("decisions") - F.col("flagged")
    overall = F.sum(approved).over(model) / F.sum("decisions").over(model)
    return groups.select(
        "model_name", "age_group", "decisions", (F.col("flagged") / F.col("decisions")).alias("flagged_rate"),
        _share(approved / F.col("decisions"), overall).alias("approval_ratio"),
        _share(F.col("good_flagged"), F.col("good")).alias("false_positive_rate"),
        _share(F.col("bad_passed"), F.col("bad")).alias("false_negative_rate"),
    )


DECISION_FAIRNESS_AUDIT_SQL = f"""
WITH {_CURRENT_SQL}, d AS (
  SELECT model_name, CAST(floor(person_age / 10) * 10 AS BIGINT) AS age_group, loan_status,
         CAST(score >= threshold AS INTEGER) AS flagged
  FROM decision_log JOIN current_loans USING (loan_id) WHERE score IS NOT NULL AND NOT isnan(score)
), overall AS (SELECT model_name, 1 - avg(flagged) AS approved FROM d GROUP BY model_name)
SELECT model_name, age_group, count(*) AS decisions, avg(flagged) AS flagged_rate,
       CASE WHEN any_value(approved) > 0 THEN (1 - avg(flagged)) / any_value(approved) END AS approval_ratio,
       avg(flagged) FILTER (WHERE loan_status = 0) AS false_positive_rate,
       1 - avg(flagged) FILTER (WHERE loan_status = 1) AS false_negative_rate
FROM d JOIN overall USING (model_name) GROUP BY model_name, age_group
"""
