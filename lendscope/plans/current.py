"""Current views of versioned tables: the portfolio and the repayment status.

Both jobs reduce their input to the latest version per loan and merge the
result into a stored table with one row per loan (see :mod:`lendscope.sources.keyed_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import portfolio as P
from lendscope.operators.versions import latest_by_key, latest_status
from lendscope.sources import keyed_table
from lendscope.sources.tables import new_output_dir, read_table


def current_portfolio(book: DataFrame) -> DataFrame:
    """One row per loan: its record with the greatest ``ingested_at``, unchanged."""
    return latest_by_key(book, [P.LOAN_KEY], [P.LOAN_VERSION])


def portfolio_current_view(spark: SparkSession, root: str) -> DataFrame:
    """Upsert job: the current version of every loan."""
    return current_portfolio(read_table(spark, root, "loan_book"))


PORTFOLIO_CURRENT_VIEW_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY ingested_at DESC) AS rn
  FROM loan_book) WHERE rn = 1
"""


def outcome_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """One current repayment status per loan from servicer reports."""
    return latest_status(read_table(spark, root, "loan_outcomes"))


OUTCOME_LATEST_STATUS_SQL = """
SELECT loan_id, status, reported_at, reports FROM (
  SELECT loan_id, lower(trim(status_text, ' \t')) AS status, reported_at,
         count(DISTINCT event_id) OVER (PARTITION BY loan_id) AS reports,
         row_number() OVER (PARTITION BY loan_id
                            ORDER BY reported_at DESC, received_at DESC, event_id DESC) AS rn
  FROM loan_outcomes) WHERE rn = 1
"""


def merge_portfolio(book: DataFrame, table_dir: str) -> DataFrame:
    """Merge a delivery of loan records into the table of current loans and return that table."""
    keyed_table.upsert(book, table_dir, [P.LOAN_KEY], [P.LOAN_VERSION])
    return book.sparkSession.read.parquet(table_dir).select(book.columns)


def portfolio_current_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the loan records into a current table keyed by loan_id and read it."""
    return merge_portfolio(read_table(spark, root, "loan_book"), out_dir or new_output_dir(spark, "current-portfolio"))


def merge_statuses(reports: DataFrame, table_dir: str) -> DataFrame:
    """Merge servicer reports into the table of current statuses and return that table.

    ``<table_dir>/reports`` keeps each report once, since later deliveries may resend it
    or bring an older one. ``<table_dir>/status`` holds one row per loan; only the loans in
    buckets that the delivery touches are worked out again.
    """
    spark = reports.sparkSession
    bucket = keyed_table.BUCKET
    touched = keyed_table.upsert(
        reports.drop("source"), f"{table_dir}/reports", [P.LOAN_KEY, "event_id"], ["reported_at", "received_at"],
        file_by=[P.LOAN_KEY],
    )
    if touched:
        known = spark.read.parquet(f"{table_dir}/reports").where(F.col(bucket).isin(touched))
        keyed_table.replace_buckets(latest_status(known, [P.LOAN_KEY, bucket]), f"{table_dir}/status")
    return spark.read.parquet(f"{table_dir}/status").drop(bucket)


def outcome_status_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge servicer reports into a status table keyed by loan_id and read the current statuses."""
    return merge_statuses(read_table(spark, root, "loan_outcomes"), out_dir or new_output_dir(spark, "loan-status"))
