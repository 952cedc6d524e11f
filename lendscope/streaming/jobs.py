"""Streaming jobs that survive stops and restarts without loss or duplicates.

Every job keeps its progress (and its state, for the stateful ones) in a
checkpoint folder on shared storage. Stateful jobs run an update-mode
aggregation whose state is the current value per key; a ``foreachBatch`` sink
merges each micro-batch's changed rows into a stored table with one row per key.
Rows carry the number of their batch, so a batch that is replayed after a failure
changes nothing.

Stateless scoring appends to a file sink, whose own commit log makes each row
land exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lendscope import portfolio as P
from lendscope.functions.risk import risk_band, utc_month
from lendscope.operators import models as md
from lendscope.operators.versions import normalized_status
from lendscope.plans.decisions import with_month_share
from lendscope.sources import keyed_table


def source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (oldest first), as a stream.

    Each micro-batch takes all waiting files unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(stream, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _table_writer(table: str, key: Sequence[str]):
    """Sink for an aggregation by ``key`` in update mode, which gives each key once per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_table.upsert(batch.withColumn("batch_id", F.lit(batch_id)), table, key, ["batch_id"], one_per_key=True)

    return write


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of a table that a stream keeps."""
    return spark.read.parquet(table).drop("batch_id", keyed_table.BUCKET)


# --- applicant scoring ---------------------------------------------------------------------


def start_applicant_scoring(
    spark: SparkSession, source_path: str, schema: T.StructType, model_path: str, sink: str,
    checkpoint: str, threshold: float = 0.5, available_now: bool = True,
) -> StreamingQuery:
    """Score applicants as their files arrive; the saved model is loaded once, never refit."""
    model = md.FittedModel.load(spark, model_path)
    scored = md.score(model, source(spark, source_path, schema), threshold)
    out = scored.select("applicant_row_id", "batch_id", "default_probability", "risk_decision", "risk_band")
    stream = out.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(stream, checkpoint, available_now, "applicant_scoring")


# --- current portfolio ---------------------------------------------------------------------


def start_portfolio_snapshot(
    spark: SparkSession, source_path: str, schema: T.StructType, table: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the latest version of every loan as records arrive in any order.

    State per loan is max(struct(ingested_at, record)), so an older or
    re-delivered record never replaces the stored one.
    """
    records = source(spark, source_path, schema)
    payload = [c for c in schema.fieldNames() if c not in (P.LOAN_KEY, P.LOAN_VERSION)]
    latest = F.max(F.struct(P.LOAN_VERSION, *payload)).alias("__v")
    current = records.groupBy(P.LOAN_KEY).agg(latest).select(
        P.LOAN_KEY, *[F.col(f"__v.{c}").alias(c) for c in [P.LOAN_VERSION, *payload]]
    )
    stream = current.writeStream.outputMode("update").foreachBatch(_table_writer(table, [P.LOAN_KEY]))
    return _start(stream, checkpoint, available_now, "portfolio_snapshot")


def read_portfolio_snapshot(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return read_current(spark, table).select(*schema.fieldNames())


# --- repayment status ----------------------------------------------------------------------


def start_outcome_status(
    spark: SparkSession, source_path: str, schema: T.StructType, table: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge servicer reports into a current status per loan, ignoring resent reports.

    Resent reports are dropped by event_id, then state per loan keeps the
    latest report (reported_at, received_at, event_id) and the report count.
    """
    reports = source(spark, source_path, schema).dropDuplicates(["event_id"])
    latest = F.max(
        F.struct("reported_at", "received_at", "event_id", normalized_status(F.col("status_text")).alias("status"))
    )
    status = reports.groupBy(P.LOAN_KEY).agg(latest.alias("__l"), F.count(F.lit(1)).alias("reports")).select(
        P.LOAN_KEY, F.col("__l.status").alias("status"), F.col("__l.reported_at").alias("reported_at"), "reports"
    )
    stream = status.writeStream.outputMode("update").foreachBatch(_table_writer(table, [P.LOAN_KEY]))
    return _start(stream, checkpoint, available_now, "outcome_status")


def read_outcome_status(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table).select(P.LOAN_KEY, "status", "reported_at", "reports")


# --- decision band mix ---------------------------------------------------------------------


BAND_KEY = ("model_name", "month", "risk_band")


def start_band_mix(
    spark: SparkSession, source_path: str, schema: T.StructType, table: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Running monthly decision counts per model and risk band; each decision counts once."""
    decisions = source(spark, source_path, schema).where(F.col("score").isNotNull())
    month = utc_month(decisions, "decided_at")
    counts = decisions.groupBy("model_name", month.alias("month"), risk_band(F.col("score")).alias("risk_band")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    stream = counts.writeStream.outputMode("update").foreachBatch(_table_writer(table, BAND_KEY))
    return _start(stream, checkpoint, available_now, "decision_band_mix")


def read_band_mix(spark: SparkSession, table: str) -> DataFrame:
    return with_month_share(read_current(spark, table))
