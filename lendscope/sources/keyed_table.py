"""Stored tables with one row per key, updated in place.

Rows are filed in buckets by a hash of their key. A delivery rewrites only the buckets
that it touches, so the stored files always hold the current rows and nothing else, and
any Parquet reader sees them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import col
from lendscope.operators.versions import latest_by_key, merge_latest
from lendscope.sources.tables import new_output_dir, remove_output

BUCKET = "bucket"


def _existing(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def replace_buckets(rows: DataFrame, table_dir: str) -> None:
    """Write ``rows`` in place of all stored rows of the same buckets; other buckets stay."""
    rows.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(BUCKET).parquet(table_dir)


def _filled_buckets(table: DataFrame) -> list[int]:
    """Buckets that hold rows, read off the folders of the table's files."""
    return sorted({int(re.search(rf"/{BUCKET}=(\d+)/", file)[1]) for file in table.inputFiles()})


def upsert(
    updates: DataFrame, table_dir: str, key: Sequence[str], order: Sequence[str], file_by: Sequence[str] | None = None,
    buckets: int = 64, one_per_key: bool = False,
) -> list[int]:
    """Merge a delivery into the table: per key the row with the greatest ``order`` stays.

    Repeated and older rows change nothing. ``file_by`` names the key columns that choose
    the bucket, all of them by default; it and ``buckets`` must stay the same for a table.
    ``one_per_key`` says that no key comes twice in ``updates``, so they need not be reduced first.
    Returns the buckets that were touched.
    """
    spark = updates.sparkSession
    bucket = F.pmod(F.xxhash64(*[col(c) for c in file_by or key]), F.lit(buckets)).cast("int")
    latest = (updates if one_per_key else latest_by_key(updates, key, order)).withColumn(BUCKET, bucket)
    stored = _existing(spark, table_dir)
    if stored is None:  # nothing to merge with
        replace_buckets(latest, table_dir)
        first = _existing(spark, table_dir)
        return _filled_buckets(first) if first is not None else []
    staged = new_output_dir(spark, "delivery")
    latest.write.parquet(staged)
    rows = spark.read.parquet(staged)
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]  # at most ``buckets``
    if touched:
        stored = stored.where(F.col(BUCKET).isin(touched))
        replace_buckets(merge_latest(stored, rows, [*key, BUCKET], order), table_dir)
    remove_output(spark, staged)
    return touched
