"""Intermediate tables on the cluster's shared storage, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.tables import new_output_dir

_BATCH_BYTES = 8 << 20


def bounded_batches() -> None:
    """Have the session hand texts to Python in batches of a few megabytes, however long the texts are."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps read the files instead of computing ``df`` again, also after
    executors are lost.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_sample(key: Column, rows: int, wanted: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, chosen by a hash of ``key``.

    The choice depends on the key alone, so it is the same under any partitioning.
    """
    if rows <= wanted:
        return F.lit(True)
    return F.xxhash64(F.lit("sample"), key) < F.lit(wanted * 2**64 // rows - 2**63)
