"""UTF-8 CSV export with a header row and no index column.

Exports round-trip: fields holding commas, quotes or line breaks are quoted with
inner quotes doubled; leading and trailing white space is kept; NULL is written
as an empty field and the empty string as ``""``; timestamps carry microseconds
and a UTC offset; doubles are written in full precision. NaN has no CSV form
and is written as a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.columns import col, is_float_type

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LOCAL_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": LOCAL_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": LOCAL_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes NULL, the one value CSV cannot carry."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        out.append(F.when(~F.isnan(c), c).alias(f.name) if is_float_type(f.dataType) else c)
    return df.select(*out)


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
    partition_by: str | None = None, compression: str = "none",
) -> str:
    """Write ``df`` as CSV files under ``path`` (one file per partition by default).

    ``single_file`` coalesces to one task, meant only for small reports such as
    a leaderboard or a one-row template. ``partition_by`` writes one folder per
    value of that column (one file each), e.g. one scored export per batch. ``compression``
    may be "gzip"; :func:`read_csv` reads such files as well.
    """
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    writer = out
    if partition_by:
        writer = out.repartition(col(partition_by))
    w = writer.write.mode(mode).options(**_WRITE_OPTIONS, compression=compression)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)
    return path


# Read-side stand-in for a quoted empty field (""), so it is not taken for NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with a known schema.

    An unquoted empty field is NULL and a quoted empty field is the empty string.
    """
    raw = spark.read.schema(schema).options(**_READ_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    out = []
    for f in schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        out.append(c.alias(f.name))
    return raw.select(*out)


def round_trip(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` and read the written files back with its schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
