"""Reproducible shuffle of a corpus into equally filled shards.

Rows are numbered from 0 by a hash and their key, and a Feistel permutation of the numbers
gives each row its place in the shuffled order. Shard and slot follow from the
place by arithmetic, so either can be computed for any row number without
touching the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUMBER_BUCKETS = 4096
_ROUNDS = 8
_MOST_WALKS = 64


def number_rows(df: DataFrame, key: str, name: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` with a column ``name`` numbering its rows from 0 without gaps, and the number of rows.

    The numbers follow from the rows alone: they are dealt into a fixed number of
    buckets by a hash of all columns, numbered by key within each bucket and moved up
    by the size of the buckets before. So rows with equal keys spread over the buckets
    unless they are full copies, which are interchangeable.
    """
    hashable = [F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
    bucket = F.pmod(F.xxhash64(*hashable), F.lit(_NUMBER_BUCKETS))
    sizes = df.groupBy(bucket.alias("__bucket")).count().collect()  # at most _NUMBER_BUCKETS rows
    starts, total = [], 0
    for row in sorted(sizes):
        starts.append((row["__bucket"], total))
        total += row["count"]
    offsets = df.sparkSession.createDataFrame(starts, "__bucket bigint, __start bigint")
    order = F.row_number().over(
        Window.partitionBy("__bucket").orderBy(F.col(f"`{key}`"), F.xxhash64(*hashable))
    ).cast("bigint")
    numbered = df.withColumn("__bucket", bucket).withColumn("__order", order).join(F.broadcast(offsets), "__bucket")
    return numbered.withColumn(name, F.col("__start") + F.col("__order") - 1).drop("__bucket", "__start", "__order"), total


def shuffled_place(number: Column, rows: int, seed: int = 0) -> Column:
    """Place of row ``number`` in a shuffled order of ``rows`` rows: a permutation of 0 .. rows - 1.

    The number is split into two digits of nearly equal range, and each round adds
    a hash of one digit to the other. The two ranges can hold a few more numbers
    than there are rows; a result beyond the last row is permuted again until it
    falls inside, which keeps the whole a permutation.
    """
    high = max(1, math.isqrt(max(rows, 1) - 1) + 1)
    low = max(1, -(-rows // high))
    spare = high * low - rows

    def mix(step: Column, digit: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), step, digit), F.lit(size))

    def one_round(pair: Column, step: Column) -> Column:
        a, b = pair["a"], pair["b"]
        even = step % 2 == 0
        return F.struct(
            F.when(even, F.pmod(a + mix(step, b, high), F.lit(high))).otherwise(a).alias("a"),
            F.when(even, b).otherwise(F.pmod(b + mix(step, a, low), F.lit(low))).alias("b"),
        )

    def permute(x: Column) -> Column:
        digits = F.struct(F.floor(x / low).cast("bigint").alias("a"), F.pmod(x, F.lit(low)).cast("bigint").alias("b"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), digits, one_round, lambda p: p["a"] * low + p["b"])

    # Only the ``spare`` numbers can fall outside, so as many walks always suffice. Where there are
    # more than _MOST_WALKS of them, fewer than one number in 64 is spare and a longer walk cannot be met.
    walks = F.sequence(F.lit(0), F.lit(min(spare, _MOST_WALKS)))
    return F.aggregate(
        walks, number.cast("bigint"),
        lambda x, step: F.when((step == 0) | (x >= rows), permute(x)).otherwise(x),
    )


def shuffle_into_shards(docs: DataFrame, shards: int, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Shard sizes differ by at most one row. The same rows, seed and shard count give
    the same placement on any cluster. Columns of these names are replaced. NULL keys are numbered like any other key;
    an empty table stays empty.
    """
    numbered, rows = number_rows(docs, key, "__number")
    return (
        numbered.withColumn("__place", shuffled_place(F.col("__number"), rows, seed))
        .withColumn("shard", (F.col("__place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("__place") / shards).cast("bigint"))
        .drop("__place", "__number")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, its rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
