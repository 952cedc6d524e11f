"""One-hot encoding of columns with any number of levels, such as postcodes or employers.

The levels live in a stored table with one row each, and rows are joined to it. The
driver only sees the number of levels per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendscope.functions.columns import col
from lendscope.operators import stats
from lendscope.sources.tables import stored


def level_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, level, slot)``: the levels of each column, numbered from 0 in their order.

    NULL is no level. Levels are sorted in ranges, one task each; a level's slot is its
    place in its range plus the number of levels in the ranges before.
    """
    levels = stats.level_counts(df, columns).where("level IS NOT NULL").select("column_name", "level")
    ranged = stored(
        levels.repartitionByRange("column_name", "level").withColumn("part", F.spark_partition_id()), "levels"
    )
    before = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("column_name", "part").count().select(
        "column_name", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("column_name", "part").orderBy("level"))
    numbered = ranged.withColumn("place", place).join(offsets, ["column_name", "part"])
    return stored(
        numbered.select("column_name", "level", (F.col("offset") + F.col("place") - 1).alias("slot")), "level-index"
    )


def level_totals(index: DataFrame) -> dict[str, int]:
    """Number of levels of each column."""
    return {r["column_name"]: r["count"] for r in index.groupBy("column_name").count().collect()}


def with_slots(df: DataFrame, index: DataFrame, slots: dict[str, str]) -> DataFrame:
    """``df`` with the slot of each column's level, NULL for unseen levels; ``slots`` maps columns to new names."""
    for i, (column, name) in enumerate(slots.items()):
        own = index.where(F.col("column_name") == column).select(
            F.col("level").alias(f"__level_{i}"), F.col("slot").alias(name)
        )
        df = df.join(own, col(column).cast("string") == F.col(f"__level_{i}"), "left").drop(f"__level_{i}")
    return df


def sparse_vector(slots: Sequence[Column], size: int) -> Column:
    """Sparse ML vector of ``size`` with a one in each of ``slots``, given in ascending order; NULL slots are left out."""
    ones = F.array_compact(F.array(*[s.cast("int") for s in slots]))
    # JSON is the one way to build a sparse vector without Python workers; type 0 means sparse.
    fields = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), ones.alias("indices"),
        F.transform(ones, lambda _: F.lit(1.0)).alias("values"),
    )
    vector = F.from_json(F.to_json(F.struct(fields.alias("v"))), StructType([StructField("v", VectorUDT())]))
    return vector["v"]


def encode_levels(df: DataFrame, index: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """``df`` with a sparse one-hot vector of ``columns``, whose levels ``index`` numbers.

    The slots of the columns follow one another. NULL and unseen levels set no slot.
    """
    totals, at, shifted = level_totals(index), 0, []
    names = {c: f"__slot_{i}" for i, c in enumerate(columns)}
    for c in columns:
        shifted.append(F.col(names[c]) + at)
        at += totals.get(c, 0)
    return with_slots(df, index, names).withColumn(output, sparse_vector(shifted, at)).drop(*names.values())
