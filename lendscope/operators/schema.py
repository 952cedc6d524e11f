"""Column roles of a portfolio table, decided from its schema alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendscope.functions.columns import is_categorical_type, is_numeric_type

ROLE_ID = "id"
ROLE_NUMERIC = "numeric"
ROLE_CATEGORICAL = "categorical"

_UNSUPPORTED = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)


def role_of(dtype: T.DataType) -> str:
    if is_numeric_type(dtype):
        return ROLE_NUMERIC
    if is_categorical_type(dtype):
        return ROLE_CATEGORICAL
    raise TypeError(f"columns of type {dtype.simpleString()} cannot be predictors")


def predictor_columns(df: DataFrame, target: str, id_columns: Sequence[str] = ()) -> list[str]:
    """Every column except the target and the identifiers, in table order."""
    skip = {target, *id_columns}
    return [f.name for f in df.schema.fields if f.name not in skip]


def split_roles(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Numeric and categorical columns among ``columns``, each in table order."""
    numeric, categorical = [], []
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, _UNSUPPORTED):
            raise TypeError(f"column {name!r} of type {dtype.simpleString()} cannot be a predictor")
        (numeric if role_of(dtype) == ROLE_NUMERIC else categorical).append(name)
    return numeric, categorical


def column_roles(
    spark: SparkSession, df: DataFrame, target: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """One row per column other than the target: name, 1-based position, role."""
    ids = set(id_columns)
    rows = []
    for position, field in enumerate(df.schema.fields, start=1):
        if field.name == target:
            continue
        if field.name in ids:
            role = ROLE_ID
        elif is_numeric_type(field.dataType):
            role = ROLE_NUMERIC
        else:
            role = ROLE_CATEGORICAL
        rows.append((field.name, position, role))
    return spark.createDataFrame(rows, "column_name string, position int, role string")
