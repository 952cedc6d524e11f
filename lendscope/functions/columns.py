"""Column references, type roles and missing-value handling.

Portfolios arrive with NaN as well as SQL NULL in floating columns. The library
treats both as missing: ``value`` reads a column with NaN turned into NULL, and
``missing`` tests for either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a top-level column by its exact name."""
    return F.col(quote(name))


def is_numeric_type(dtype: T.DataType) -> bool:
    """Integer, decimal and floating types count as numeric; booleans do not."""
    return isinstance(dtype, T.NumericType)


def is_integral_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.IntegralType)


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def is_categorical_type(dtype: T.DataType) -> bool:
    """Strings, booleans, dates and timestamps are categorical predictors."""
    return isinstance(
        dtype, (T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    )


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def value(df: DataFrame, name: str) -> Column:
    """The column's values with NaN read as NULL (floating columns only)."""
    c = col(name)
    if is_float_type(field_type(df, name)):
        return F.when(~F.isnan(c), c)
    return c


def missing(df: DataFrame, name: str) -> Column:
    """True where the cell is NULL, or NaN in a floating column."""
    c = col(name)
    if is_float_type(field_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_double(df: DataFrame, name: str) -> Column:
    """Numeric column as double with NaN read as NULL."""
    return value(df, name).cast("double")
