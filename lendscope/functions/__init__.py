"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation.
"""

from lendscope.functions.columns import (
    col,
    is_categorical_type,
    is_float_type,
    is_integral_type,
    is_numeric_type,
    missing,
    quote,
    value,
)
from lendscope.functions.risk import (
    RISK_BAND_EDGES,
    epoch_micros,
    risk_band,
    risk_decision,
    round_half_even,
    utc_date,
    utc_month,
)

__all__ = [
    "RISK_BAND_EDGES",
    "epoch_micros",
    "col",
    "is_categorical_type",
    "is_float_type",
    "is_integral_type",
    "is_numeric_type",
    "missing",
    "quote",
    "risk_band",
    "risk_decision",
    "round_half_even",
    "utc_date",
    "utc_month",
    "value",
]
