"""Risk decision, risk band, rounding and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.functions.columns import col

# Upper edges of the Low, Moderate and High bands; anything above is Critical.
# Each edge belongs to the lower band (0.25 is Low).
RISK_BAND_EDGES = (0.25, 0.50, 0.75)
RISK_BANDS = ("Low", "Moderate", "High", "Critical")

HIGHER_RISK = "Higher risk"
LOWER_RISK = "Lower risk"


def risk_band(probability: Column) -> Column:
    """Band of a default probability, closed on the right; NULL stays NULL."""
    low, moderate, high = RISK_BAND_EDGES
    return (
        F.when(probability <= low, F.lit("Low"))
        .when(probability <= moderate, F.lit("Moderate"))
        .when(probability <= high, F.lit("High"))
        .when(probability.isNotNull(), F.lit("Critical"))
    )


def risk_decision(probability: Column, threshold: Column | float) -> Column:
    """'Higher risk' at or above the threshold, else 'Lower risk'."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(probability >= t, F.lit(HIGHER_RISK)).when(
        probability.isNotNull(), F.lit(LOWER_RISK)
    )


def round_half_even(c: Column, digits: int) -> Column:
    """Scale, round half to even, scale back (as NumPy rounds)."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970-01-01 UTC, whatever the session time zone.

    Timestamps without a zone hold UTC wall-clock time; zoned ones are instants.
    """
    ts = col(name)
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        seconds = F.date_part(F.lit("SECOND"), ts)
        return (
            F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
            + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long")
        )
    return F.unix_micros(ts)


def utc_date(df: DataFrame, name: str) -> Column:
    """UTC calendar day of a timestamp column."""
    return F.date_from_unix_date(F.floor(epoch_micros(df, name) / F.lit(86_400_000_000)).cast("int"))


def utc_month(df: DataFrame, name: str) -> Column:
    """First day of the UTC calendar month of a timestamp column."""
    return F.trunc(utc_date(df, name), "month")
