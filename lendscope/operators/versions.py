"""Current state of versioned records: the latest version per key.

Reduction uses ``max(struct(order..., payload...))`` per key, a regular
aggregate with map-side combining: a key re-delivered millions of times is
collapsed to one candidate per partition before the shuffle, and no window
ever sorts all versions of a hot key in one task. Merging a batch of updates
into a stored table is the same reduction over their union, so replays and
older versions change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import col


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, columns unchanged.

    Rows tied on (key, order) must be identical (exact re-deliveries).
    """
    key, order = list(key), list(order)
    payload = [c for c in df.columns if c not in set(key) | set(order)]
    packed = F.struct(
        *[col(c).alias(f"o{i}") for i, c in enumerate(order)],
        *[col(c).alias(f"p{i}") for i, c in enumerate(payload)],
    )
    reduced = df.groupBy(*[col(k) for k in key]).agg(F.max(packed).alias("__v"))
    names = {**{c: f"__v.o{i}" for i, c in enumerate(order)},
             **{c: f"__v.p{i}" for i, c in enumerate(payload)}}
    return reduced.select(*[col(c) if c in key else F.col(names[c]).alias(c) for c in df.columns])


def merge_latest(current: DataFrame, updates: DataFrame, key: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``current``: newer versions replace stored ones."""
    return latest_by_key(current.unionByName(updates), key, order)


def normalized_status(c) -> F.Column:
    """Status text with surrounding spaces and tabs removed, lower-cased."""
    return F.lower(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""))


def latest_status(reports: DataFrame, key: Sequence[str] = ("loan_id",)) -> DataFrame:
    """Current repayment status per loan from servicer reports.

    The latest report has the greatest reported_at, then received_at, then
    event_id; resent reports (same event_id) count once.
    """
    latest = F.max(
        F.struct("reported_at", "received_at", "event_id", normalized_status(F.col("status_text")).alias("status"))
    )
    return reports.groupBy(*key).agg(
        latest.alias("__l"), F.count_distinct("event_id").alias("reports")
    ).select(*key, F.col("__l.status").alias("status"), F.col("__l.reported_at").alias("reported_at"), "reports")
