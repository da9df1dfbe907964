"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every executor instead of being shuffled.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_rows(df: DataFrame, limit: int, what: str) -> list:
    """Collect a lookup that must be small, failing rather than pulling an unbounded table."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is meant to be a small lookup")
    return rows


def is_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; counts no further than the limit."""
    return df.limit(limit + 1).count() <= limit


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a lookup table, broadcast when its size is proven small, else a plain shuffle join."""
    side = F.broadcast(lookup) if is_small(lookup, limit) else lookup
    return df.join(side, on=on, how=how)
