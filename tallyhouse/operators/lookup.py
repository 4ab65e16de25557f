"""Joins of a large fact table to a lookup table.

A lookup is broadcast only after its row count has been checked against a
bound; beyond the bound the join is a plain shuffle join, and adaptive
execution splits any skewed key partitions (the fact side has only a few
distinct item types or countries, so a shuffle join on them is skewed by
nature).  The bound comes from the session setting
``tallyhouse.lookup.maxBroadcastRows`` and defaults to 100,000 rows.
Loaded texts have at most 255 characters, which keeps such a lookup within tens
of megabytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS_SETTING = "tallyhouse.lookup.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 100_000


def max_broadcast_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(MAX_BROADCAST_ROWS_SETTING, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def fits_broadcast(lookup: DataFrame, limit: int | None = None) -> bool:
    """True when the lookup has at most ``limit`` rows (counted, never assumed)."""
    bound = limit if limit is not None else max_broadcast_rows(lookup)
    return lookup.limit(bound + 1).count() <= bound


def sized_lookup(lookup: DataFrame, limit: int | None = None, known_rows: int | None = None) -> DataFrame:
    """The lookup with a broadcast hint when its checked size allows, else unchanged.

    ``known_rows`` is an upper bound already established for the lookup (for
    example the row count of the stored table it is derived from); without
    it the lookup is counted.
    """
    if known_rows is not None:
        bound = limit if limit is not None else max_broadcast_rows(lookup)
        small = known_rows <= bound
    else:
        small = fits_broadcast(lookup, limit)
    return F.broadcast(lookup) if small else lookup


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    limit: int | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Join a fact table to a lookup, broadcasting the lookup only when its size is checked."""
    return fact.join(sized_lookup(lookup, limit, known_rows), on, how)
