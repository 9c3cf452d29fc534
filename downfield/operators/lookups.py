"""Joins against small lookup tables.

A lookup is broadcast only after its size has been checked; beyond the limit
the join is left to Spark's shuffle strategies, so a lookup that grows with
the data cannot overwhelm executors. The check reads Catalyst's size
estimate of the optimized plan, which never underestimates a scan, filter or
projection, so it costs no job. Joins and windows make the estimate
pessimistic; then a bounded count (reading at most ``limit + 1`` rows) decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated bytes a lookup may have and still be broadcast to every executor.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# Rows a lookup may have and still be broadcast when the estimate is too coarse.
BROADCAST_ROW_LIMIT = 100_000

# The same for rows of a few numbers joined by one number, which take about 60 bytes each.
BROADCAST_NUMBER_LIMIT = 4_000_000

# Codes that a lookup map may hold.
CODE_LIMIT = 10_000


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` in bytes (no job is run)."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return BROADCAST_BYTE_LIMIT + 1


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads no more than limit + 1."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT, max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, else unchanged."""
    if estimated_bytes(df) <= max_bytes or row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def conform_ids(
    df: DataFrame,
    lookup: DataFrame,
    columns: dict[str, str],
    lookup_key: str = "team_abbr",
    lookup_value: str = "team_id",
) -> DataFrame:
    """Translate codes: for each ``code column -> id column``, the id that the lookup gives.

    The lookup becomes one map, which a scalar subquery hands to the scan, so any
    number of code columns is translated in one projection without a join. That
    suits lists of codes; more than :data:`CODE_LIMIT` of them are an error. Unknown
    and NULL codes get a NULL id.
    """
    if not row_count_at_most(lookup, CODE_LIMIT):
        raise ValueError(f"more than {CODE_LIMIT} codes: join the table instead")
    entries = lookup.where(F.col(lookup_key).isNotNull()).groupBy(lookup_key).agg(F.min(lookup_value).alias("id"))
    codes = entries.agg(F.map_from_entries(F.collect_list(F.struct(lookup_key, "id")))).scalar()
    return df.withColumns({found: F.try_element_at(codes, F.col(code)) for code, found in columns.items()})
