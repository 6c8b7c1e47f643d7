"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup table (in rows) that is shipped whole to every task. Dimension members and
# query terms stay far below it; anything larger is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def small_enough(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; counts at most ``limit + 1`` of them."""
    return df.limit(limit + 1).count() <= limit


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting the lookup only after its size is proven.

    Beyond the limit the join is left to the planner (sort-merge with adaptive skew handling).
    """
    side = F.broadcast(small) if small_enough(small, limit) else small
    return big.join(side, on, how)
