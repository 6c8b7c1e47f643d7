"""SQL ``NOT IN`` with three-valued logic, as anti-joins that scale.

A planner turns a multi-column ``NOT IN`` into a nested-loop join; these operators split the rows
by which of their values are NULL and use equi anti-joins for each part instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in_values(left: DataFrame, column: str, right: DataFrame, right_column: str | None = None) -> DataFrame:
    """Rows of ``left`` where ``column NOT IN (SELECT right_column FROM right)`` is true.

    An empty right side keeps every row, NULLs included. Otherwise a NULL value never passes, and
    a NULL on the right side makes nothing pass.
    """
    rc = right_column or column
    stats = right.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(rc).isNull()).alias("nulls")).first()
    if stats["n"] == 0:
        return left
    if stats["nulls"] > 0:
        return left.limit(0)
    values = right.select(F.col(rc).alias(column)).distinct()
    return left.where(F.col(column).isNotNull()).join(values, column, "left_anti")


def not_in_pairs(left: DataFrame, cols: tuple[str, str], right: DataFrame, right_cols: tuple[str, str] | None = None) -> DataFrame:
    """Rows of ``left`` where ``(a, b) NOT IN (SELECT x, y FROM right)`` is true.

    The right side must hold no NULLs (dimension members never do). A row passes when, for every
    member, a is non-NULL and differs from x, or b is non-NULL and differs from y. So ``(a, NULL)``
    passes only when no member has first value a, and ``(NULL, NULL)`` only when right is empty.
    """
    a, b = cols
    x, y = right_cols or cols
    members = right.select(F.col(x).alias(a), F.col(y).alias(b))
    if members.limit(1).count() == 0:
        return left
    both = left.where(F.col(a).isNotNull() & F.col(b).isNotNull()).join(members.distinct(), [a, b], "left_anti")
    only_a = left.where(F.col(a).isNotNull() & F.col(b).isNull()).join(members.select(a).distinct(), [a], "left_anti")
    only_b = left.where(F.col(a).isNull() & F.col(b).isNotNull()).join(members.select(b).distinct(), [b], "left_anti")
    return reduce(DataFrame.unionByName, [both, only_a, only_b])
