"""Surrogate keys drawn from a sequence that continues across loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.sources.tables import shared_root


def assign_keys(members: DataFrame, order: Sequence[str], key: str, first: int, step: int) -> DataFrame:
    """Give each distinct member ``first + step * (r - 1)``, r its rank in ascending code-point order.

    Keys are gap-free and depend only on the member values, so a repeated load assigns the same
    keys. String ordering in Spark compares UTF-8 bytes, which is code-point order. Members are cut
    into ranges; each range is numbered on its own, after the members of the ranges before it.
    """
    shared_root(members.sparkSession)  # makes sure a checkpoint folder is set
    ordered = [F.col(c).asc_nulls_first() for c in order]
    # Fixed in a checkpoint, so that counting and numbering see the same ranges.
    ranges = members.repartitionByRange(*ordered).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("_range").count()
    before = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = sizes.select("_range", before.alias("_before"))  # one row a range
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*ordered))
    numbered = ranges.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(key, (F.lit(first) + F.lit(step) * (rank - 1)).cast("long")).drop("_range", "_before")


def next_first_key(existing: DataFrame, key: str, first: int, step: int) -> int:
    """First key of the next load: largest stored key plus the step, or ``first`` if none."""
    top = existing.agg(F.max(key)).first()[0]
    return first if top is None else int(top) + step
