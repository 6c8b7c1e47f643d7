"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.sources.tables import shared_root


V = TypeVar("V")


def shipped(spark: SparkSession, value: V) -> Callable[[], V]:
    """Broadcast a value whose class the executors need not have installed; call the result to get it.

    Only for values of bounded size.
    """
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(pickled.value)


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and read back from a new Parquet table.

    The table outlives lost executors and cuts the lineage. It stays in the shared folder, like
    checkpoint files, until the cluster clears that folder.
    """
    path = f"{shared_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    return [next(n for k in range(len(taken) + 1) if (n := name + "_" * k) not in taken) for name in names]


def text_key(text: Column) -> Column:
    """With a document's id, tells rows apart whose id is null or repeated; equal rows stay equal."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
