"""Compresses vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and each position has a codebook of its own (product quantization;
Jegou, Douze and Schmid, 2011). The codebooks are learned by Lloyd's rounds over all vectors. A part
lives with the owner of its position, entry and salt, and owners update their entries from the parts that
live with them. When a round gives a part another entry, it moves to the new owner in the next shuffle; all
others stay where they are. The salt spreads an entry that many parts share over several owners.

Components are whole numbers throughout, so the codebooks don't depend on the order of rows or tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.rdd import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.llm.vectors import products, whole_vectors
from reviewstar.llm.words import mix

SCALE = 1024
# Parts that are compared with a codebook in one go.
BLOCK = 1 << 14

CODE = T.StructType([T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])


@dataclass(frozen=True)
class Owners:
    """Tells which partition owns the parts of a position, entry and salt."""

    partitions: int

    def of(self, members: np.ndarray) -> np.ndarray:
        salts = max(1, self.partitions // 4)
        place = members["position"].astype(np.uint64) << np.uint64(32) | members["entry"].astype(np.uint64)
        salt = mix(members["id"].astype(np.uint64)) % np.uint64(salts)
        return (mix(mix(place) + salt) % np.uint64(self.partitions)).astype(np.int64)

    def deal(self, members: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The members by owner."""
        owner = self.of(members)
        order = np.argsort(owner, kind="stable")
        cuts = np.flatnonzero(np.diff(owner[order])) + 1
        for group in np.split(order, cuts) if len(order) else ():
            yield int(owner[group[0]]), members[group]


def _partition(owner: int) -> int:
    return owner


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the number of the nearest entry, the lower on ties, and the squared distance."""
    entries, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    squares = (codebook**2).sum(axis=1)
    for at in range(0, len(parts), BLOCK):
        some = parts[at : at + BLOCK].astype(np.int64)
        distance = squares - 2 * products(some, codebook)
        entries[at : at + BLOCK] = chosen = distance.argmin(axis=1)
        errors[at : at + BLOCK] = np.take_along_axis(distance, chosen[:, None], 1)[:, 0] + (some**2).sum(axis=1)
    return entries, errors


def assign(members: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The members with the entries that are nearest to them now."""
    members = members.copy()
    for position, codebook in enumerate(codebooks):
        here = members["position"] == position
        members["entry"][here] = nearest(members["part"][here], codebook)[0]
    return members


def _sums(members: np.ndarray) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Count and sum of the parts of each position and entry."""
    order = np.lexsort((members["entry"], members["position"]))
    members = members[order]
    new = np.flatnonzero(np.diff(members["position"]) | np.diff(members["entry"])) + 1
    for group in np.split(members, new):
        yield (int(group["position"][0]), int(group["entry"][0])), np.array([len(group), *group["part"].sum(axis=0, dtype=np.int64)])


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def learn_codebooks(vectors: DataFrame, length: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """The codebooks by part, entry and component, from all ``vectors`` (columns ``id`` and ``vector``).

    They start as the parts of the vectors with the smallest ids and have fewer entries if there are fewer
    vectors. An entry that is nearest to no part stays as it is.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()  # as many rows as a codebook has
    codebooks = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    width = length // parts
    kind = np.dtype([("id", "<i8"), ("position", "<i4"), ("entry", "<i4"), ("part", "<i4", (width,))])
    owners = Owners(int(spark.conf.get("spark.sql.shuffle.partitions")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = np.zeros((batch.num_rows, parts), kind)
            members["id"] = batch["id"].fill_null(0).to_numpy(zero_copy_only=False)[:, None]
            members["position"] = np.arange(parts)
            members["part"] = _matrix(batch["vector"], length).reshape(-1, parts, width)
            dealt = list(owners.deal(assign(members.ravel(), codebooks)))
            yield pa.record_batch({"owner": pa.array([o for o, _ in dealt], pa.int64()), "members": pa.array([m.tobytes() for _, m in dealt], pa.binary())})

    placed = vectors.mapInArrow(cut, "owner bigint, members binary").rdd
    members = placed.map(lambda row: (row[0], np.frombuffer(row[1], kind))).partitionBy(owners.partitions, _partition)
    for left in reversed(range(rounds)):
        totals = members.flatMap(lambda owned: _sums(owned[1])).reduceByKey(add).collect()  # a row for each entry
        codebooks = codebooks.copy()
        for (position, entry), total in totals:
            codebooks[position, entry] = total[1:] // total[0]
        if left:
            members = _migrated(members, codebooks, owners)
    return codebooks


def _migrated(members: RDD, codebooks: np.ndarray, owners: Owners) -> RDD:
    """Members with their new entries: at a new owner if that changed, else where they were."""
    # Kept on the executors for the two uses below; a lost part is computed anew from the shuffle before.
    assigned = members.mapPartitions(lambda owned: ((o, assign(m, codebooks)) for o, m in owned), preservesPartitioning=True).persist()

    def staying(owned: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
        for owner, some in owned:
            if len(stay := some[owners.of(some) == owner]):
                yield owner, stay

    leaving = assigned.flatMap(lambda owned: owners.deal(owned[1][owners.of(owned[1]) != owned[0]]))
    return assigned.mapPartitions(staying, preservesPartitioning=True).union(leaving.partitionBy(owners.partitions, _partition))


def compress_vectors(
    rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """The rows that have a usable vector, with ``code`` and ``error`` added, and the learned codebooks.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance between the vector
    and what its code stands for, in units of 1/1024. Components are rounded down to whole units first.
    Rows whose vector is unusable (see :func:`whole_vectors`) are left out; repeated rows stay and count as
    often as they occur. Without any vector the result is empty. The length must be a multiple of ``parts``.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook holds 256 entries at most")
    usable, vector, length = whole_vectors(rows, SCALE, id_col, vector_col)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    if length == 0:
        codebooks = np.zeros((parts, 0, 0), np.int64)
    else:
        codebooks = learn_codebooks(usable.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")), length, parts, entries, rounds)

    @F.arrow_udf(CODE)
    def encode(vectors: pa.Array) -> pa.Array:
        cut = np.split(_matrix(vectors, length), parts, axis=1)
        found = [nearest(part, codebook) for part, codebook in zip(cut, codebooks)]
        digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([code.tobytes().hex() for code in digits], pa.string()), pa.array(sum(e for _, e in found), pa.int64())], ["code", "error"])

    coded = usable.withColumn("coded", encode(vector))
    return coded.withColumns({"code": F.col("coded.code"), "error": F.col("coded.error")}).drop("coded"), codebooks
