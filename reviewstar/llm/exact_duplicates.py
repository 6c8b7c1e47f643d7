"""Exact copies among texts, found with an extendible-hash index.

The first bits of a text's hash are its place in a directory, which names the bucket that the text belongs
to (Fagin et al., "Extendible Hashing", 1979). There is one bucket at first. While one holds more text than
a task should read, the directory doubles and each such bucket is split in two. Owner tasks then get
neighbouring buckets, that is a range of hashes each, and chain the texts of a hash: a text joins the entry
that it equals byte by byte, or becomes a new one. The index of all entries is a table in the shared folder.

Copies are combined before they are sent to their owner, so one text may make up much of the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewstar.llm.storage import stored
from reviewstar.operators.joins import lookup_join

# Bytes of text that a bucket may hold before it is split.
BUCKET_BYTES = 64 << 20
# The directory doubles this often at most.
MOST_DOUBLINGS = 20

ENTRIES = "key bigint, text binary, keep_id bigint, group_size bigint, text_sha256 string"


def text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def grow_directory(held: np.ndarray, capacity: float) -> np.ndarray:
    """The bucket of each slot, once no bucket that can be split holds more than ``capacity``.

    ``held`` has the weight of each slot of the largest directory, a power of two. Buckets are named by
    their first slot.
    """
    buckets = np.zeros(1, np.int64)
    while True:
        overfull = np.bincount(buckets, held.reshape(len(buckets), -1).sum(axis=1))[buckets] > capacity
        if len(buckets) == len(held) or not overfull.any():
            return buckets
        buckets = np.repeat(2 * buckets, 2)
        buckets[1::2] += overfull


def _owners(rows: DataFrame, tasks: int) -> np.ndarray:
    """The task that owns each slot of the directory: neighbouring buckets with about equal shares of the text."""
    texts = rows.groupBy("key").agg(F.max("size").alias("size"))
    slot = F.shiftrightunsigned("key", 64 - MOST_DOUBLINGS)
    sizes = texts.groupBy(slot.alias("slot")).agg(F.sum("size").alias("size")).toArrow()  # a row for each slot at most
    held = np.zeros(1 << MOST_DOUBLINGS)
    held[sizes["slot"].to_numpy()] = sizes["size"].to_numpy()
    buckets = grow_directory(held, min(BUCKET_BYTES, held.sum() / tasks))
    load = np.bincount(buckets, held.reshape(len(buckets), -1).sum(axis=1), len(buckets))
    before = np.cumsum(load) - load
    return np.minimum(before[buckets] * tasks / max(1, held.sum()), tasks - 1).astype(np.int32)


def _combined(owner: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text of a batch once, with its owner."""
    shift = np.uint64(65 - len(owner).bit_length())
    for batch in batches:
        every = pc.CountOptions(mode="all")
        each = pa.table(batch).group_by(["key", "text"]).aggregate([("id", "max"), ("id", "count", every)]).combine_chunks()
        slot = each["key"].to_numpy().view(np.uint64) >> shift if len(owner) > 1 else np.zeros(len(each), np.int64)
        yield from pa.table({
            "owner": owner[slot.astype(np.int64)], "key": each["key"], "text": each["text"], "id": each["id_max"], "n": each["id_count"]}).to_batches()


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the texts that an owner has, which come ordered by hash."""

    def entries(key: int | None, linked: list[list]) -> list[dict]:
        return [{
            "key": key, "text": text if len(linked) > 1 else None, "keep_id": keep, "group_size": n,
            "text_sha256": hashlib.sha256(text).hexdigest()} for text, keep, n in linked]

    schema = pa.schema([("key", pa.int64()), ("text", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("text_sha256", pa.string())])
    key, linked = None, []
    for batch in chain(batches, [None]):
        done = []
        for new, text, keep, n in zip(*(column.to_pylist() for column in batch.columns)) if batch is not None else [(None, None, None, 0)]:
            if new != key or batch is None:
                done += entries(key, linked)
                key, linked = new, []
            same = next((entry for entry in linked if entry[0] == text), None)
            if same is None:
                linked.append([text, keep, n])
            else:
                same[1:] = max((x for x in (same[1], keep) if x is not None), default=None), same[2] + n
        yield pa.RecordBatch.from_pylist(done, schema)


def find_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are copies if they are equal byte by byte; a null text counts as empty. Of a group of copies the row
    with the largest id is kept, named by ``keep_id``; a null id comes last, and of several rows with that id
    one is kept. Ids are whole numbers. Repeated rows stay and other columns are left out.
    """
    text = F.coalesce(documents[text_col], F.lit(""))
    rows = documents.select(documents[id_col].cast("long").alias("id"), text_hash(text).alias("key"), text.cast("binary").alias("text"))
    listed = stored(rows.groupBy("key", "id").agg(F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size")))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owner = _owners(listed, tasks)
    sent = rows.mapInArrow(lambda batches: _combined(owner, batches), "owner int, key bigint, text binary, id bigint, n bigint")
    owned = sent.repartitionById(tasks, "owner").sortWithinPartitions("key").select("key", "text", "id", "n")
    index = stored(owned.mapInArrow(_chained, ENTRIES))

    collided = index.where(F.col("text").isNotNull())
    if collided.isEmpty():
        found = listed.join(index.drop("text"), "key")
    else:  # these texts are told apart by their bytes once more
        shared = collided.select("key").distinct()
        again = lookup_join(rows, shared, "key", "left_semi").groupBy("key", "text", "id").agg(F.count("*").alias("n"))
        told = again.join(collided, ["key", "text"]).drop("text")
        found = listed.drop("size").join(shared, "key", "left_anti").join(index.drop("text"), "key").unionByName(told)
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).select(
        F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "text_sha256")
