"""Near-duplicate texts by SimHash, with pigeonring filtering of the candidates.

A fingerprint has a bit for each of 64 positions: whether most hashes of the text's word shingles
have it set (Charikar, 2002). Two texts are linked if their fingerprints differ in few bits, and
linked texts form groups.

To find such fingerprints, their bits are cut into a ring of one segment more than bits may differ.
If the whole ring differs in at most k bits, then some chain of consecutive segments exists whose
first segment, first two segments and so on each stay within their share of k (Qin and Xiao,
"Pigeonring", 2018). The first segment's share is no difference and that of the first two is one, so
the first segment and one half of the second are equal: that is what fingerprints are joined on. The
rest of the chain prunes what the join finds before all bits are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.llm.components import connected_components
from reviewstar.llm.storage import stored, unused

HASH_SEED = 42
# Fingerprints that are compared with each other in one go; larger buckets are cut into such blocks.
BLOCK = 4096


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's words, A-Z lower-cased; 0 for a text without words.

    Words are runs of anything but ASCII white space. A text of fewer words than a shingle is one.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(start[:n].tolist(), end[-n:].tolist())), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``text_fingerprint`` as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf(T.LongType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t.as_py() or "", shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text)


class Ring:
    """The segments that fingerprints are compared by when at most ``max_bits`` may differ."""

    def __init__(self, max_bits: int):
        self.max_bits = max_bits
        self.size = max_bits + 1
        self.cuts = [64 * i // self.size for i in range(self.size + 1)]

    def keys(self, prints: Column) -> Column:
        """For every segment two keys: its bits with either half of the next segment's."""

        def bits(low: int, high: int) -> Column:
            return F.shiftrightunsigned(prints, low).bitwiseAND(F.lit((1 << (high - low)) - 1))

        keys = []
        for i in range(self.size):
            low, high = self.cuts[(i + 1) % self.size], self.cuts[(i + 1) % self.size + 1]
            middle = (low + high) // 2
            for half, (a, b) in enumerate(((low, middle), (middle, high))):
                tag = F.lit((2 * i + half) << 50)
                keys.append(tag + F.shiftleft(bits(self.cuts[i], self.cuts[i + 1]), b - a) + bits(a, b))
        return F.array(*keys)

    def near(self, one: np.uint64, others: np.ndarray, begin: int) -> np.ndarray:
        """Places of the others that a chain from segment ``begin`` links to ``one``."""
        differing = others ^ one
        kept = np.arange(len(others))
        total = np.zeros(len(others), np.uint8)
        for links in range(1, self.size + 1):  # the chain of all segments counts all bits
            i = (begin + links - 1) % self.size
            mask = np.uint64(((1 << (self.cuts[i + 1] - self.cuts[i])) - 1) << self.cuts[i])
            total = total + np.bitwise_count(differing & mask)
            within = total <= links * self.max_bits // self.size
            differing, kept, total = differing[within], kept[within], total[within]
        return kept

    def groups(self, prints: np.ndarray, begin: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
        """Fingerprints that reach each other, as one of them and the others."""
        while len(prints) > 1:
            first, prints = prints[0], prints[1:]
            reached, waiting = [], [first]
            while waiting and len(prints):
                found = self.near(waiting.pop(), prints, begin)
                if len(found):
                    waiting.extend(prints[found])
                    reached.append(prints[found])
                    prints = np.delete(prints, found)
            if reached:
                yield first, np.concatenate(reached)


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Enough links between distinct fingerprints to connect all that differ in ``max_bits`` or fewer."""
    ring = Ring(max_bits)
    keyed = prints.select("fingerprint", F.explode(ring.keys(F.col("fingerprint"))).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    # A bucket of several blocks is compared block by block, each pair of blocks in a group of its own.
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    buckets = (
        keyed.join(shared, "key").withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "fingerprint")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((4, 0), np.int64)
        for batch in (*batches, None):
            if batch is not None:
                rest = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            new = np.flatnonzero((rest[:3, 1:] != rest[:3, :-1]).any(axis=0)) + 1
            ends = new.tolist() + ([rest.shape[1]] if batch is None else [])  # the last group may go on
            a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            begin = 0
            for end in ends:
                if end - begin > 1:
                    for one, others in ring.groups(rest[3, begin:end].view(np.uint64), int(rest[0, begin] >> 51)):
                        a.append(np.full(len(others), one))
                        b.append(others)
                begin = end
            rest = rest[:, begin:]
            yield pa.record_batch({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    return buckets.mapInArrow(link, "a bigint, b bigint")


def _grouped(documents: DataFrame, shingle_words: int, max_bits: int, keys: dict[str, Column], text_col: str) -> DataFrame:
    """``keys`` (``id`` among them) of every document with ``fingerprint``, ``root`` and ``group_id``.

    ``root`` is the same for all documents of a group and no others.
    """
    prints = fingerprint(documents[text_col], shingle_words).alias("fingerprint")
    printed = stored(documents.select(*(column.alias(name) for name, column in keys.items()), prints))
    distinct = printed.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    if max_bits:
        roots = connected_components(_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
        rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    else:
        rooted = distinct.withColumn("root", F.col("fingerprint"))
    rooted = stored(rooted)
    groups = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("group_id")), "root")
    return printed.join(groups.select("fingerprint", "root", "group_id"), "fingerprint")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hexadecimal digits) and ``group_id``.

    ``group_id`` is the smallest id among all documents that can be reached over links of at most
    ``max_bits`` differing bits, the document itself included. Texts without words have the
    fingerprint 0 and are linked like any other. A null id is never the smallest; a group of nothing
    else has a null ``group_id``. Repeated rows stay, and other columns are left out.
    """
    return _grouped(documents, shingle_words, max_bits, {"id": documents[id_col]}, text_col).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "group_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    A null id comes after all others. Of rows with the same id and text one is kept.
    """
    text = F.coalesce(documents[text_col], F.lit(""))
    keys = dict(zip(unused(documents, "key", "check"), (F.xxhash64(documents[id_col], text), F.hash(documents[id_col], text))))
    grouped = _grouped(documents, shingle_words, max_bits, {"id": documents[id_col], **keys}, text_col)
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", *keys)).alias("first"))
    chosen = first.select(*(f"first.{k}" for k in keys))
    # Copies of a row are combined before they are shuffled.
    return documents.withColumns(keys).dropDuplicates(list(keys)).join(chosen, list(keys), "left_semi").drop(*keys)
