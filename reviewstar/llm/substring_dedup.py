"""Removes passages that stand more than once in a corpus, found by level-wise doubling.

A window of n consecutive words can only be repeated if the shorter windows in it are. So short windows
are counted first. Those that occur again are extended to twice their length and counted anew, and so on
until the full length is reached or no candidates survive. Candidates are counted, never compared pair
by pair.

Below the full length not even all windows need counting. At each level a full window is represented by
the window of that level's length in it that has the smallest hash. Equal full windows have equal
representatives, so none is lost, and at the first level about one position in ten is left to shuffle.

Words are runs of anything but ASCII white space, compared as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.llm.storage import stored, text_key
from reviewstar.llm.words import NOT_SPACE, Words, range_hashes, slices, split_words

_LONGS = pa.list_(pa.int64())
_WHOLE = pa.struct([("n_words", pa.int64()), ("sha256", pa.string()), ("windows", _LONGS)])
WHOLE = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("sha256", T.StringType()), T.StructField("windows", T.ArrayType(T.LongType())),
])
_KEPT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])
KEPT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType()),
])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


class Windows:
    """Windows of ``length`` words of the texts of one slice, or those whose first words are ``full``.

    Each is represented by the ``part`` consecutive words in it that have the smallest hash.
    """

    def __init__(self, words: Words, length: int, part: int, hashes: np.ndarray | None = None, full: np.ndarray | None = None):
        self.words, self.length = words, length
        self.hashes = words.hashes() if hashes is None else hashes
        self.full = words.windows(length) if full is None else full
        parts = words.windows(part)
        n = len(self.hashes)
        self.part_hash = np.full(n, ~np.uint64(0))
        self.part_hash[parts] = range_hashes(self.hashes, parts, parts + part)
        inside = length - part + 1  # parts in a window
        self.smallest = np.zeros(n, np.uint64)
        if len(self.full):
            self.smallest[self.full] = _sliding(self.part_hash, inside, np.minimum)[self.full]
        # A part represents some window if it is the smallest in one that it lies in.
        around = np.concatenate([np.zeros(inside - 1, np.uint64), self.smallest])
        reached = _sliding(around, inside, np.maximum) if n else self.smallest
        self.chosen = np.flatnonzero((reached == self.part_hash) & (reached > 0))

    def representatives(self) -> list[np.ndarray]:
        """For each text the hashes of the parts that represent windows, those in two places or more twice."""
        hashes = self.part_hash[self.chosen]
        cuts = np.searchsorted(self.chosen, self.words.first)
        out = []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            once, count = np.unique(hashes[a:b], return_counts=True)
            out.append(np.concatenate([once, once[count > 1]]).view(np.int64))
        return out

    def repeated(self, sets: pa.Array) -> np.ndarray:
        """First words of the windows whose representative is in the set of their text."""
        cuts = np.searchsorted(self.full, self.words.first)
        found = np.zeros(len(self.full), bool)
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if b > a and sets[i].is_valid:
                known = sets[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                found[a:b] = np.isin(self.smallest[self.full[a:b]], known)
        return self.full[found]

    def extended(self, sets: pa.Array, part: int) -> Windows:
        """The repeated windows, represented by longer parts."""
        return Windows(self.words, self.length, part, self.hashes, self.repeated(sets))

    def covered(self, sets: pa.Array) -> np.ndarray:
        """Which words lie in a repeated window."""
        edge = np.zeros(len(self.hashes) + 1, np.int64)
        found = self.repeated(sets)
        edge[found] += 1
        edge[found + self.length] -= 1
        return np.cumsum(edge)[:-1] > 0


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _joined(words: Words, kept: np.ndarray) -> list[str]:
    """SHA-256 of each text's kept words, joined by one space."""
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if a == b:
            text = b""
        else:
            begin = words.start[a]
            text = words.data[begin : words.end[b - 1]].tobytes()
            text = b" ".join(w for w, k in zip(text.split(), kept[a:b]) if k) if not kept[a:b].all() else b" ".join(text.split())
        out.append(hashlib.sha256(text).hexdigest())
    return out


def _texts(batch: tuple[pa.Array, ...]) -> Iterator[tuple[pa.Array, ...]]:
    """The batch in slices of bounded text."""
    at = 0
    for column in slices(batch[0]):
        yield column, *(c.slice(at, len(column)) for c in batch[1:])
        at += len(column)


def _first_level(text: Column, length: int, part: int) -> Column:
    @F.arrow_udf(WHOLE)
    def whole(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], _WHOLE)]
        for (column,) in _texts((texts,)):
            words = split_words(column, NOT_SPACE)
            every = np.ones(len(words.start), bool)
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(words.first), pa.int64()), pa.array(_joined(words, every), pa.string()),
                _lists(Windows(words, length, part).representatives()),
            ], fields=list(_WHOLE)))
        return pa.concat_arrays(parts)

    return whole(text)


def _next_level(text: Column, repeated: Column, length: int, part: int, longer: int) -> Column:
    @F.arrow_udf(T.ArrayType(T.LongType()))
    def extended(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        parts = [pa.array([], _LONGS)]
        for column, sets in _texts((texts, repeated)):
            windows = Windows(split_words(column, NOT_SPACE), length, part)
            parts.append(_lists(windows.extended(sets, longer).representatives()))
        return pa.concat_arrays(parts)

    return extended(text, repeated)


def _removed(text: Column, repeated: Column, length: int) -> Column:
    @F.arrow_udf(KEPT)
    def kept(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        parts = [pa.array([], _KEPT)]
        for column, sets in _texts((texts, repeated)):
            words = split_words(column, NOT_SPACE)
            covered = Windows(words, length, length).covered(sets)
            removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64()), pa.array(_joined(words, ~covered), pa.string())],
                fields=list(_KEPT)))
        return pa.concat_arrays(parts)

    return kept(text, repeated)


def _repeated(texts: DataFrame) -> DataFrame:
    """For each ``key``, the hashes of its ``windows`` that occur twice or more in all texts.

    Counting needs one row a hash and task. Only then are the rows that carry keys joined, and an
    adaptive join splits those of a window that very many texts share.
    """
    again = texts.select(F.explode("windows").alias("hash")).groupBy("hash").count().where("count > 1").select("hash")
    rows = texts.select("key", F.explode(F.array_distinct("windows")).alias("hash"))
    return rows.join(again, "hash").groupBy("key").agg(F.collect_set("hash").alias("repeated"))


def remove_repeated_passages(
    documents: DataFrame, length: int = 35, shortest: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept_sha256``.

    A word is removed if it lies in a window of ``length`` words that also starts anywhere else, in
    the same document or another; windows are judged on the texts as they came. ``kept_sha256`` is the
    digest of the other words, joined by one space. ``shortest`` is the least length to begin the doubling
    at; it changes the work, not the result. A null text has no words. Repeated rows stay and
    are copies of each other; other columns are left out.
    """
    parts = [length]
    while parts[0] >= 2 * max(shortest, 1):
        parts.insert(0, -(-parts[0] // 2))
    texts = documents.select(documents[id_col].alias("id"), text_key(documents[text_col]).alias("key"), documents[text_col].alias("text"))
    whole = texts.select("id", "key", _first_level(F.col("text"), length, parts[0]).alias("whole"))
    first = stored(whole.select("id", "key", "whole.*"))

    # From here on one copy stands for all: the words of a text with copies are all removed, and to
    # other texts one copy is as good a witness as many.
    counted, left = first, texts.dropDuplicates(["key"]).select("key", "text")
    for part, longer in pairwise(parts):
        extended = left.join(_repeated(counted), "key").select(
            "key", "text", _next_level(F.col("text"), F.col("repeated"), length, part, longer).alias("windows"))
        counted = stored(extended.where(F.size("windows") > 0))
        left = counted.select("key", "text")
        if counted.isEmpty():
            break
    cut = left.join(_repeated(counted), "key").select("key", _removed(F.col("text"), F.col("repeated"), length).alias("kept")).select("key", "kept.*")

    # Stored, so that the join below is free to split the rows of a text with very many copies.
    copies = stored(first.where(F.col("n_words") >= length).groupBy("key", "sha256").count().where("count > 1")
                    .select("key", "sha256", F.lit(True).alias("copied")))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return first.join(copies, ["key", "sha256"], "left").join(stored(cut), ["key", "n_words"], "left").select(
        F.col("id").alias(id_col), "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), nothing).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))
