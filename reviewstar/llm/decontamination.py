"""Finds benchmark passages in training texts with a prefix-filtered join of word shingles.

Every item is cut into windows of consecutive words, and a text is contaminated where all of a
window's shingles stand in place. Shingles are ordered by how rare they are in the corpus; since a
match needs all of a window's shingles, its rarest one alone is a sufficient prefix to join on. The
shingle's place in the window then bounds where the window can begin and end in the text, and the
words themselves decide.

The benchmark is cut into blocks of bounded size, and each block goes once over all texts, so what a
task holds does not grow with the benchmark.

Words are runs of letters, digits and non-ASCII characters after A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.llm.storage import shipped, text_key
from reviewstar.llm.words import LETTER_DIGIT, Words, range_hashes, slices, split_words

SHINGLE_WORDS = 3
BLOCK_BYTES = 8_000_000

_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(_SPAN)),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_MATCHES = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def _shingles(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` words."""
    at = words.windows(length)
    return at, range_hashes(hashes, at, at + length)


class Lookup:
    """Finds which of many hashes belong to a small sorted set."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes`` whose value is one of the keys."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        at = np.searchsorted(self.keys, hashes[maybe])
        at[at == len(self.keys)] = 0
        return maybe[self.keys[at] == hashes[maybe]] if len(self.keys) else maybe[:0]


class WindowIndex:
    """The windows of a block of items, by their rarest shingle."""

    def __init__(self, item_ids: list[str], texts: list[str], window: int):
        self.items = np.array(item_ids, object)
        self.words = split_words(pa.array(texts, pa.string()), LETTER_DIGIT, lower=True)
        self.hashes = self.words.hashes()
        self.item_of_word = self.words.text_of_word()
        size = np.diff(self.words.first)
        first = self.words.windows(window)
        short = np.flatnonzero((size > 0) & (size < window))
        self.start = np.concatenate([first, self.words.first[:-1][short]])
        self.length = np.concatenate([np.full(len(first), window), size[short]])
        # Items often share wording, such as an instruction: equal windows are kept once, with all their items.
        content = range_hashes(self.hashes, self.start, self.start + self.length)
        _, distinct, same = np.unique(content, return_index=True, return_inverse=True)
        items = self.item_of_word[self.start]
        order = np.lexsort((items, same))
        self.items_of = np.split(items[order], np.flatnonzero(np.diff(same[order])) + 1)
        self.start, self.length = self.start[distinct], self.length[distinct]
        # Windows of fewer words than a shingle are one shingle themselves.
        self.shingle = np.minimum(self.length, SHINGLE_WORDS)
        self.shingles = {int(k): _shingles(self.words, self.hashes, int(k)) for k in np.unique(self.shingle)}
        self.offset = np.zeros(len(self.start), np.int64)
        self.joined: dict[int, tuple[Lookup, np.ndarray, np.ndarray]] = {}

    def order_by_rarity(self, counts: dict[int, int]) -> None:
        """Choose each window's rarest shingle by the corpus counts of shingle hashes."""
        for k, (at, hashes) in self.shingles.items():
            rarity = np.zeros(len(self.hashes), np.int64)
            rarity[at] = [counts.get(h, 0) for h in hashes.tolist()]
            value = np.zeros(len(self.hashes), np.uint64)
            value[at] = hashes
            of_size = self.shingle == k
            for length in np.unique(self.length[of_size]):
                rows = np.flatnonzero(of_size & (self.length == length))
                places = self.start[rows, None] + np.arange(length - k + 1)
                self.offset[rows] = np.argmin(rarity[places], axis=1)
            rows = np.flatnonzero(of_size)
            prefix = value[self.start[rows] + self.offset[rows]]
            order = np.argsort(prefix, kind="stable")
            self.joined[k] = Lookup(np.unique(prefix)), prefix[order], rows[order]

    def match(self, texts: Words) -> Iterator[tuple[int, int, int]]:
        """First word, end and number of every window that stands in one of the texts."""
        hashes = texts.hashes()
        text = texts.text_of_word()
        for k, (lookup, prefixes, windows) in self.joined.items():
            at, found = _shingles(texts, hashes, k)
            hits = lookup.find(found)
            low, high = (np.searchsorted(prefixes, found[hits], side) for side in ("left", "right"))
            # One row for each pair of a shingle in the texts and a window that it may belong to.
            pair = np.repeat(np.arange(len(hits)), high - low)
            window = windows[np.arange(len(pair)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[pair]]
            place = at[hits[pair]]
            start = place - self.offset[window]
            end = start + self.length[window]
            fits = (start >= texts.first[text[place]]) & (end <= texts.first[text[place] + 1])
            for s, e, w in zip(start[fits].tolist(), end[fits].tolist(), window[fits].tolist()):
                begin = int(self.start[w])
                if np.array_equal(hashes[s:e], self.hashes[begin : begin + e - s]) and all(
                    _word(texts, s + i) == _word(self.words, begin + i) for i in range(e - s)
                ):
                    yield s, e, w

    def matches(self, column: pa.Array) -> list[dict]:
        """For each text of a slice its word count, merged spans of matched words, and matched items."""
        texts = split_words(column, LETTER_DIGIT, lower=True)
        found: dict[int, tuple[list[tuple[int, int]], set[int]]] = {}
        for start, end, window in self.match(texts):
            text = int(np.searchsorted(texts.first, start, "right")) - 1
            spans, windows = found.setdefault(text, ([], set()))
            spans.append((start - int(texts.first[text]), end - int(texts.first[text])))
            windows.add(window)
        out = [{"n_words": n, "spans": [], "items": []} for n in np.diff(texts.first).tolist()]
        for text, (spans, windows) in found.items():
            merged: list[dict[str, int]] = []
            for start, end in sorted(spans):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            items = np.unique(np.concatenate([self.items_of[w] for w in windows]))
            out[text] |= {"spans": merged, "items": sorted(set(self.items[items]))}
        return out


def _word(words: Words, i: int) -> bytes:
    return words.data[words.start[i] : words.end[i]].tobytes()


def _corpus_counts(documents: DataFrame, text_col: str, index: WindowIndex) -> dict[int, int]:
    """How often each shingle of the index stands in the documents."""
    keys = shipped(documents.sparkSession, {k: Lookup(np.unique(hashes)) for k, (_, hashes) in index.shingles.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = keys()
        totals: dict[int, int] = {}
        for batch in batches:
            for column in slices(batch.column(0)):
                words = split_words(column, LETTER_DIGIT, lower=True)
                hashes = words.hashes()
                for k, lookup in lookups.items():
                    _, found = _shingles(words, hashes, k)
                    for h, n in zip(*(x.tolist() for x in np.unique(found[lookup.find(found)], return_counts=True))):
                        totals[h] = totals.get(h, 0) + n
        hashes = np.array(list(totals), np.uint64).view(np.int64)
        yield pa.record_batch({"hash": hashes, "n": np.array(list(totals.values()), np.int64)})

    counted = documents.select(text_col).mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    return {row["hash"] % (1 << 64): row["n"] for row in counted.collect()}  # at most the shingles of one block


def _matchers(documents: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str,
              window: int, block_bytes: int) -> Iterator[Callable[[str], Column]]:
    """For each block of the benchmark, a function from a text column to a column of ``MATCHES``."""
    items = benchmark.select(F.coalesce(benchmark[item_col].cast("string"), F.lit("")).alias("item"),
                             F.coalesce(benchmark[item_text_col], F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        index = WindowIndex([r["item"] for r in rows], [r["text"] for r in rows], window)
        index.order_by_rarity(_corpus_counts(documents, text_col, index))
        yield _matcher(shipped(documents.sparkSession, index))


def _matcher(index: Callable[[], WindowIndex]) -> Callable[[str], Column]:
    @F.arrow_udf(MATCHES)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = index()
        for texts in batches:
            yield pa.array([m for column in slices(texts) for m in block.matches(column)], _MATCHES)

    return match


def _merge_blocks(found: DataFrame, id_col: str, blocks: int) -> DataFrame:
    """One row per document from one per document and block; equal documents stay as many as they were."""

    def join_spans(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last.start.alias("start"), F.greatest(last.end, span.end).alias("end"))
        return (F.when(F.coalesce(span.start <= last.end, F.lit(False)), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(span))))

    spans = F.array_sort(F.flatten(F.collect_list("found.spans")))
    gathered = found.groupBy(id_col, "text_key").agg(
        F.max("found.n_words").alias("n_words"),
        F.aggregate(spans, F.array().cast(T.ArrayType(_SPAN)), join_spans).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.items")))).alias("items"),
        (F.count("*") / blocks).cast("int").alias("copies"),
    )
    return gathered.withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("copies")


def find_benchmark_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document: id, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the merged ranges of words (from 0, end exclusive) that some window of an item
    covers, ``items`` the sorted ids, as strings, of the items with such windows. An item of fewer
    than ``window`` words is one window; one without words matches nothing, as does a null text or
    an empty benchmark. Items with the same id count as one. Repeated documents stay, and other
    columns are left out.
    """
    matchers = list(_matchers(documents, text_col, benchmark, item_col, item_text_col, window, block_bytes))
    keys = documents[id_col], text_key(documents[text_col]).alias("text_key")
    found = reduce(DataFrame.unionAll, (documents.select(*keys, match(text_col).alias("found")) for match in matchers))
    return found.select(id_col, "text_key", "found.*") if len(matchers) == 1 else _merge_blocks(found, id_col, len(matchers))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The documents in which no window of an item stands, with all their columns; a null text has none."""
    clean = documents
    for match in _matchers(documents, text_col, benchmark, item_col, item_text_col, window, block_bytes):
        clean = clean.where(F.size(match(text_col).getField("items")) == 0)
    return clean
