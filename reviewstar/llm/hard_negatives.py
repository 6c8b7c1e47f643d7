"""Hard negatives: vectors of another label that are nearly as near to an anchor as its own kind.

Vectors lie in blocks along a Hilbert curve (Skilling, "Programming the Hilbert curve", 2004) within their
label, so a block holds vectors that are close to each other. Each block is a row of a Parquet table and
carries a zone map: the smallest and largest value of every component. Interval arithmetic on it bounds the
scores that an anchor can have with any vector of the block. An anchor asks for the first rows within some
window of scores; only blocks that can have such scores are read for it, and they are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from reviewstar.llm.storage import stored
from reviewstar.llm.vectors import products, whole_vectors
from reviewstar.operators.joins import lookup_join

SCALE = 256
# Vectors of a block, and anchors that are compared with a block in one go.
BLOCK = 1024
# Zone maps that anchors are held against in one go.
PAGE = 1024
# Bits of every component that the curve tells apart.
CURVE_BITS = 2
# Packs of anchors that are sent to every task; more are joined with a shuffle.
BROADCAST_PACKS = 32
# Packs of anchors whose hits a task collects before it hands them on.
OPEN_PACKS = 16
ANY_SCORE = 1 << 62

# A block of vectors, or a pack of anchors, with its zone map. The vectors stand one after another.
PACK = pa.schema([
    ("pack", pa.int64()), ("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("vectors", pa.list_(pa.int32())),
    ("low", pa.list_(pa.int32())), ("high", pa.list_(pa.int32())), ("first_label", pa.int64()), ("last_label", pa.int64())])
HITS = "anchor bigint, place int, id bigint, score bigint"


def curve_keys(vectors: np.ndarray, largest: int, bits: int = CURVE_BITS) -> list[bytes]:
    """Where the vectors lie on a Hilbert curve through the cube from ``-largest`` to ``largest``."""
    cells = (vectors.T.astype(np.int64) + largest) * (1 << bits) // (2 * largest + 1)
    for bit in reversed(range(1, bits)):  # turn every subcube the way the curve passes it
        below = (1 << bit) - 1
        for axis in cells:
            upper = axis >> bit & 1 == 1
            swapped = np.where(upper, 0, (cells[0] ^ axis) & below)
            cells[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for before, axis in zip(cells[:-1], cells[1:]):
        axis ^= before
    turned = np.zeros(cells.shape[1], np.int64)
    for bit in range(1, bits):
        turned ^= (cells[-1] >> bit & 1) * ((1 << bit) - 1)
    cells ^= turned
    planes = np.stack([cells >> bit & 1 for bit in reversed(range(bits))]).astype(np.uint8)
    return [key.tobytes() for key in np.packbits(planes.transpose(2, 0, 1).reshape(cells.shape[1], -1), axis=1)]


@dataclass
class Vectors:
    """The vectors of a block or pack, ordered by id."""

    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, row: dict[str, pa.Scalar]) -> Vectors:
        ids, labels, numbers = (row[c].values.to_numpy(zero_copy_only=False).astype(np.int64) for c in ("ids", "labels", "vectors"))
        return cls(ids, labels, numbers.reshape(len(ids), -1))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i] for name in batch.schema.names}


def _packed(vectors: DataFrame) -> DataFrame:
    """Vectors in packs of ``BLOCK`` along the curve within their label, each pack with its zone map."""

    def pack(name: int, ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        low, high = numbers.min(axis=0), numbers.max(axis=0)
        values = (name, ids[order], labels[order], numbers[order].ravel(), low, high, labels.min(), labels.max())
        return pa.record_batch([pa.array([value], field.type) for value, field in zip(values, PACK)], schema=PACK)

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, name = None, None
        for batch in chain(batches, [None]):  # after the last batch, what is left is a pack too
            if batch is not None and batch.num_rows:
                name = batch["place"][0].as_py() if name is None else name
                new = [batch["id"].to_numpy(), batch["label"].to_numpy(), batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)]
                waiting = [np.concatenate(both) for both in zip(waiting, new)] if waiting else new
            while waiting and len(waiting[0]) >= (BLOCK if batch is not None else 1):
                yield pack(name, *(column[:BLOCK] for column in waiting))
                waiting, name = [column[BLOCK:] for column in waiting], name + 1

    curve = vectors.repartitionByRange("label", "key", "id").sortWithinPartitions("label", "key", "id")
    return curve.select("id", "label", "vector", F.monotonically_increasing_id().alias("place")).mapInArrow(packs, from_arrow_schema(PACK))


def first_in_windows(blocks: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """For each anchor and window the ``count`` rows with the highest scores in it, ties by smaller id.

    ``anchors`` are packs with ``windows``: for each anchor its windows as ``low`` and ``high`` score, both
    included. Only rows with (or only those without) the anchor's label count, and never the anchor itself.
    Returns ``anchor``, ``place`` (the number of the window), ``id`` and ``score``.
    """
    size = max(1, -(-blocks.count() // PAGE))
    zones = F.struct("pack", "low", "high", "first_label", "last_label")
    pages = blocks.groupBy(F.pmod(F.xxhash64("pack"), F.lit(size)).alias("page")).agg(F.collect_list(zones).alias("zones"))
    paged = anchors.withColumnRenamed("pack", "asking").withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(size - 1)))).join(pages, "page")

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            asking, zones = Vectors.of(row), row["zones"].values
            bounds = [pc.struct_field(zones, c).flatten().to_numpy().reshape(len(zones), -1).astype(np.int64) for c in ("low", "high")]
            names, first, last = (pc.struct_field(zones, c).to_numpy() for c in ("pack", "first_label", "last_label"))
            up, down = np.maximum(asking.numbers, 0), np.minimum(asking.numbers, 0)
            least, most = (products(up, a) + products(down, b) for a, b in (bounds, bounds[::-1]))
            inside = (first <= asking.labels[:, None]) & (asking.labels[:, None] <= last)
            fits = inside if same_label else ~inside | (first != last)
            windows = _windows(row)
            met = np.zeros(fits.shape, bool)
            for low, high in windows.transpose(1, 2, 0):
                met |= (most >= low[:, None]) & (least <= high[:, None]) & (low <= high)[:, None]
            met &= fits
            read = np.flatnonzero(met.any(axis=0))
            yield pa.record_batch({
                "asking": pa.array(np.full(len(read), row["asking"].as_py()), pa.int64()), "pack": pa.array(names[read], pa.int64()),
                "rows": pa.array([np.flatnonzero(met[:, i]) for i in read], pa.list_(pa.int32()))})

    reads = paged.mapInArrow(chosen, "asking bigint, pack bigint, rows array<int>")
    payload = blocks.select("pack", *(F.col(c).alias(f"block_{c}") for c in ("ids", "labels", "vectors")))
    asked = anchors.select(F.col("pack").alias("asking"), "ids", "labels", "vectors", "windows")
    pairs = lookup_join(reads.join(payload, "pack"), asked, "asking", limit=BROADCAST_PACKS)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Hits] = {}
        for row in _rows(batches):
            name = row["asking"].as_py()
            if name not in found:
                if len(found) == OPEN_PACKS:
                    yield found.pop(next(iter(found))).batch()
                found[name] = Hits.none(Vectors.of(row), _windows(row), count)
            block = Vectors.of({c: row[f"block_{c}"] for c in ("ids", "labels", "vectors")})
            found[name].add(block, row["rows"].values.to_numpy(), same_label)
        for hits in found.values():
            yield hits.batch()

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return pairs.mapInArrow(best, HITS).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _windows(row: dict[str, pa.Scalar]) -> np.ndarray:
    """The windows of a pack by anchor, place and end."""
    return row["windows"].values.flatten(recursive=True).to_numpy().reshape(len(row["ids"]), -1, 2)


@dataclass
class Hits:
    """The best rows so far in each window of a pack of anchors; an id of -1 and the lowest score stand for none."""

    anchors: Vectors
    windows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def none(cls, anchors: Vectors, windows: np.ndarray, count: int) -> Hits:
        shape = (*windows.shape[:2], count)
        return cls(anchors, windows, np.full(shape, -1), np.full(shape, -ANY_SCORE - 1))

    def add(self, block: Vectors, rows: np.ndarray, same_label: bool) -> None:
        """Score a block for the anchors at ``rows`` and keep what is better than before."""
        count = self.ids.shape[2]
        scores = products(self.anchors.numbers[rows], block.numbers)
        same = self.anchors.labels[rows, None] == block.labels
        counts = (same if same_label else ~same) & (self.anchors.ids[rows, None] != block.ids)
        for place in range(self.windows.shape[1]):
            low, high = self.windows[rows, place].T[..., None]
            inside = np.where(counts & (scores >= low) & (scores <= high), scores, -ANY_SCORE - 1)
            top = _largest(inside, count)
            ids = np.concatenate([self.ids[rows, place], block.ids[top]], axis=1)
            both = np.concatenate([self.scores[rows, place], np.take_along_axis(inside, top, 1)], axis=1)
            order = np.lexsort((ids, -both), axis=1)[:, :count]
            self.ids[rows, place], self.scores[rows, place] = np.take_along_axis(ids, order, 1), np.take_along_axis(both, order, 1)

    def batch(self) -> pa.RecordBatch:
        anchor, place, rank = np.nonzero(self.scores >= -ANY_SCORE)
        return pa.record_batch({
            "anchor": pa.array(self.anchors.ids[anchor], pa.int64()), "place": pa.array(place, pa.int32()),
            "id": pa.array(self.ids[anchor, place, rank], pa.int64()), "score": pa.array(self.scores[anchor, place, rank], pa.int64())})


def _largest(scores: np.ndarray, count: int) -> np.ndarray:
    """Where each row has its ``count`` largest values, of equal ones the first."""
    scores, found = scores.copy(), []
    for _ in range(min(count, scores.shape[1])):
        found.append(scores.argmax(axis=1))
        scores[np.arange(len(scores)), found[-1]] = -ANY_SCORE - 2
    return np.stack(found, axis=1)


def mine_hard_negatives(
    rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives the ``negatives`` best rows that score a little less.

    ``anchors`` is an SQL condition on the rows. A score is the inner product of two vectors in whole units
    of 1/256, each component rounded down. An anchor's positives are the ``positives`` best other rows of its
    label. A positive's negatives have another label and from ``least_percent`` to ``most_percent`` of its
    score. Ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; an anchor that has none of either gives no row.

    Rows without id, label or usable vector (see :func:`whole_vectors`) take no part. Of rows with the same id
    the one with the smallest label and vector counts. Labels are whole numbers.
    """
    complete = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    usable, vector, _ = whole_vectors(complete, SCALE, id_col, vector_col)
    numbers = usable.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.col(label_col).cast("long").alias("label"), vector.cast("array<int>").alias("vector"),
                 F.coalesce(F.expr(anchors), F.lit(False)).alias("is_anchor")).alias("row"))
    numbers = numbers.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    largest = usable.agg(F.max(F.array_max(F.transform(vector, F.abs)))).first()[0] or 0

    @F.arrow_udf(T.BinaryType())
    def key(vectors: pa.Array) -> pa.Array:
        return pa.array(curve_keys(vectors.flatten().to_numpy().reshape(len(vectors), -1), largest), pa.binary())

    keyed = stored(numbers.withColumn("key", key("vector")))
    blocks, asking = stored(_packed(keyed)), stored(_packed(keyed.where("is_anchor")))

    any_score = F.array(F.array(F.lit(-ANY_SCORE), F.lit(ANY_SCORE)))
    kin = stored(first_in_windows(blocks, asking.withColumn("windows", F.transform("ids", lambda _: any_score)), positives, same_label=True))
    window = F.array(F.ceil(F.col("score") * least_percent / 100), F.floor(F.col("score") * most_percent / 100))
    found = first_in_windows(blocks, _with_windows(asking, kin.withColumn("window", window), positives), negatives, same_label=False)
    return found.withColumn("of", F.col("place") + 1).join(
        kin.select("anchor", F.col("rank").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), ["anchor", "of"]
    ).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _with_windows(packs: DataFrame, kin: DataFrame, count: int) -> DataFrame:
    """Packs of anchors with ``count`` windows for each anchor, in the order of its positives; missing ones are empty."""
    own = kin.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("rank", "window"))).alias("own"))  # count at most
    places = F.array(*(F.lit(i + 1) for i in range(count)))
    empty = F.array(F.lit(1).cast("long"), F.lit(0).cast("long"))
    each = packs.select("pack", F.posexplode("ids").alias("at", "anchor")).join(own, "anchor", "left").select(
        "pack", F.struct("at", F.transform(places, lambda i: F.coalesce(F.col("own")[i], empty)).alias("windows")).alias("entry"))
    gathered = each.groupBy("pack").agg(F.array_sort(F.collect_list("entry")).alias("entries"))  # as many as a pack has anchors
    return packs.join(gathered.select("pack", F.col("entries.windows").alias("windows")), "pack")
