"""A text-quality classifier: logistic regression on hashed word n-grams.

Tokens are runs of letters, of digits and of other characters, case kept. A token that repeats the
one before it counts as the word "again", whichever it is. Single tokens and pairs are hashed into a
fixed number of buckets, and a text is the vector of the square roots of their shares, which has
length one however long the text is. Weights are learned by follow-the-regularized-leader updates
(McMahan et al., "Ad Click Prediction", 2013), which leave rare buckets at zero, and a score is the
logistic function of a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.llm.storage import shipped
from reviewstar.llm.words import mix, slices, split_words

BUCKETS = 1 << 18
# Most labelled texts that a model is trained on; the others, if any, are not needed.
TRAINING_ROWS = 20_000

_BYTES = np.arange(256)
_LETTERS = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128) | (_BYTES >= 128)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_OTHERS = ~_LETTERS & ~_DIGITS & (_BYTES != 32) & ~((_BYTES >= 9) & (_BYTES <= 13))
_AGAIN = np.uint64(1)


@dataclass
class Features:
    """Buckets and values of many texts; those of text ``i`` lie from ``first[i]`` to ``first[i + 1]``."""

    bucket: np.ndarray
    value: np.ndarray
    first: np.ndarray


def text_features(column: pa.Array) -> Features:
    """Hashed n-grams of the texts of one slice of a column; a null or empty text has none."""
    parts = [split_words(column, kind) for kind in (_LETTERS, _DIGITS, _OTHERS)]
    order = np.argsort(np.concatenate([p.start for p in parts]), kind="stable")
    token = np.concatenate([p.hashes() for p in parts])[order]
    text = np.concatenate([p.text_of_word() for p in parts])[order]
    same = np.zeros(len(token), bool)
    same[1:] = (token[1:] == token[:-1]) & (text[1:] == text[:-1])
    token = np.where(same, _AGAIN, token)
    pair = np.flatnonzero(text[1:] == text[:-1])
    grams = np.concatenate([mix(token), mix(token[pair] * np.uint64(3) + mix(token[pair + 1]))])
    of_text = np.concatenate([text, text[pair]]).astype(np.int64)
    found, count = np.unique(of_text * BUCKETS + (grams % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    of_text = found // BUCKETS
    total = np.bincount(of_text, count, minlength=len(column))
    return Features((found % BUCKETS).astype(np.int32), np.sqrt(count / total[of_text]).astype(np.float32),
                    np.searchsorted(of_text, np.arange(len(column) + 1)))


@dataclass
class Leader:
    """Weights kept as the sums that follow-the-regularized-leader updates need."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.001

    def __post_init__(self) -> None:
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # the last is the intercept

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        kept = np.abs(z) > self.l1
        return np.where(kept, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, bucket: np.ndarray, value: np.ndarray, label: int) -> None:
        at, x = np.append(bucket, BUCKETS), np.append(value, 1.0)
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-w @ x)) - label) * x
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient**2


def train(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows: int = TRAINING_ROWS,
    passes: int = 5,
) -> np.ndarray:
    """Weights of a model learned from the documents whose id has a label of 0 or 1.

    At most ``rows`` labels are used, picked by the hash of their id, and as many texts. Texts are
    learned from in the order of their hash, so the same tables give the same model. Their features
    are made where the texts are, and one task learns from them. Spark sorts them for it, once for each pass, and
    spills what memory can't hold, so the task has one batch of them at a time.
    Null labels and ids are ignored. Without labelled texts every score is 0.5.
    """
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna()
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(rows).groupBy("id").agg(F.max("label").alias("label"))
    texts = documents.select(documents[id_col].alias("id"), F.coalesce(documents[text_col], F.lit("")).alias("text"))
    chosen = texts.join(F.broadcast(known), "id")  # at most ``rows`` pairs of numbers

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for column in slices(batch["text"]):
                f = text_features(column)
                first = pa.array(f.first, pa.int32())
                yield pa.record_batch({
                    "place": batch["place"].slice(at, len(column)),
                    "label": batch["label"].slice(at, len(column)),
                    "bucket": pa.ListArray.from_arrays(first, pa.array(f.bucket)),
                    "value": pa.ListArray.from_arrays(first, pa.array(f.value)),
                })
                at += len(column)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Leader()
        for batch in batches:
            for label, bucket, value in zip(*(batch[c] for c in ("label", "bucket", "value"))):
                model.learn(bucket.values.to_numpy(), value.values.to_numpy(), label.as_py())
        weights = model.weights(slice(None))
        at = np.flatnonzero(weights)
        yield pa.record_batch({"bucket": at.astype(np.int32), "weight": weights[at]})

    made = chosen.select(F.xxhash64("id", "text").alias("place"), "label", "text").mapInArrow(
        features, "place bigint, label int, bucket array<int>, value array<float>")
    repeated = made.limit(rows).coalesce(1).select(F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("pass"), "*")
    examples = repeated.sortWithinPartitions("pass", "place").select("label", "bucket", "value")
    learned = examples.mapInArrow(learn, "bucket int, weight double").toArrow()  # at most one row a bucket
    weights = np.zeros(BUCKETS + 1)
    weights[learned["bucket"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def quality_score(documents: DataFrame, weights: np.ndarray, text_col: str = "text") -> Column:
    """The probability that a text is of quality, from 0 to 1; a text without tokens gets the intercept's."""
    model = shipped(documents.sparkSession, weights.astype(np.float32))

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = model()
        for texts in batches:
            scores = [np.zeros(0)]
            for column in slices(texts):
                f = text_features(column)
                of_text = np.repeat(np.arange(len(column)), np.diff(f.first))
                dot = np.bincount(of_text, w[f.bucket] * f.value, minlength=len(column))
                scores.append(1 / (1 + np.exp(-dot - w[-1])))
            yield pa.array(np.concatenate(scores))

    return score(documents[text_col])
