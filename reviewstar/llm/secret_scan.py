"""Credentials in texts, told from copied examples by how many owners publish the same string.

Two kinds of candidates are found. Patterned ones (an assignment to a password-like name, an access
key id, a long hexadecimal string) are always reported. Loose ones (any long run of key characters
that mixes digits with upper- and lower-case letters) would mark too much on their own. Both are
judged by the whole corpus: each candidate's hash is counted by distinct repositories and distinct
owners. A string that many owners or repositories hold is a copied example, from a manual for
instance; any other looks like a live credential of its owner.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.llm.storage import stored, text_key, unused

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_CHARS = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Key characters only; a secret also has a digit, an upper- and a lower-case letter.
LOOSE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
MIXED = re.compile(r"(?=[^0-9]*[0-9])(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])")
# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "loose")

SPANS = T.ArrayType(T.StructType([
    *(T.StructField(name, T.IntegerType()) for name in ("start", "kind", "end")), T.StructField("hash", T.LongType()),
]))


def find_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Candidates of a text as (start, index in KINDS, end, hash of the secret), in that order.

    Positions count code points and the end is exclusive. A loose candidate that touches a patterned
    one is left out.
    """
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [(m.start(), kind, m.end(), m[0]) for kind, p in ((1, ACCESS_KEY), (2, HEX)) for m in p.finditer(text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    passed = reached = 0  # patterned candidates that begin before a loose one ends, and the last end among them
    for m in LOOSE.finditer(text):
        while passed < len(taken) and taken[passed][0] < m.end():
            reached = max(reached, taken[passed][1])
            passed += 1
        if reached <= m.start() and MIXED.match(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return [(start, kind, end, xxhash.xxh64_intdigest(secret) - (1 << 63)) for start, kind, end, secret in sorted(found)]


@F.arrow_udf(SPANS)
def candidate_spans(texts: pa.Array) -> pa.Array:
    fields = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())]
    spans = [[dict(zip(("start", "kind", "end", "hash"), s)) for s in find_spans(t.as_py() or "")] for t in texts]
    return pa.array(spans, pa.list_(pa.struct(fields)))


def scan_secrets(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_cols: tuple[str, ...] = ("source", "lang"),
    example_owners: int = 3,
    example_repositories: int = 6,
) -> DataFrame:
    """One row per document: id, ``text_key`` and ``secrets``, an array in text order.

    Each secret has ``start``, ``kind`` (an index into ``KINDS``), ``end`` and ``live``: false if at
    least ``example_owners`` owners or ``example_repositories`` repositories hold the same string.
    Null owners count as one owner. A null or empty text has no secrets. Repeated rows stay, and
    other columns are left out.
    """
    repository = F.concat_ws("\x1f", *(F.coalesce(documents[c].cast("string"), F.lit("\x1e")) for c in repository_cols))
    found = stored(documents.select(
        documents[id_col],
        text_key(documents[text_col]).alias("text_key"),
        F.coalesce(documents[owner_col].cast("string"), F.lit("\x1e")).alias("owner"),
        repository.alias("repository"),
        F.monotonically_increasing_id().alias("row"),
        candidate_spans(documents[text_col]).alias("spans"),
    ))
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span"))
    # Owners and repositories are made distinct before they are counted, so a string that a third of
    # all documents hold comes down to one row per repository and task.
    held = each.select("span.hash", "owner", "repository").distinct().groupBy("hash").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    judged = each.withColumn("hash", F.col("span.hash")).join(held, "hash").groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(
            "span.start", "span.kind", "span.end",
            ((F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)).alias("live"),
        ))).alias("secrets"))
    none = F.array().cast("array<struct<start: int, kind: int, end: int, live: boolean>>")
    return found.join(judged, "row", "left").select(id_col, "text_key", F.coalesce("secrets", none).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", kinds[s.kind], s.start, s.end)), ",")


def mask_secrets(documents: DataFrame, mask: str = "<secret>", text_col: str = "text", id_col: str = "doc_id", **scan) -> DataFrame:
    """All documents with the live secrets in their text replaced by ``mask``; examples stay.

    Columns and rows are those of ``documents``; a null text stays null.
    """
    same_id, same_text, live = unused(documents, "id", "text_key", "live")
    found = scan_secrets(documents, id_col, text_col, **scan).select(
        F.col(id_col).alias(same_id), F.col("text_key").alias(same_text), F.filter("secrets", lambda s: s.live).alias(live)
    ).where(F.size(live) > 0).dropDuplicates([same_id, same_text])
    same = documents[id_col].eqNullSafe(found[same_id]) & (text_key(documents[text_col]) == found[same_text])
    text = documents[text_col]
    masked = F.when(found[live].isNull(), text).otherwise(_masked(text, found[live], F.lit(mask)))
    return documents.join(found, same, "left").select(*(masked.alias(c) if c == text_col else documents[c] for c in documents.columns))


@F.arrow_udf(T.StringType())
def _masked(texts: pa.Array, secrets: pa.Array, masks: pa.Array) -> pa.Array:
    out = []
    for text, spans, mask in zip(texts.to_pylist(), secrets.to_pylist(), masks.to_pylist()):
        parts, at = [], 0
        for span in spans or ():
            if span["end"] > at:  # spans of two kinds can overlap and are then masked as one
                parts += [text[at : span["start"]], mask] if span["start"] >= at else []
                at = span["end"]
        out.append(None if text is None else "".join(parts) + text[at:])
    return pa.array(out, pa.string())
