"""Full-text search over case findings: index, scoring, rank fusion and JSON requests.

Index. Each raw row with findings is a document keyed by ``(load_id, row_id)``; repeated rows
are separate documents. A document row has its length, the norm of its ``1 + ln(tf)`` weights and the
filter attributes. Postings tell only where words stand, and are stored as lists: one row for a term and
thousands of documents, a fraction of the size of a row for each document. Only the few top hits fetch their
findings.

Scores, over the distinct query tokens:

* ``text_match``: BM25 (Robertson and Zaragoza, 2009), ``k1 = 1.2``, ``b = 0.75``,
  ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``.
* ``cosine_similarity``: cosine between document weights ``1 + ln(tf)`` over all its tokens and
  query weights ``idf`` over the query tokens present in the index (after Salton and Buckley).

``N``, mean length and ``df`` come from the whole index, so a filter never changes a score.
Both scores are rounded to 6 places. Each candidate is ranked by each score (descending; ties by
reference_id with NULL last, findings, diagnosis_category, report_year), and the two lists are
fused with reciprocal ranks ``1 / (60 + rank)`` over ranks up to ``max(100, n)`` (Cormack,
Clarke and Buettcher, 2009). The ``n`` best fused candidates are the hits.

Many requests are answered in one batch: all share one pass over the postings, and each keeps
its own ranks through windows partitioned by request. Documents are scored block by block, and a
block passes on only those that can be in a ranked list (see :mod:`~reviewstar.operators.block_scores`).

A request can ask for the index as it stood at some time. ``N``, mean length and ``df`` then count the
documents that were visible by then, so the scores are those of an index built at that time.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.functions.text import SENTENCE_PATTERN, TOKEN, has_and_operator, tokens, without_and_operator
from reviewstar.operators.block_scores import MIN_FUSION_DEPTH, best_of_blocks
from reviewstar.operators.joins import lookup_join
from reviewstar.sources.tables import shared_root

FUSION_K = 60
DEFAULT_LIMIT = 10

# Folders that each load's postings are cut into by term.
TERM_BUCKETS = 32

# Attributes a request may filter on, by their request name, and the columns holding them.
FILTER_ATTRIBUTES = {"Diagnosis_Category": "diagnosis_category", "Report_Year": "report_year"}
# Columns a request may ask for, by their request name.
RESULT_COLUMNS = {"Findings": "findings", "Diagnosis_Category": "diagnosis_category", "Report_Year": "report_year"}

TERM_COUNTS = T.StructType([
    T.StructField("dl", T.LongType()),
    T.StructField("dnorm", T.DoubleType()),
    T.StructField("terms", T.ArrayType(T.StructType([
        T.StructField("term", T.StringType()), T.StructField("tf", T.LongType()), T.StructField("places", T.ArrayType(T.IntegerType()))]))),
])

DOC_KEY = ["load_id", "row_id"]
DESCRIBED = ["reference_id", "diagnosis_category", "report_year"]
HIT_ORDER_TIES = ["reference_id", "findings", "diagnosis_category", "report_year"]


# ---- index ---------------------------------------------------------------------------

def documents(raw: DataFrame) -> DataFrame:
    """Rows with findings, as documents with their token count and norm; a column ``vector`` is kept."""
    return raw.where(F.col("findings").isNotNull()).withColumn("size", text_size("findings")).select(
        *DOC_KEY,
        "size.*",
        "reference_id",
        "diagnosis_category",
        "report_year",
        "findings",
        *(c for c in ("vector",) if c in raw.columns),
        *origin(raw),
    )


def origin(raw: DataFrame) -> list[str]:
    """The column that names a row's landing file, if there is one: corrections go by it."""
    return [c for c in ("file_name",) if c in raw.columns]


def term_bucket(term: Column | str) -> Column:
    """The folder that a term's postings lie in."""
    return F.pmod(F.hash(term), F.lit(TERM_BUCKETS))


def of_terms(post: DataFrame, wanted: DataFrame) -> DataFrame:
    """Postings in the buckets of the wanted terms, so that a search reads no others."""
    buckets = [row[0] for row in wanted.select(term_bucket("term")).distinct().collect()]  # at most TERM_BUCKETS
    return post.where(F.col("term_bucket").isin(buckets))


@F.arrow_udf(TERM_COUNTS)
def term_counts(texts: pa.Array) -> pa.Array:
    """Length, norm and terms of each text's lower-cased tokens, with the places where each term stands."""
    found = []
    for text in texts:
        places = defaultdict(list)
        for at, token in enumerate(TOKEN.findall((text.as_py() or "").lower())):
            places[token].append(at)
        found.append(places)
    ends = list(accumulate(map(len, found), initial=0))
    counts = [[len(at) for at in places.values()] for places in found]
    entries = pa.StructArray.from_arrays([
        pa.array([t for places in found for t in places], pa.string()),
        pa.array([n for c in counts for n in c], pa.int64()),
        pa.array([at for places in found for at in places.values()], pa.list_(pa.int32())),
    ], ["term", "tf", "places"])
    return pa.StructArray.from_arrays([
        pa.array([sum(c) for c in counts], pa.int64()),
        pa.array([math.sqrt(sum((1 + math.log(n)) ** 2 for n in c)) for c in counts], pa.float64()),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries),
    ], ["dl", "dnorm", "terms"])


@F.arrow_udf(T.StructType([T.StructField("length", T.IntegerType()), T.StructField("norm", T.DoubleType())]))
def text_size(texts: pa.Array) -> pa.Array:
    """How many tokens each text has, and the norm of its ``1 + ln(tf)`` weights."""
    counts = [Counter(TOKEN.findall((text.as_py() or "").lower())).values() for text in texts]
    return pa.StructArray.from_arrays([
        pa.array([sum(c) for c in counts], pa.int32()),
        pa.array([math.sqrt(sum((1 + math.log(n)) ** 2 for n in c)) for c in counts], pa.float64()),
    ], ["length", "norm"])


def _lists_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        found = [TOKEN.findall(text.lower()) for text in docs["findings"].to_pylist()]
        lengths = np.array([len(words) for words in found], int)
        if not lengths.sum():
            continue
        terms = pa.array(list(chain.from_iterable(found)), pa.string()).dictionary_encode()
        doc = np.repeat(np.arange(len(found)), lengths)
        place = np.arange(doc.size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = [c for c in docs.schema.names if c not in ("row_id", "findings")]
        source = np.zeros(len(found), int)  # a list has documents of one load and file
        for name in shared:
            ranks = pc.rank(docs[name], tiebreaker="dense").to_numpy().astype(int)
            source = source * (ranks.max() + 1) + ranks
        key = source[doc] * len(terms.dictionary) + terms.indices.to_numpy()
        order = np.argsort(key, kind="stable")
        key, doc, place = key[order], doc[order], place[order]
        posting = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(doc) != 0)))
        first = np.flatnonzero(np.append(True, np.diff(key[posting]) != 0))
        ends = pa.array(np.append(first, posting.size), pa.int32())
        heads = docs.select(shared).take(pa.array(doc[posting[first]]))
        yield pa.RecordBatch.from_arrays([
            *heads.columns,
            terms.dictionary.take(pa.array(key[posting[first]] % len(terms.dictionary))),
            pa.ListArray.from_arrays(ends, docs["row_id"].take(pa.array(doc[posting]))),
            pa.ListArray.from_arrays(ends, pa.array(np.diff(np.append(posting, doc.size)), pa.int32())),
            pa.ListArray.from_arrays(pa.array(np.append(posting[first], doc.size), pa.int32()), pa.array(place, pa.int32())),
        ], [*shared, "term", "row_ids", "tfs", "places"])


def posting_lists(raw: DataFrame) -> DataFrame:
    """Postings as an index stores them: ``term`` with the ``row_ids`` that hold it, ``tfs`` and all ``places`` in a row.

    Each list covers the documents of one load and file that are read together. ``term_bucket`` groups terms
    for storage. A text is counted where its row is, so nothing is shuffled before the lists are made.
    """
    docs = raw.where(F.col("findings").isNotNull()).select("load_id", *origin(raw), F.col("row_id").cast("long"), "findings")
    schema = T.StructType([
        *(docs.schema[c] for c in ("load_id", *origin(raw))), T.StructField("term", T.StringType()), T.StructField("row_ids", T.ArrayType(T.LongType())),
        *(T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("tfs", "places"))])
    return docs.mapInArrow(_lists_of_batches, schema).withColumn("term_bucket", term_bucket("term"))


@F.arrow_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def places_by_document(tfs: pa.Array, places: pa.Array) -> pa.Array:
    """The places of a list dealt out to its documents."""
    ends = np.append(0, np.cumsum(tfs.flatten().to_numpy()))
    lengths = np.append(0, np.cumsum(pc.list_value_length(tfs).to_numpy()))
    return pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), places.flatten()))


def each_posting(post: DataFrame, places: bool = False) -> DataFrame:
    """One row per (document, term) with ``tf``, and its ``places`` if wanted, from stored lists or from such rows."""
    if "row_ids" not in post.columns:
        return post
    parts = [F.col("row_ids").alias("row_id"), F.col("tfs").alias("tf")]
    if places:
        post = post.withColumn("places", places_by_document("tfs", "places"))
        parts.append(F.col("places"))
    others = [c for c in post.columns if c not in ("row_ids", "tfs", "places")]
    return post.select(*others, F.explode(F.arrays_zip(*parts)).alias("each")).select(
        *others, F.col("each.row_id"), F.col("each.tf"), *([F.col("each.places")] if places else []))


def postings(raw: DataFrame) -> DataFrame:
    """One row per (document, term) with ``tf`` and its ``places``."""
    return each_posting(posting_lists(raw), places=True)


def inverse_frequency(n_docs: Column, df: Column) -> Column:
    """Weight of a term that ``df`` of ``n_docs`` documents hold."""
    return F.log(1 + (n_docs - df + 0.5) / (df + 0.5))


def dictionary(post: DataFrame) -> DataFrame:
    """``term``, ``df`` (documents holding it), ``cf`` (total occurrences)."""
    return each_posting(post).groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


# ---- requests ------------------------------------------------------------------------

def plain_requests(query: str, limit: int = DEFAULT_LIMIT, filter_attr: str | None = None,
                   filter_value: str | None = None, require_all: bool | None = None, spark=None) -> DataFrame:
    """A one-request frame for an ad-hoc search; ``filter_attr`` names a column."""
    schema = "request_id bigint, query string, n bigint, filter_attr string, filter_value string, require_all boolean"
    df = spark.createDataFrame([(0, query, limit, filter_attr, filter_value, require_all)], schema)
    return df.withColumn("require_all", F.coalesce("require_all", has_and_operator("query")))


def _query_tokens(requests: DataFrame) -> Column:
    text = F.when(F.col("require_all"), without_and_operator("query")).otherwise(F.col("query"))
    return F.array_distinct(tokens(text))


def search(post: DataFrame, docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Hits of each request: ``request_id``, ``rank`` and the hit's attributes and scores.

    ``post`` are :func:`postings` or stored :func:`posting_lists`, ``docs`` are :func:`documents`.
    ``requests`` holds ``request_id``, ``query``, ``n``, ``filter_attr`` (a column name or NULL),
    ``filter_value`` and ``require_all`` (every query token must occur). With a column ``as_of`` each request
    sees the documents whose ``visible_at`` (in postings and documents; NULL is always) isn't later, and the
    hits carry their number as ``indexed_documents``.
    """
    scored = scored_documents(post, docs, requests)
    hits = best_documents(scored, docs, ("text_match", "cosine_similarity"))
    counted = ["indexed_documents"] if "as_of" in requests.columns else []
    return hits.select(
        "request_id", "rank", "reference_id", "diagnosis_category", "report_year", "findings", "cosine_similarity", "text_match", *counted)


def known_by(events: DataFrame, asked: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """``keys``, ``request_id`` and, for each of ``sums``, its total over the events up to the request's time.

    ``events`` have ``visible_at`` (NULL comes first), ``asked`` has ``as_of``.
    """
    zero = {c: F.lit(0).cast("long") for c in sums}
    both = events.select(*keys, "visible_at", *sums, F.lit(None).cast("long").alias("request_id")).unionByName(
        asked.withColumns(zero).select(*keys, F.col("as_of").alias("visible_at"), *sums, "request_id"))
    until = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("visible_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumns({c: F.sum(c).over(until) for c in sums}).where(F.col("request_id").isNotNull()).drop("visible_at")


def weighted_terms(terms: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` with ``words``, their known terms and weights, and ``qnorm``; without a known term both are empty.

    ``terms`` holds ``request_id``, ``term`` and ``df``.
    """
    idf = inverse_frequency(F.col("indexed_documents"), F.col("df"))
    known = terms.join(requests.select("request_id", "indexed_documents"), "request_id").withColumn("idf", idf)
    grouped = known.groupBy("request_id").agg(
        F.collect_list(F.struct("term", "idf")).alias("words"), F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("qnorm"))
    return requests.join(grouped, "request_id", "left")


def terms_by_document(held: DataFrame) -> DataFrame:
    """One row per document of ``held`` (``term`` and ``tf``), with its terms as ``held``."""
    # Dealt out before they are collected: no document has two terms where the postings are read.
    dealt = held.select(*DOC_KEY, "term", "tf").repartition(*DOC_KEY)
    return dealt.groupBy(*DOC_KEY).agg(F.collect_list(F.struct("term", "tf")).alias("held"))


def with_sizes(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents of ``found`` with their size and what requests filter on."""
    timed = [c for c in ("visible_at",) if c in docs.columns]
    return found.join(docs.select(*DOC_KEY, F.col("length").cast("long").alias("dl"), F.col("norm").alias("dnorm"), *DESCRIBED, *timed), DOC_KEY)


def weighted_requests(post: DataFrame, docs: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that hold a query word, and the requests with the weights of their words."""
    shared_root(requests.sparkSession)  # makes sure a checkpoint folder is set
    timed = "as_of" in requests.columns
    reqs = requests.withColumn("qtokens", _query_tokens(requests)).withColumn("n_terms", F.size("qtokens"))
    qterms = reqs.select("request_id", *(["as_of"] if timed else []), F.explode("qtokens").alias("term"))
    wanted = qterms.select("term").distinct()
    held = each_posting(lookup_join(of_terms(post, wanted), wanted, "term", "left_semi"))
    if timed:
        sizes = docs.groupBy("visible_at").agg(F.count("*").alias("indexed_documents"), F.sum("length").cast("long").alias("words"))
        reqs = reqs.join(known_by(sizes, reqs, [], ["indexed_documents", "words"]), "request_id")
        events = held.groupBy("term", "visible_at").agg(F.count("*").alias("df"))
        found = known_by(events, qterms, ["term"], ["df"]).where("df > 0")
    else:
        sizes = docs.agg(F.count("*").alias("indexed_documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
        reqs = reqs.withColumns({c: F.lit(int(sizes[c])) for c in ("indexed_documents", "words")})
        found = lookup_join(qterms, held.groupBy("term").agg(F.count("*").alias("df")), "term")
    average = F.try_divide("words", "indexed_documents")  # NULL for an empty index
    # Materialized once (one pass over the postings), then counted and dealt out.
    return terms_by_document(held), weighted_terms(found, reqs.withColumn("average", average).drop("words")).checkpoint()


def scored_documents(post: DataFrame, docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Documents that can be in a ranked list of a request, with both scores and the request's ``n``."""
    found, asked = weighted_requests(post, docs, requests)
    return best_of_blocks(with_sizes(found, docs), docs.count(), asked, ("text_match", "cosine_similarity"))


def best_documents(scored: DataFrame, docs: DataFrame, scores: tuple[str, ...]) -> DataFrame:
    """The ``n`` best documents of each request with ``findings`` and ``rank``, its places by all ``scores`` fused.

    A document without one of the scores has no place in that list.
    """
    scored = scored.withColumn("depth", F.greatest(F.col("n"), F.lit(MIN_FUSION_DEPTH)))
    by_request = Window.partitionBy("request_id")
    # Rows that can be in a list, told by the score and reference_id alone.
    listed = F.lit(False)
    for score in scores:
        order = by_request.orderBy(F.desc_nulls_last(score), F.asc_nulls_last("reference_id"))
        scored = scored.withColumn(f"coarse_{score}", F.rank().over(order))
        listed = listed | (F.col(score).isNotNull() & (F.col(f"coarse_{score}") <= F.col("depth")))
    kept = scored.where(listed).drop(*(f"coarse_{score}" for score in scores)).checkpoint()  # scored once, then sized and joined

    texts = lookup_join(docs.select(*DOC_KEY, "findings"), kept.select(*DOC_KEY).distinct(), DOC_KEY, "left_semi")
    full = kept.join(texts, DOC_KEY)
    ties = [F.asc_nulls_last(c) for c in HIT_ORDER_TIES]
    fused = F.lit(0.0)
    for score in scores:
        place = F.row_number().over(by_request.orderBy(F.desc_nulls_last(score), *ties))
        full = full.withColumn(f"rank_{score}", place)
        listed = F.col(score).isNotNull() & (F.col(f"rank_{score}") <= F.col("depth"))
        fused = fused + F.when(listed, 1.0 / (FUSION_K + F.col(f"rank_{score}"))).otherwise(0.0)
    full = full.withColumn("fused", fused)
    hits = full.withColumn("rank", F.row_number().over(by_request.orderBy(F.desc("fused"), *ties))).where(F.col("rank") <= F.col("n"))
    return hits.withColumn("rank", F.col("rank").cast("int"))


# ---- JSON requests and responses -----------------------------------------------------

def validate_requests(requests: DataFrame) -> DataFrame:
    """Each request with ``status`` ('ok' or 'rejected'), ``reason`` (first failed check) and parsed fields.

    Checks in order: invalid_json, empty_query, bad_columns, bad_filter, bad_limit.
    """
    # The parser ignores what follows the first value. Nothing but one whole value fits both between
    # brackets, as the only element, and between braces, behind a key.
    body = F.col("body")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    v = F.when((F.size(listed) == 1) & named.isNotNull(), F.get(listed, F.lit(0)))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

    query = F.try_variant_get(v, "$.query", "string")
    query_ok = (kind("$.query") == "STRING") & (F.regexp_replace(query, r"^\s+|\s+$", "") != "")

    cols = F.try_variant_get(v, "$.columns", "array<string>")
    columns_ok = (
        (kind("$.columns") == "ARRAY<STRING>")
        & (F.size(cols) > 0)
        & F.forall(cols, lambda c: c.isin(*RESULT_COLUMNS))
    )

    filt = F.try_variant_get(v, "$.filter", "variant")
    eq = F.try_variant_get(v, '$.filter["@eq"]', "variant")
    eq_keys = F.json_object_keys(F.to_json(eq))
    filter_present = filt.isNotNull()
    filter_ok = (
        F.coalesce(F.schema_of_variant(filt).startswith("OBJECT<"), F.lit(False))
        & (F.size(F.json_object_keys(F.to_json(filt))) == 1)
        & eq.isNotNull()
        & F.coalesce(F.schema_of_variant(eq).startswith("OBJECT<"), F.lit(False))
        & (F.size(eq_keys) == 1)
        & F.coalesce(F.get(eq_keys, F.lit(0)).isin(*FILTER_ATTRIBUTES), F.lit(False))
        & (F.schema_of_variant(F.try_variant_get(eq, F.concat(F.lit('$["'), F.get(eq_keys, F.lit(0)), F.lit('"]')), "variant")) == "STRING")
    )

    limit_kind = kind("$.limit")
    limit_present = F.try_variant_get(v, "$.limit", "variant").isNotNull()
    # An integer beyond the bigint range is kept as a decimal; no index has that many documents. A missing limit stays NULL.
    given = F.try_variant_get(v, "$.limit", "decimal(38)")
    limit = F.when(given.isNotNull(), F.least(given, F.lit((1 << 63) - 1).cast("decimal(38)")))
    limit_ok = ((limit_kind == "BIGINT") & (limit > 0)) | (limit_kind.startswith("DECIMAL") & (limit == (1 << 63) - 1))

    reason = (
        F.when(~is_object, "invalid_json")
        .when(~F.coalesce(query_ok, F.lit(False)), "empty_query")
        .when(~F.coalesce(columns_ok, F.lit(False)), "bad_columns")
        .when(filter_present & ~F.coalesce(filter_ok, F.lit(False)), "bad_filter")
        .when(limit_present & ~F.coalesce(limit_ok, F.lit(False)), "bad_limit")
    )
    attr = F.get(eq_keys, F.lit(0))
    return requests.select(
        "request_id",
        F.when(reason.isNull(), "ok").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        query.alias("query"),
        cols.alias("columns"),
        F.when(filter_present, F.element_at(F.create_map(*[x for k, c in FILTER_ATTRIBUTES.items() for x in (F.lit(k), F.lit(c))]), attr)).alias("filter_attr"),
        F.when(filter_present, F.try_variant_get(eq, F.concat(F.lit('$["'), attr, F.lit('"]')), "string")).alias("filter_value"),
        F.coalesce(limit.cast("bigint"), F.lit(DEFAULT_LIMIT)).alias("n"),
    )


def accepted_requests(requests: DataFrame) -> DataFrame:
    """Valid requests in the form :func:`search` takes, plus the requested ``columns``."""
    checked = validate_requests(requests).where(F.col("status") == "ok")
    return checked.select(
        "request_id", "query", "n", "filter_attr", "filter_value", "columns",
        has_and_operator("query").alias("require_all"),
    )


def hits_with_columns(hits: DataFrame, accepted: DataFrame, *others: str) -> DataFrame:
    """Hits with findings, diagnosis_category and report_year kept only when the request named them."""
    joined = hits.join(accepted.select("request_id", "columns"), "request_id")
    out = [F.when(F.array_contains("columns", name), F.col(col)).alias(col) for name, col in RESULT_COLUMNS.items()]
    return joined.select("request_id", "rank", "reference_id", *out, "cosine_similarity", "text_match", *others)


def hit_context(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """For each hit the sentence of its findings that holds most distinct query words, the first on ties."""
    asked = requests.select("request_id", _query_tokens(requests).alias("asked"))

    def candidate(text: Column, place: Column) -> Column:
        sentence = F.regexp_replace(text, r"^\s+|\s+$", "")
        matched = F.size(F.array_intersect(tokens(sentence), F.col("asked")))
        return F.struct(matched.alias("matched"), (-place).alias("before"), sentence.alias("sentence"))

    found = F.regexp_extract_all("findings", F.lit(SENTENCE_PATTERN), 0)
    best = F.array_max(F.filter(F.transform(found, candidate), lambda s: s.sentence != ""))
    return hits.join(asked, "request_id").withColumn("best", best).select(
        "request_id", "rank", "reference_id", "best.sentence", F.col("best.matched").alias("matched_tokens"), F.size("asked").alias("query_tokens"))


def responses(hits: DataFrame, accepted: DataFrame) -> DataFrame:
    """One JSON response per accepted request: ``{"results": [...]}`` in rank order.

    Each element holds the requested columns as strings and ``"@scores"`` with both scores. A
    request without hits gets an empty ``results`` array.
    """
    shown = hits_with_columns(hits, accepted)
    element = F.struct(
        F.col("rank"),
        F.col("findings").alias("Findings"),
        F.col("diagnosis_category").alias("Diagnosis_Category"),
        F.col("report_year").alias("Report_Year"),
        F.struct("cosine_similarity", "text_match").alias("@scores"),
    )
    grouped = shown.groupBy("request_id").agg(F.array_sort(F.collect_list(element)).alias("els"))
    results = accepted.select("request_id").join(grouped, "request_id", "left").select(
        "request_id",
        F.to_json(F.struct(
            F.coalesce(F.transform("els", lambda e: e.dropFields("rank")), F.array().cast(
                "array<struct<Findings:string,Diagnosis_Category:string,Report_Year:string,`@scores`:struct<cosine_similarity:double,text_match:double>>>"
            )).alias("results")
        )).alias("response"),
    )
    return results


def flatten_responses(resp: DataFrame) -> DataFrame:
    """One typed row per element of each response's ``results`` array.

    Keys are case-sensitive and a missing key gives NULL; an empty array gives no rows.
    """
    v = F.parse_json("response")
    items = resp.select("request_id", F.posexplode(F.variant_get(v, "$.results", "array<variant>")).alias("position", "item"))
    item = F.col("item")
    return items.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        F.try_variant_get(item, "$.Diagnosis_Category", "string").alias("diagnosis_category"),
        F.try_variant_get(item, "$.Report_Year", "string").alias("report_year"),
        F.try_variant_get(item, "$.Findings", "string").alias("findings"),
        F.try_variant_get(item, '$["@scores"].cosine_similarity', "double").alias("cosine_similarity"),
        F.try_variant_get(item, '$["@scores"].text_match', "double").alias("text_match"),
    )
