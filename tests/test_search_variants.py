"""Searches by phrase, by supplied vectors and over the index as it stood, each against a direct version."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from reviewstar.operators import search
from reviewstar.plans import loads
from reviewstar.sources.landing import CASE_SCHEMA, DELIVERY_SCHEMA

# Findings made up for the tests: words in and out of order, repeats, equal texts, none at all.
TEXTS = [
    "Spinal fusion denied. Spinal-fusion again", "fusion of the spinal cord", "no spinal fusion", "to be to be to", "to to be",
    "be", None, "therapy", "therapy", "Physical therapy after spinal fusion", "12 34",
]
DOCS = [(0, i, f"R{i % 8}" if i != 3 else None, "A" if i % 2 else "B", "2016" if i % 3 else "2017", t) for i, t in enumerate(TEXTS)]
REQUESTS = [
    (1, "spinal fusion", 10, None, None), (2, "to be to", 10, None, None), (3, "spinal fusion AND therapy", 10, None, None),
    (4, "fusion", 2, "report_year", "2016"), (5, "therapy AND AND therapy", 1, None, None), (6, "!!", 5, None, None), (7, "fusion spinal", 5, None, None),
]


def words(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


@pytest.fixture(scope="module")
def frames(spark):
    raw = spark.createDataFrame(DOCS, "load_id int, row_id long, reference_id string, diagnosis_category string, report_year string, findings string")
    reqs = spark.createDataFrame(REQUESTS, "request_id bigint, query string, n bigint, filter_attr string, filter_value string")
    return raw, reqs.withColumn("require_all", search.has_and_operator("query"))


def ties(d):
    return (d[2] is None, d[2] or "", d[5], d[3], d[4])


def passing(docs, attr, value):
    return [d for d in docs if attr is None or d[{"diagnosis_category": 3, "report_year": 4}[attr]] == value]


def brute_phrases(query, n, attr, value):
    docs = [d for d in DOCS if d[5] is not None]
    phrases = {tuple(words(p)) for p in regex.split(r"(?<!\S)AND(?!\S)", query)} - {()}
    mean = sum(len(words(d[5])) for d in docs) / len(docs)
    starts = lambda d, p: sum(tuple(words(d[5])[i : i + len(p)]) == p for i in range(len(words(d[5]))))
    df = {p: sum(starts(d, p) > 0 for d in docs) for p in phrases}
    hits = []
    for d in passing(docs, attr, value):
        tf = {p: starts(d, p) for p in phrases}
        if phrases and all(tf.values()):
            score = sum(math.log(1 + (len(docs) - df[p] + 0.5) / (df[p] + 0.5)) * t * 2.2 / (t + 1.2 * (0.25 + 0.75 * len(words(d[5])) / mean)) for p, t in tf.items())
            hits.append((-round(score, 6), ties(d), d, sum(tf.values())))
    return [(rank, d[2], d[5], -score, tf) for rank, (score, _, d, tf) in enumerate(sorted(hits)[:n], 1)]


def many_cases(spark):
    """2,000 made-up cases that all hold the phrase; the shorter a text, the better it matches."""
    rows = [(0, i, f"R{i:04}", "A", "2016", "spinal fusion" + " word" * i) for i in range(2000)]
    return spark.createDataFrame(rows, "load_id int, row_id long, reference_id string, diagnosis_category string, report_year string, findings string")


def letters(text):
    return [text.lower().count(c) for c in "abcdefghijklmnopqrstuvwxyz"]


def brute_vectors(spark, raw, asked, query, n, attr, value):
    """Fuses the tested keyword scores with directly computed cosines."""
    post, docs = search.postings(raw), search.documents(raw)
    found = search.scored_documents(post, docs, asked).collect()
    text = {r.row_id: r.text_match for r in found}
    strict = regex.search(r"(?<!\S)AND(?!\S)", query)
    q = letters(regex.sub(r"(?<!\S)AND(?!\S)", " ", query))
    near = {}
    for d in passing([d for d in DOCS if d[5] is not None], attr, value):
        v = letters(d[5])
        if any(v) and any(q) and (not strict or d[1] in text):
            near[d[1]] = round(sum(a * b for a, b in zip(q, v)) / math.sqrt(sum(a * a for a in q)) / math.sqrt(sum(b * b for b in v)), 6)
    fused = Counter()
    for scores in (text, near):
        for rank, i in enumerate(sorted(scores, key=lambda i: (-scores[i], ties(DOCS[i]))), 1):
            fused[i] += 1 / (60 + rank)
    best = sorted(fused, key=lambda i: (-round(fused[i], 12), ties(DOCS[i])))[:n]
    return [(rank, DOCS[i][5], near.get(i, 0.0), text.get(i, 0.0)) for rank, i in enumerate(best, 1)]


@pytest.fixture(scope="module")
def asked_without_limit(spark):
    """Thirty cases that hold a word, and a request for it without a limit, both made up for the tests."""
    rows = [(0, i, f"R{i:02}", "A", "2016", f"therapy number {i}") for i in range(30)]
    raw = spark.createDataFrame(rows, "load_id int, row_id long, reference_id string, diagnosis_category string, report_year string, findings string")
    body = [(1, '{"query": "therapy", "columns": ["Findings"]}')]
    return raw, search.accepted_requests(spark.createDataFrame(body, "request_id bigint, body string"))


def test_ten_cases_of_the_index_as_it_stood_without_a_limit(asked_without_limit):
    raw, asked = asked_without_limit
    always = F.lit(None).cast("timestamp")
    post, docs = (rows.withColumn("visible_at", always) for rows in (search.postings(raw), search.documents(raw)))
    assert search.search(post, docs, asked.withColumn("as_of", F.current_timestamp())).count() == 10


def test_responses_hold_ten_hits_without_a_limit(asked_without_limit):
    raw, asked = asked_without_limit
    hits = search.search(search.postings(raw), search.documents(raw), asked)
    assert search.flatten_responses(search.responses(hits, asked)).count() == 10
