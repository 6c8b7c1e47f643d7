import json
import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from reviewstar.operators import search
from reviewstar.sources.tables import Warehouse


def brute_tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def brute_search(docs, query, n, flt=None, require_all=False):
    """Direct implementation of the scoring and fusion rules over (key, ref, diag, year, text) rows."""
    docs = [d for d in docs if d[4] is not None]
    toks = {d[0]: Counter(brute_tokens(d[4])) for d in docs}
    N = len(docs)
    avgdl = sum(sum(c.values()) for c in toks.values()) / N
    q = list(dict.fromkeys(brute_tokens(query.replace(" AND ", " ") if require_all else query)))
    df = {t: sum(1 for c in toks.values() if t in c) for t in q}
    idf = {t: math.log(1 + (N - df[t] + 0.5) / (df[t] + 0.5)) for t in q if df[t] > 0}
    qnorm = math.sqrt(sum(v * v for v in idf.values()))
    cands = []
    for d in docs:
        c = toks[d[0]]
        held = [t for t in q if t in c]
        if not held or (require_all and len(held) < len(q)):
            continue
        if flt and d[{"diagnosis_category": 2, "report_year": 3}[flt[0]]] != flt[1]:
            continue
        dl = sum(c.values())
        tm = sum(idf[t] * c[t] * 2.2 / (c[t] + 1.2 * (0.25 + 0.75 * dl / avgdl)) for t in held)
        dnorm = math.sqrt(sum((1 + math.log(v)) ** 2 for v in c.values()))
        cos = sum((1 + math.log(c[t])) * idf[t] for t in held) / (dnorm * qnorm)
        cands.append({"key": d[0], "ref": d[1], "diag": d[2], "year": d[3], "text": d[4], "tm": round(tm, 6), "cos": round(cos, 6)})

    def ties(x):
        return (x["ref"] is None, x["ref"] or "", x["text"], x["diag"] is None, x["diag"] or "", x["year"] is None, x["year"] or "")

    depth = max(100, n)
    fused = Counter()
    for s in ("tm", "cos"):
        for r, x in enumerate(sorted(cands, key=lambda x: (-x[s], ties(x))), start=1):
            if r <= depth:
                fused[x["key"]] += 1.0 / (60 + r)
    ordered = sorted(cands, key=lambda x: (-fused[x["key"]], ties(x)))[:n]
    return [(x["ref"], x["tm"], x["cos"]) for x in ordered]


# Made-up findings for the test: repeats, a NULL id, case and punctuation variants.
DOCS = [
    (0, "R1", "Oncology", "2016", "Spinal fusion was denied. Fusion of the spine!"),
    (1, "R2", "Oncology", "2015", "physical therapy and spinal care"),
    (2, None, "Vision", "2016", "Physical therapy, physical therapy, therapy."),
    (3, "R3", "Vision", " 2016", "No spinal issue; fusion not needed"),
    (4, "R4", "Digestive", "2016", "therapy"),
    (5, "R4", "Digestive", "2016", "therapy"),
    (6, "R5", None, None, None),
    (7, "R6", "Oncology", "2018", "Unrelated text about lorvastat"),
]


def _frames(spark):
    raw = spark.createDataFrame(
        [(0, i, ref, diag, year, text) for i, ref, diag, year, text in DOCS],
        "load_id int, row_id long, reference_id string, diagnosis_category string, report_year string, findings string",
    )
    return search.postings(raw), search.documents(raw)


def _run(spark, query, n, flt=None, require_all=False):
    post, docs = _frames(spark)
    reqs = search.plain_requests(query, n, flt[0] if flt else None, flt[1] if flt else None, require_all, spark=spark)
    rows = search.search(post, docs, reqs).orderBy("rank").collect()
    return [(r.reference_id, r.text_match, r.cosine_similarity) for r in rows]


def test_hybrid_matches_brute_force(spark):
    for q, n in [("spinal fusion", 10), ("Physical THERAPY", 3), ("therapy", 2), ("zzz", 5)]:
        assert _run(spark, q, n) == brute_search(DOCS, q, n), q


def test_filter_uses_raw_value_and_global_statistics(spark):
    assert _run(spark, "spinal therapy", 10, ("report_year", "2016")) == brute_search(DOCS, "spinal therapy", 10, ("report_year", "2016"))


def test_all_terms(spark):
    got = _run(spark, "physical AND therapy", 10, require_all=True)
    assert got == brute_search(DOCS, "physical AND therapy", 10, require_all=True)
    assert {r[0] for r in got} == {"R2", None}


def test_dictionary_counts_repeated_documents(spark):
    post, _ = _frames(spark)
    d = {r.term: (r.df, r.cf) for r in search.dictionary(post).collect()}
    assert d["therapy"] == (4, 6)
    total = sum(len(brute_tokens(t)) for *_, t in DOCS if t is not None)
    assert sum(cf for _, cf in d.values()) == total


# Request bodies made up for the test, covering each rejection reason.
BODIES = [
    (1, '{"query": "a b", "columns": ["Findings"], "limit": 3}', "ok"),
    (2, '{"query": "a", "columns": ["Findings"]', "invalid_json"),
    (3, '[1, 2]', "invalid_json"),
    (4, '{"query": "   ", "columns": ["Findings"]}', "empty_query"),
    (5, '{"query": 7, "columns": ["Findings"]}', "empty_query"),
    (6, '{"query": "a", "columns": []}', "bad_columns"),
    (7, '{"query": "a", "columns": ["findings"]}', "bad_columns"),
    (8, '{"query": "a", "columns": ["Findings"], "filter": {"@gte": {"Report_Year": "2010"}}}', "bad_filter"),
    (9, '{"query": "a", "columns": ["Findings"], "filter": {"@eq": {"Patient_Gender": "Female"}}}', "bad_filter"),
    (10, '{"query": "a", "columns": ["Findings"], "filter": {"@eq": {"Report_Year": 2010}}}', "bad_filter"),
    (11, '{"query": "a", "columns": ["Findings"], "limit": 0}', "bad_limit"),
    (12, '{"query": "a", "columns": ["Findings"], "limit": "5"}', "bad_limit"),
    (13, '{\n  "limit": 2,\n  "filter": {"@eq": {"Diagnosis_Category": "Oncology"}},\n  "columns": ["Report_Year"],\n  "query": "x"\n}', "ok"),
    (14, '', "invalid_json"),
    (15, '{"query": "a", "columns": ["Findings"], "filter": {"@eq": {}}}', "bad_filter"),
    (16, '{"query": "a", "columns": ["Findings"]} {"query": "b", "columns": ["Findings"]}', "invalid_json"),
    (17, '{"query": "a", "columns": ["Findings"]}}', "invalid_json"),
    (18, '{"query": "a", "columns": ["Findings"]}, {}', "invalid_json"),
    (19, '{"query": "a", "columns": ["Findings"]}], [{}', "invalid_json"),
    (20, '{"query": "a", "columns": ["Findings"], "limit": 3000000000}', "ok"),
    (21, '{"query": "a", "columns": ["Findings"], "limit": 99999999999999999999}', "ok"),
    (22, '{"query": "a", "columns": ["Findings"], "limit": 2.5}', "bad_limit"),
    (23, '{"query": "a", "columns": ["Findings"], "limit": -3}', "bad_limit"),
    (24, '{"query": "a", "columns": ["Findings"], "filter": {}}', "bad_filter"),
    (25, None, "invalid_json"),
    (26, '{"query": "a", "columns": ["Findings"], "filter": {"@eq": "x"}}', "bad_filter"),
    (27, ' \n{"query": "a", "columns": ["Findings"]}\n ', "ok"),
]


def test_request_validation(spark):
    reqs = spark.createDataFrame([(i, None, b) for i, b, _ in BODIES], "request_id bigint, issued_at timestamp, body string")
    got = {r.request_id: (r.status, r.reason) for r in search.validate_requests(reqs).collect()}
    for i, _, reason in BODIES:
        assert got[i] == (("ok", None) if reason == "ok" else ("rejected", reason)), i
    parsed = search.validate_requests(reqs).where("request_id = 13").first()
    assert (parsed.filter_attr, parsed.filter_value, parsed.n) == ("diagnosis_category", "Oncology", 2)
    assert search.validate_requests(reqs).where("request_id = 20").first().n == 3_000_000_000


def test_a_request_without_a_limit_gets_ten_hits(spark):
    # Cases and the request are made up for the test.
    rows = [(0, i, f"R{i:02}", "Oncology", "2016", f"therapy number {i}") for i in range(30)]
    raw = spark.createDataFrame(rows, "load_id int, row_id long, reference_id string, diagnosis_category string, report_year string, findings string")
    bodies = [(1, '{"query": "therapy", "columns": ["Findings"]}'), (2, '{"query": "therapy", "columns": ["Findings"], "limit": 12}')]
    accepted = search.accepted_requests(spark.createDataFrame(bodies, "request_id bigint, body string"))
    hits = search.search(search.postings(raw), search.documents(raw), accepted)
    assert Counter(h.request_id for h in hits.collect()) == {1: 10, 2: 12}


def test_large_limit_returns_every_hit_beside_a_bad_request(spark):
    post, docs = _frames(spark)
    bodies = [(1, json.dumps({"query": "therapy", "columns": ["Findings"], "limit": 3_000_000_000})), (2, BODIES[14][1])]
    accepted = search.accepted_requests(spark.createDataFrame(bodies, "request_id bigint, body string"))
    hits = search.search(post, docs, accepted).collect()
    assert len(hits) == 4 and {h.request_id for h in hits} == {1}


def test_response_round_trip(spark):
    post, docs = _frames(spark)
    reqs = spark.createDataFrame(
        [(1, None, json.dumps({"query": "therapy", "columns": ["Findings", "Report_Year"], "limit": 3})),
         (2, None, json.dumps({"query": "zzz", "columns": ["Findings"]}))],
        "request_id bigint, issued_at timestamp, body string",
    )
    accepted = search.accepted_requests(reqs)
    hits = search.search(post, docs, accepted)
    resp = search.responses(hits, accepted)
    assert json.loads(resp.where("request_id = 2").first().response) == {"results": []}
    flat = search.flatten_responses(resp).orderBy("request_id", "position").collect()
    shown = search.hits_with_columns(hits, accepted).orderBy("request_id", "rank").collect()
    assert [(r.position, r.findings, r.report_year, r.diagnosis_category, r.text_match) for r in flat] == [
        (r.rank - 1, r.findings, r.report_year, r.diagnosis_category, r.text_match) for r in shown
    ]


def test_search_reads_only_the_buckets_of_its_terms(spark, tmp_path):
    post, _ = _frames(spark)
    wh = Warehouse(spark, str(tmp_path))
    wh.write_load(post.drop("load_id"), "postings", 0, sort_within=["term"], partition_by="term_bucket")
    stored = search.of_terms(wh.read_load("postings", 0), spark.createDataFrame([("therapy",)], "term string"))
    assert stored.where("term = 'therapy'").count() == 4
    plan = stored._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters:"):].split("]")[0]
    assert "term_bucket" in filters


def test_a_search_passes_on_only_documents_that_can_be_listed(spark):
    """Most documents match; the pairs of request and document stay where they are scored."""
    texts = [(0, i, f"R{i % 700}", "A", "2016", "fusion " * (1 + i % 7) + "word " * (i % 97)) for i in range(2000)]
    raw = spark.createDataFrame(
        texts, "load_id int, row_id long, reference_id string, diagnosis_category string, report_year string, findings string")
    post, docs = search.postings(raw), search.documents(raw)
    asked = search.plain_requests("fusion word", 10, spark=spark)
    assert search.scored_documents(post, docs, asked).count() < 1000
    hits = search.search(post, docs, asked).orderBy("rank").collect()
    assert [(r.reference_id, r.text_match, r.cosine_similarity) for r in hits] == brute_search([t[1:] for t in texts], "fusion word", 10)


def test_an_index_stores_postings_as_lists(spark, tmp_path):
    """A term of many documents takes a few rows, and searches of the stored lists find what single postings give."""
    texts = [(0, i, f"R{i}", "A", "2016", "spinal fusion " * (1 + i % 3) + f"case{i}", f"f{i % 2}" if i % 5 else None) for i in range(400)]
    raw = spark.createDataFrame(
        texts, "load_id int, row_id long, reference_id string, diagnosis_category string, report_year string, findings string, file_name string")
    wh = Warehouse(spark, str(tmp_path))
    wh.write_load(search.posting_lists(raw).drop("load_id"), "postings", 0, sort_within=["term"], partition_by="term_bucket")
    stored = wh.read_load("postings", 0)
    assert stored.where("term = 'fusion'").count() <= 3 * raw.rdd.getNumPartitions()
    rows = lambda post: sorted((r.row_id, r.term, r.tf, r.file_name, tuple(r.places)) for r in post.collect())
    expected = sorted(
        (i, term, len(at), name, tuple(at)) for _, i, *_, text, name in texts for term in set(brute_tokens(text))
        for at in [[n for n, word in enumerate(brute_tokens(text)) if word == term]] if name)
    assert rows(search.each_posting(stored, places=True).where("file_name is not null")) == expected
    asked, docs = search.plain_requests("fusion", 7, spark=spark), search.documents(raw)
    hits = lambda post: sorted((r.rank, r.reference_id, r.text_match, r.cosine_similarity) for r in search.search(post, docs, asked).collect())
    assert hits(stored) == hits(search.postings(raw))


def test_storing_an_index_shuffles_nothing(spark, tmp_path, monkeypatch):
    raw = spark.createDataFrame([(0, 1, "R", "A", "2016", "spinal fusion")],
                                "load_id int, row_id long, reference_id string, diagnosis_category string, report_year string, findings string")
    monkeypatch.setattr(type(raw), "repartition", lambda *_: pytest.fail("postings are dealt out anew"))
    Warehouse(spark, str(tmp_path)).write_load(
        search.posting_lists(raw).drop("load_id"), "postings", 0, sort_within=["term"], partition_by="term_bucket")
