"""Published corpus results over a few made-up documents, against values worked out by hand, and the pipeline."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewstar.llm import queries

LONG = " ".join(f"word{i}" for i in range(60))
PASSAGE = "one two three four five six seven eight nine ten"
# Made up for the tests; the token is no real credential.
DOCUMENTS = [
    (1, f"Say {PASSAGE} {PASSAGE}", "en", "a"), (2, "Token: 'abcdefghijkl'", "en", "a"), (3, None, None, None), (4, "", "en", "b"),
    (5, f"{LONG}\n{LONG}", "en", "b"), (6, "CC BY. All rights reserved", "en", "b"), (6, "CC BY. All rights reserved", "en", "b"),
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    write(DOCUMENTS, "doc_id long, text string, lang string, source string", "documents")
    write([("b", PASSAGE.upper()), ("a", f"{PASSAGE} eleven"), (None, None)], "item_id string, text string", "benchmark")
    write([(i, int(i % 2), 0) for i in range(1, 7)], "doc_id long, quality int, toxic int", "labels")
    return path


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_digests(spark, folder):
    found = rows(queries.contaminated_documents(spark, folder))
    assert (found[1].n_words, found[1].n_hit, found[1].n_items, found[1].contaminated) == (21, 20, 2, True)
    assert found[1].items_sha256 == sha("a,b") and found[3].items_sha256 == sha("") and not found[3].contaminated

    secrets = rows(queries.document_secrets(spark, folder))
    assert (secrets[2].n_assign, secrets[2].n_access, secrets[2].n_hex) == (1, 0, 0)
    assert secrets[2].spans == "assign:0:20" and secrets[2].base_sha256 == sha("assign:0:20") and secrets[4].base_sha256 == sha("")

    passages = rows(queries.document_passages(spark, folder))
    assert (passages[5].n_words, passages[5].n_removed, passages[5].kept_sha256) == (120, 120, sha(""))
    assert passages[2].kept_sha256 == sha(DOCUMENTS[1][1])

    licenses = rows(queries.document_licenses(spark, folder))
    assert (licenses[6].n_base, licenses[6].first_word, licenses[6].last_word, licenses[6].base_labels) == (2, 0, 2, "cc-by,reserved")

    copies = queries.document_copies(spark, folder).where("doc_id = 6 or text_sha256 = '{}'".format(sha(""))).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in copies) == [(3, 4, 2, False), (4, 4, 2, True), (6, 6, 2, False), (6, 6, 2, True)]


def test_scores_tell_held_out_documents(spark, folder):
    scored = queries.document_quality(spark, folder).collect()
    held_out = {i for i in range(1, 7) if spark.range(1).select(F.crc32(F.lit(str(i)))).first()[0] % 4 == 2}
    assert {r.doc_id for r in scored if r.held_out} == held_out and len(scored) == len(DOCUMENTS)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)


def test_pipeline_on_odd_and_empty_tables(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "ACCEPTED_SCORE", 0.0)  # the few labels teach nothing
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
    found = rows(kept)
    assert set(found) <= {2, 5, 6} and 5 in found and found[5].copies >= 1 and found[5].text == DOCUMENTS[4][1]
    assert all("abcdefghijkl" not in r.text for r in found.values())
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    empty = corpus_pipeline.run(spark, str(tmp_path))
    assert empty.columns == kept.columns and empty.collect() == []
