"""Every operator takes empty tables, null values, repeated rows and columns named like its own."""

import pytest
from pyspark.sql import functions as F

from reviewstar.llm import (
    decontamination, license_scan, near_duplicates, page_text, quality_classifier, quality_rules, secret_scan,
    source_mixing, substring_dedup, token_counts,
)

BENCHMARK = [("a", "one two three four five six seven eight nine ten eleven"), (None, None), ("b", "")]
LONG = " ".join(f"word{i % 977}" for i in range(60_000))
# Made up for the test: the token is no real credential.
ROWS = [
    (1, "plain text of a few words", "en", "s1"),
    (1, "plain text of a few words", "en", "s1"),
    (None, "plain text of a few words", None, None),
    (2, None, "en", None),
    (3, "", None, "s1"),
    (None, None, None, None),
    (4, " \t\n ", "de", "s2"),
    (5, LONG, "en", "s1"),
    (6, 'token = "0123456789abcdef0123" and <|*#', "en", "s2"),
]
CLASHING = ("id", "key", "row", "size", "spans", "hash", "fingerprint", "text_key", "live", "check", "copies", "words", "label")


def score(documents):
    labels = documents.sparkSession.createDataFrame([(1, 1), (6, 0), (None, 1), (2, None)], "doc_id long, quality int")
    model = quality_classifier.train(documents, labels, "quality")
    return documents.select("doc_id", quality_classifier.quality_score(documents, model).alias("score"))


def benchmark(documents):
    return documents.sparkSession.createDataFrame(BENCHMARK, "item_id string, text string")


OPERATORS = {
    "tokens": lambda d: token_counts.count_tokens(d, [b" plain", b"te", b"xt"]),
    "quality": score,
    "benchmark": lambda d: decontamination.find_benchmark_windows(d, benchmark(d)),
    "benchmark in blocks": lambda d: decontamination.find_benchmark_windows(d, benchmark(d), block_bytes=20),
    "duplicates": near_duplicates.near_duplicate_groups,
    "passages": substring_dedup.remove_repeated_passages,
    "secrets": secret_scan.scan_secrets,
    "masked secrets": secret_scan.mask_secrets,
    "rules": quality_rules.judge_documents,
    "mix": source_mixing.mix_sources,
    "licenses": license_scan.scan_licenses,
    "pages": lambda d: page_text.extract_main_text(d, "doc_id", "source", "text"),
}


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return rows.withColumns({name: F.lit("x") for name in CLASHING}).repartition(3)


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_every_document(documents, name):
    got = OPERATORS[name](documents)
    assert sorted(str(r["doc_id"]) for r in got.collect()) == sorted(str(r[0]) for r in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(documents, name):
    assert OPERATORS[name](documents.where("false")).collect() == []


def test_row_keeping_operators_keep_columns(documents):
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 6]
    clean = decontamination.drop_contaminated(documents, benchmark(documents), block_bytes=20)
    assert clean.columns == documents.columns and clean.count() == len(ROWS)
    mixed = source_mixing.mixed_documents(documents)
    assert sorted(mixed.columns) == sorted(documents.columns)
    for operator in (near_duplicates.drop_near_duplicates, source_mixing.mixed_documents):
        assert operator(documents.where("false")).count() == 0
