"""One job per published result: reads the tables of a folder and returns the whole result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.llm import (
    decontamination, exact_duplicates, hard_negatives, license_scan, near_duplicates, page_text, quality_classifier, quality_rules, secret_scan,
    source_mixing, substring_dedup, token_counts, vector_codes,
)
from reviewstar.operators.joins import lookup_join

# Documents that score lower are rejected.
ACCEPTED_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), token_counts.read_vocabulary())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, and where they stand.

    ``base_sha256`` digests the patterned spans alone; ``spans`` also lists loose candidates that
    look live.
    """
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    kinds = {kind: i for i, kind in enumerate(secret_scan.KINDS)}
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kinds[kind])).cast("long")
    patterned = F.filter("secrets", lambda s: s.kind != kinds["loose"])
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        _sha256(secret_scan.span_list(patterned)).alias("base_sha256"),
        secret_scan.span_list(F.filter("secrets", lambda s: (s.kind != kinds["loose"]) | s.live)).alias("spans"),
        F.size(F.filter("secrets", lambda s: s.live)).cast("long").alias("n_live"),
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return source_mixing.mix_sources(_table(spark, data_dir, "documents")).drop("text_key")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License wording of every document: places of fixed phrases, labels and share of the text."""
    found = license_scan.scan_licenses(_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(labels, ",")
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        joined("phrase_labels").alias("base_labels"), joined("labels").alias("labels"), "score")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to passages of ten benchmark words, and of which items."""
    found = decontamination.find_benchmark_windows(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def _held_out(table: DataFrame) -> Column:
    """A fixed quarter of the documents, whose labels only measure a model."""
    return F.coalesce(F.crc32(table["doc_id"].cast("string")) % 4 == 2, F.lit(False))


def quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """A quality score for each of the documents, from a model that never saw the held-out labels."""
    model = quality_classifier.train(documents, labels.where(~_held_out(labels)), "quality")
    return quality_classifier.quality_score(documents, model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is high enough."""
    documents = _table(spark, data_dir, "documents")
    score = quality_score(documents, _table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", _held_out(documents).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates that it belongs to."""
    found = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "fingerprint", F.col("group_id").alias("component_id"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 words that stand elsewhere too are removed."""
    return substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-byte code of every embedding, and how much is lost by it."""
    coded, codebooks = vector_codes.compress_vectors(_table(spark, data_dir, "embeddings"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "its_label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return lookup_join(coded, by_label, F.col("label").eqNullSafe(F.col("its_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, with each seventh embedding's label moved on by one."""
    embeddings = _table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(embeddings.withColumn("label", moved), "vec_id % 50 = 0")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that is kept of all documents with its text."""
    return exact_duplicates.find_copies(_table(spark, data_dir, "documents"))
