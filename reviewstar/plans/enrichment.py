"""Enrichment jobs: sentiment and summary of each case's findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.operators.enrichment import enrich, enrichment
from reviewstar.operators.model_answers import pending_texts, with_answers
from reviewstar.plans import bronze, loads
from reviewstar.plans.common import inputs, one_delta_load
from reviewstar.sources.landing import read_responses, with_null_tokens
from reviewstar.sources.tables import Warehouse


def text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment in [-1, 1] of every raw row's findings."""
    src = inputs(spark, data_dir, deliveries=False)
    rows = with_null_tokens(src.cases)
    return enrich(rows, src.lexicon).select("reference_id", "findings", "sentiment")


def text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sentence extractive summary of every raw row's findings."""
    src = inputs(spark, data_dir, deliveries=False)
    rows = with_null_tokens(src.cases)
    return rows.select("reference_id", "findings", enrichment(F.col("findings"), {})["summary"].alias("summary"))


def enrich_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table of the first load with sentiment and summary filled for every row."""
    src = inputs(spark, data_dir, deliveries=False)
    wh = Warehouse.fresh(spark, "enrich")
    loads.land_initial(wh, src.cases, src.lexicon)
    wh.commit(0)
    return loads.raw_view(wh)


def enrich_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after a delta append and enrichment of the rows still pending."""
    wh, src = one_delta_load(spark, data_dir, loads.Stages(dimensions=False, fact=False, index=False, reports=False, checks=False), "pending")
    return wh.read("imr_raw").select("reference_id", "findings", "file_name", "sentiment", "summary")


def enriched_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten enriched cases to eyeball sentiment and summary."""
    return enrich_all(spark, data_dir).select("reference_id", "findings", "sentiment", "summary").limit(10)


def _answered(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = with_null_tokens(inputs(spark, data_dir, deliveries=False).cases)
    return with_answers(cases, read_responses(spark, data_dir))


def model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hosted model's sentiment of every raw row's findings, from its stored answers; NULL where it gave none."""
    return _answered(spark, data_dir).select("reference_id", "findings", F.col("model_sentiment").alias("sentiment"))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hosted model's summary of every raw row's findings, from its stored answers; NULL where it gave none."""
    return _answered(spark, data_dir).select("reference_id", "findings", F.col("model_summary").alias("summary"))


def model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts to send to the hosted model after a delta load, written as a table: each text once."""
    wh = Warehouse.fresh(spark, "requests")
    wh.write_load(pending_texts(bronze.bronze_delta_append(spark, data_dir), read_responses(spark, data_dir)), "model_requests", 0)
    return wh.read_load("model_requests", 0).drop("load_id")
