"""Raw-layer jobs: landing, null tokens, delta append and raw validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.operators import quality
from reviewstar.plans import loads
from reviewstar.plans.common import staged_delta
from reviewstar.sources import landing
from reviewstar.sources.tables import Warehouse

RAW_ONLY = loads.Stages(dimensions=False, fact=False, index=False, reports=False, checks=False)


def bronze_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical file into the raw layer: 11 text fields, null tokens applied, no enrichment yet."""
    wh = Warehouse.fresh(spark, "bronze")
    loads.land_initial(wh, landing.read_case_file(spark, data_dir))
    wh.commit(0)
    return loads.raw_view(wh)


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: values the null-token rule turns into NULL, real NULLs, and kept values."""
    return quality.null_token_profile(landing.read_case_file(spark, data_dir), landing.CASE_COLUMNS)


def _appended(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _, load_id = staged_delta(spark, data_dir, RAW_ONLY, "append")
    return loads.raw_after_append(wh, load_id)


def bronze_delta_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table after appending every delta file not loaded before, each file's first delivery only.

    Historical rows keep their enrichment; appended lines carry their file name and no enrichment yet.
    """
    return _appended(spark, data_dir).select(*landing.CASE_COLUMNS, "file_name", "sentiment", "summary")


def delta_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly appended delta cases (ids containing 'SAM', case-sensitive) right after the append."""
    rows = _appended(spark, data_dir)
    return rows.where(F.col("reference_id").contains("SAM")).select(*loads.RAW_COLUMNS)


def bronze_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending raw rows counted per rule and case id; offending rows are also quarantined."""
    return quality.rule_counts(_quarantined(spark, data_dir))


def quarantine_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quarantined raw row in full, under each rule that it breaks."""
    return _quarantined(spark, data_dir).select(F.explode("rules").alias("rule"), *landing.CASE_COLUMNS)


def _quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of a fresh load of the historical file."""
    wh = Warehouse.fresh(spark, "validate")
    raw = loads.land_initial(wh, landing.read_case_file(spark, data_dir))
    wh.write_load(quality.raw_rule_violations(raw.drop("load_id")), "quarantine", 0)
    wh.commit(0)
    return wh.read("quarantine")
