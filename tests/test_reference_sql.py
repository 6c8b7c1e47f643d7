"""The Spark jobs against their reference SQL, run by DuckDB on the smallest data folder."""

import duckdb
import pytest

from reviewstar.plans import bronze, enrichment, gold, incremental, reference_sql, silver

CASES = {
    "dim_diagnosis": (silver.dim_diagnosis, reference_sql.DIM_DIAGNOSIS_SQL),
    "dim_treatment": (silver.dim_treatment, reference_sql.DIM_TREATMENT_SQL),
    "dim_patient": (silver.dim_patient, reference_sql.DIM_PATIENT_SQL),
    "dim_review": (silver.dim_review, reference_sql.DIM_REVIEW_SQL),
    "dim_date": (silver.dim_date, reference_sql.DIM_DATE_SQL),
    "bronze_initial_load": (bronze.bronze_initial_load, reference_sql.BRONZE_INITIAL_LOAD_SQL),
    "csv_null_tokens": (bronze.csv_null_tokens, reference_sql.CSV_NULL_TOKENS_SQL),
    "check_id_uniqueness": (silver.check_id_uniqueness, reference_sql.CHECK_ID_UNIQUENESS_SQL),
    "text_sentiment": (enrichment.text_sentiment, reference_sql.TEXT_SENTIMENT_SQL),
    "silver_initial_build": (silver.silver_initial_build, reference_sql.SILVER_INITIAL_BUILD_SQL),
    "gold_year_determination": (gold.gold_year_determination, reference_sql.GOLD_YEAR_DETERMINATION_SQL),
    "gold_diag_treat_outcome": (gold.gold_diag_treat_outcome, reference_sql.GOLD_DIAG_TREAT_OUTCOME_SQL),
    "gold_demographics_outcome": (gold.gold_demographics_outcome, reference_sql.GOLD_DEMOGRAPHICS_OUTCOME_SQL),
    "bronze_validation": (bronze.bronze_validation, reference_sql.BRONZE_VALIDATION_SQL),
    "check_layer_counts": (silver.check_layer_counts, reference_sql.CHECK_LAYER_COUNTS_SQL),
    "check_null_keys": (silver.check_null_keys, reference_sql.CHECK_NULL_KEYS_SQL),
    "check_foreign_keys": (silver.check_foreign_keys, reference_sql.CHECK_FOREIGN_KEYS_SQL),
    "check_unique_keys": (silver.check_unique_keys, reference_sql.CHECK_UNIQUE_KEYS_SQL),
    "dim_diagnosis_incremental": (incremental.dim_diagnosis_incremental, reference_sql.DIM_DIAGNOSIS_INCREMENTAL_SQL),
    "dim_treatment_incremental": (incremental.dim_treatment_incremental, reference_sql.DIM_TREATMENT_INCREMENTAL_SQL),
    "dim_patient_incremental": (incremental.dim_patient_incremental, reference_sql.DIM_PATIENT_INCREMENTAL_SQL),
    "dim_review_incremental": (incremental.dim_review_incremental, reference_sql.DIM_REVIEW_INCREMENTAL_SQL),
    "dim_date_incremental": (incremental.dim_date_incremental, reference_sql.DIM_DATE_INCREMENTAL_SQL),
}


def _normal(rows):
    out = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in ("review_cases", "review_deltas", "sentiment_lexicon"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, duck, small_dir, name):
    job, sql = CASES[name]
    got = job(spark, small_dir)
    expected = duck.sql(sql)
    assert got.columns == expected.columns
    assert _normal(got.collect()) == _normal(expected.fetchall())
