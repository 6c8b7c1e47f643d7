"""Published results over a handful of made-up cases, against values worked out by hand."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reviewstar.operators import quality
from reviewstar.plans import bronze, builds, enrichment, gold, incremental, silver
from reviewstar.sources import landing
from reviewstar.sources.landing import CASE_COLUMNS, DELIVERY_SCHEMA
from reviewstar.sources.tables import Warehouse


def case(ref, year, diagnosis="A", determination="Upheld", findings="best", age="41-50"):
    return (ref, year, diagnosis, diagnosis.strip().lower(), "T", "t", determination, "Medical Necessity", age, "Female", findings)


# Made up for the tests. C1 is there twice, one case has no year, one no id, one no findings.
CASES = [
    case("C1", "2015", findings="Best therapy. Not best."), case("C1", " 2015", " A ", "Overturned"),
    case("C2", "NULL"), case("null", "2016"), case("C3", "2016", "B", "Overturned", ""),
]
# f1 comes twice and resends C1; f2 brings a new diagnosis.
LINES = [
    (*case("SAM1", "2017", findings="never best"), "in/f1.csv", 1, datetime(2025, 1, 1)),
    (*case("C1", "2017", determination="Overturned"), "in/f1.csv", 2, datetime(2025, 1, 1)),
    (*case("SAM1", "2017", findings="never better"), "in/f1.csv", 1, datetime(2025, 2, 1)),
    (*case("C1", "2017", determination="Overturned"), "in/f1.csv", 2, datetime(2025, 2, 1)),
    (*case("SAM2", "2018", "Z", "Overturned", "NULL"), "in/f2.csv", 1, datetime(2025, 3, 1)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("landing"))
    spark.createDataFrame(CASES, landing.CASE_SCHEMA).write.parquet(f"{path}/review_cases.parquet")
    spark.createDataFrame(LINES, DELIVERY_SCHEMA).write.parquet(f"{path}/review_deltas.parquet")
    spark.createDataFrame([("best", 3)], landing.LEXICON_SCHEMA).write.parquet(f"{path}/sentiment_lexicon.parquet")
    return path


def pairs(df):
    return {r[0]: r[1] for r in df.collect()}


def test_delta_append_and_previews(spark, folder):
    rows = bronze.bronze_delta_append(spark, folder).collect()
    assert sorted((r.reference_id or "", r.file_name or "", r.sentiment is None) for r in rows) == [
        ("", "", False), ("C1", "", False), ("C1", "", False), ("C1", "in/f1.csv", True), ("C2", "", False), ("C3", "", True),
        ("SAM1", "in/f1.csv", True), ("SAM2", "in/f2.csv", True)]
    assert {(r.reference_id, r.findings) for r in bronze.delta_preview(spark, folder).collect()} == {("SAM1", "never best"), ("SAM2", None)}
    shown = {r.findings: (r.sentiment, r.summary) for r in enrichment.enriched_preview(spark, folder).collect()}
    assert shown["Best therapy. Not best."] == (0.0, "Best therapy. Not best.") and shown[None] == (None, None)


def test_id_estimates(spark, folder):
    row = silver.approx_id_uniqueness(spark, folder).first()
    assert (row.total_records, round(row.approx_unique_ids), round(row.approx_duplicates)) == (10, 5, 5)


def test_reports_after_a_delta_load(spark, folder):
    rows = gold.gold_refresh(spark, folder).collect()
    assert {r.report for r in rows} == {"gold_year_determination", "gold_diag_treat_outcome", "gold_demographics_outcome"}
    years = {(r.report_year, r.determination): (r.num_reviews, r.avg_sentiment) for r in rows if r.report == "gold_year_determination"}
    best = 3 / math.sqrt(9 + 15)
    assert years == {(2015, "Upheld"): (1, 0.0), (2015, "Overturned"): (1, best), (2016, "Overturned"): (1, None),
                     (2017, "Upheld"): (1, -best), (2018, "Overturned"): (1, None)}
    areas = {(r.attr1, r.attr2, r.report_year, r.determination) for r in rows if r.report == "gold_diag_treat_outcome"}
    assert ("Z", "T", 2018, "Overturned") in areas and len(areas) == 5
    assert {(r.attr1, r.attr2) for r in rows if r.report == "gold_demographics_outcome"} == {("41-50", "Female")}


def test_counts_around_a_delta_load(spark, folder):
    assert gold.check_fact_after_load(spark, folder).collect() == [("After Load", "FACT_IMR", 5)]
    before = gold.check_gold_before(spark, folder).collect()
    assert {(r.status, r.aggregated_rows, r.total_reviews_processed) for r in before} == {("Before Load", 3, 3)} and len(before) == 3
    assert {*pairs(gold.check_gold_after(spark, folder)).values()} == {5}
    assert pairs(gold.layer_reconciliation(spark, folder)) == {
        "raw_rows": 8, "raw_rows_with_id_and_year": 6, "fact_rows": 5, "resent_rows_skipped": 1,
        "gold_year_determination": 5, "gold_diag_treat_outcome": 5, "gold_demographics_outcome": 5}
    # One full load would also take the case that was sent again.
    assert gold.incremental_vs_full_report(spark, folder).collect() == [(2017, "Overturned", 0, 1)]


def test_star_after_a_delta_load(spark, folder):
    sizes = {r.table_name: (r.rows_before, r.rows_after) for r in incremental.silver_incremental_build(spark, folder).collect()}
    assert sizes == {"dim_diagnosis": (2, 3), "dim_treatment": (1, 1), "dim_patient": (1, 1), "dim_review": (2, 2),
                     "dim_date": (2, 4), "fact_imr": (3, 5)}
    newest = {(r.dimension, r.sk, r.attr1, r.attr2) for r in incremental.newest_dimension_members(spark, folder).collect()}
    assert {("dim_diagnosis", 110, "Z", "z"), ("dim_date", 4, "2018", "2017-2020"), ("dim_patient", 400, "41-50", "Female")} <= newest
    assert {r.reference_id for r in incremental.delta_cases_in_fact(spark, folder).collect()} == {"SAM1", "SAM2"}


def test_builds_report_every_table(spark, folder):
    first = pairs(builds.initial_build(spark, folder))
    assert first == {"imr_raw": 5, "dim_diagnosis": 2, "dim_treatment": 1, "dim_patient": 1, "dim_review": 2, "dim_date": 2, "fact_imr": 3,
                     "imr_year_determination": 3, "imr_diag_treat_outcome": 3, "imr_demographics_outcome": 3, "search_terms": 3}
    later = pairs(builds.incremental_build(spark, folder))
    assert (later["imr_raw"], later["fact_imr"], later["search_terms"]) == (8, 5, 4)


def test_quarantined_rows_agree_with_their_counts(spark, folder):
    rows = bronze.quarantine_review(spark, folder)
    counted = rows.groupBy("rule", "reference_id").count().collect()
    assert sorted(map(str, counted)) == sorted(str(r).replace("rows=", "count=") for r in bronze.bronze_validation(spark, folder).collect())
    assert {(r.rule, r.reference_id) for r in rows.collect()} == {
        ("duplicate_id", "C1"), ("null_year", "C2"), ("null_id", None), ("null_findings", "C3")}


def test_damaged_star_is_reported(spark, folder):
    _, tables = silver._star(spark, folder, "damaged")
    assert all(r.null_rows == r.too_long_rows == 0 for r in silver.check_column_rules(spark, folder).collect())
    long = F.when(F.col("reference_id") == "C3", F.repeat(F.lit("x"), F.lit(51))).otherwise(F.col("reference_id"))
    missing = F.when(F.col("reference_id") != "C3", F.col("diagnosis_sk")).otherwise(F.lit(999))
    fact = tables["fact_imr"].withColumns({"diagnosis_sk": missing, "review_sk": F.lit(None).cast("long")}).withColumn("reference_id", long)
    damaged = {**tables, "fact_imr": fact}
    rules = {(r.table_name, r.column_name): (r.null_rows, r.too_long_rows) for r in quality.column_rules(damaged).collect()}
    assert rules["fact_imr", "reference_id"] == (0, 1)
    assert pairs(quality.foreign_keys(fact, damaged))["FK_DIAGNOSIS"] == 1
    assert pairs(quality.null_keys(fact))["NULL Review_SK"] == 3
    repeated = {(r.table_name, r.key_columns): (r.duplicate_values, r.duplicate_rows) for r in quality.unique_keys(damaged).collect()}
    assert repeated["fact_imr", "reference_id"] == (1, 2) and repeated["dim_date", "report_year"] == (0, 0)


def test_star_schema_is_stored_with_the_tables(spark, folder):
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in silver.star_schema(spark, folder).collect()}
    assert len(rows) == 27
    assert rows["dim_date", "four_year_bin"] == (4, "string", 20, False, None, None)
    assert rows["fact_imr", "review_sk"] == (5, "bigint", None, True, "foreign", "dim_review")
    assert rows["dim_patient", "age_range"] == (2, "string", 50, False, "unique", None)


def test_columns_are_read_by_position(spark, tmp_path):
    renamed = spark.createDataFrame(CASES, landing.CASE_SCHEMA).toDF(*(f"field {i}" for i in range(len(CASE_COLUMNS))))
    renamed.write.option("parquet.enable.dictionary", "false").parquet(f"{tmp_path}/review_cases.parquet")
    assert sorted(r.reference_id or "" for r in bronze.bronze_initial_load(spark, str(tmp_path)).collect()) == ["", "C1", "C1", "C2", "C3"]


def test_csv_files_to_reports(spark, folder, tmp_path):
    options = dict(header=True, quoteAll=True, quote='"', escape='"', emptyValue='""')
    spark.createDataFrame(CASES, landing.CASE_SCHEMA).toDF(*map(str, range(11))).write.options(**options).csv(f"{tmp_path}/history")
    first = [line[:11] for line in LINES if line[13].month != 2]
    unreadable = case("SAM3", "unknown")
    for name, lines in (("f1", first[:2]), ("f2", [*first[2:], unreadable])):
        spark.createDataFrame(lines, landing.CASE_SCHEMA).coalesce(1).write.options(**options).csv(f"{tmp_path}/new/file={name}")
    lexicon = landing.read_lexicon(spark, folder)
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    got = builds.reports_from_csv(wh, f"{tmp_path}/history", f"{tmp_path}/new", lexicon)
    assert sorted(map(str, got.collect())) == sorted(map(str, gold.gold_refresh(spark, folder).collect()))
    assert [r.reference_id for r in wh.read("unreadable_years").collect()] == ["SAM3"] and wh.read("imr_raw").count() == 9
    again = builds.reports_from_csv(wh, f"{tmp_path}/history", f"{tmp_path}/new", lexicon)  # files already loaded
    assert again.count() == got.count() and wh.last_committed() == 1
    with pytest.raises(Exception, match="report_year is not an integer"):
        builds.load_history(Warehouse(spark, f"{tmp_path}/strict"), spark.createDataFrame([unreadable], landing.CASE_SCHEMA), lexicon)
