"""Report jobs: the three outcome reports, their refresh after a delta load, and reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.operators import dimensions as dims_mod
from reviewstar.operators import reports
from reviewstar.operators.fact import build_fact, eligible_cases
from reviewstar.plans import loads
from reviewstar.plans.common import first_load, one_delta_load

REPORTS_ONLY = loads.Stages(index=False, checks=False)


def _initial_report(spark: SparkSession, data_dir: str, report: reports.Report) -> DataFrame:
    wh, _ = first_load(spark, data_dir, REPORTS_ONLY, report.table)
    return wh.read_snapshot(report.table).orderBy(*report.keys)


def gold_year_determination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean sentiment by report year and determination (outcomes over time)."""
    return _initial_report(spark, data_dir, reports.YEAR_DETERMINATION)


def gold_diag_treat_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean sentiment by year, diagnosis category, treatment category and determination."""
    return _initial_report(spark, data_dir, reports.DIAG_TREAT_OUTCOME)


def gold_demographics_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean sentiment by year, age range, gender and determination."""
    return _initial_report(spark, data_dir, reports.DEMOGRAPHICS_OUTCOME)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports rebuilt from the fact grown by one delta load, stacked."""
    wh, _ = one_delta_load(spark, data_dir, REPORTS_ONLY, "refresh")
    return reports.stacked_reports({t: wh.read_snapshot(t) for t in loads.REPORT_TABLES})


def check_fact_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled fact row count after a delta load."""
    wh, _ = one_delta_load(spark, data_dir, loads.STAR_ONLY, "factcount")
    return wh.read("fact_imr").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("After Load").alias("status"), F.lit("FACT_IMR").alias("table_name"), "row_count"
    )


def check_gold_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report's rows and review total, recorded before the rebuild of a delta load."""
    wh, _ = one_delta_load(spark, data_dir, REPORTS_ONLY, "goldbefore")
    return wh.read("gold_before").drop("load_id")


def check_gold_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rebuilt report's review total after a delta load."""
    wh, _ = one_delta_load(spark, data_dir, REPORTS_ONLY, "goldafter")
    return wh.read("check_gold_after").where(F.col("load_id") == wh.last_committed()).drop("load_id")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of raw, fact and report layers after a delta load, with the resent cases skipped."""
    wh, _ = one_delta_load(spark, data_dir, REPORTS_ONLY, "reconcile")
    last = wh.last_committed()
    raw = wh.read("imr_raw")
    fact_before = wh.read("fact_imr", last - 1).select("reference_id").distinct()
    resent = eligible_cases(wh.read_load("imr_raw", last)).join(fact_before, "reference_id", "left_semi")
    measures = [
        ("raw_rows", raw),
        ("raw_rows_with_id_and_year", eligible_cases(raw)),
        ("fact_rows", wh.read("fact_imr")),
        ("resent_rows_skipped", resent),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(m).alias("measure"), "value") for m, df in measures]
    for report in reports.REPORTS:
        total = wh.read_snapshot(report.table).agg(F.coalesce(F.sum("num_reviews"), F.lit(0)).cast("long").alias("value"))
        parts.append(total.select(F.lit(report.name).alias("measure"), "value"))
    return reduce(DataFrame.unionByName, parts)


def incremental_vs_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes-over-time groups whose counts differ between initial-plus-delta and one full load."""
    wh, _ = one_delta_load(spark, data_dir, REPORTS_ONLY, "versusfull")
    incremental = wh.read_snapshot(reports.YEAR_DETERMINATION.table)
    final_raw = wh.read("imr_raw").drop("load_id")
    full_dims = {spec.table: dims_mod.build_dimension(spec, final_raw) for spec in dims_mod.ALL_DIMENSIONS}
    full = reports.outcome_report(reports.YEAR_DETERMINATION, build_fact(final_raw, full_dims), full_dims)
    keys = ["report_year", "determination"]
    both = incremental.select(*keys, F.col("num_reviews").alias("num_reviews_incremental")).join(
        full.select(*keys, F.col("num_reviews").alias("num_reviews_full")), keys, "full_outer"
    )
    inc, ful = F.coalesce("num_reviews_incremental", F.lit(0)), F.coalesce("num_reviews_full", F.lit(0))
    return both.where(inc != ful).select(*keys, inc.cast("long").alias("num_reviews_incremental"), ful.cast("long").alias("num_reviews_full"))
