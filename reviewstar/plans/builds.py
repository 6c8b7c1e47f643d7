"""Entry points a scheduler runs: the first build and each later incremental build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.operators import quality, reports
from reviewstar.plans import loads
from reviewstar.sources import landing
from reviewstar.sources.tables import Warehouse

BUILT_TABLES = (
    "imr_raw",
    "dim_diagnosis",
    "dim_treatment",
    "dim_patient",
    "dim_review",
    "dim_date",
    "fact_imr",
)


def table_sizes(wh: Warehouse) -> DataFrame:
    """Row count of every written table, plus the number of distinct index terms."""
    parts = [(t, wh.read(t)) for t in BUILT_TABLES]
    parts += [(t, wh.read_snapshot(t)) for t in loads.REPORT_TABLES]
    parts.append(("search_terms", wh.read("postings").select("term").distinct()))
    return quality.row_counts(parts)


def load_history(warehouse: Warehouse, cases: DataFrame, lexicon: DataFrame, stages: loads.Stages = loads.ALL_STAGES) -> None:
    """First run: raw, enrichment, index, star, reports and checks from the historical cases.

    ``cases`` come from :func:`landing.read_case_csv` or :func:`landing.read_case_file`. Repeating it
    after a stop overwrites the partial load with the same rows; once committed it changes nothing.
    """
    if warehouse.last_committed() < 0:
        loads.initial_load(warehouse, cases, lexicon, stages)


def load_new_files(warehouse: Warehouse, deliveries: DataFrame, lexicon: DataFrame, stages: loads.Stages = loads.ALL_STAGES) -> None:
    """Later run: every delta file not loaded before (first delivery each) as one load.

    ``deliveries`` come from :func:`landing.read_delivery_csv` or :func:`landing.read_deliveries`. A run
    with no new files changes nothing.
    """
    pending = loads.pending_deliveries(warehouse, deliveries)
    if pending.limit(1).count() > 0:
        loads.delta_load(warehouse, pending, lexicon, stages)


def correct_files(warehouse: Warehouse, deliveries: DataFrame, lexicon: DataFrame, stages: loads.Stages = loads.ALL_STAGES) -> None:
    """Replace the rows of loaded files that were delivered again by their latest delivery, in every layer.

    A stopped run is repeated by running it again; a run without newer deliveries changes nothing.
    """
    corrected = loads.corrected_deliveries(warehouse, deliveries)
    if not corrected.isEmpty():
        loads.delta_load(warehouse, corrected, lexicon, stages, corrects=True)


def run_initial_build(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> Warehouse:
    """:func:`load_history` from a folder of landing tables."""
    load_history(warehouse, landing.read_case_file(spark, data_dir), landing.read_lexicon(spark, data_dir))
    return warehouse


def run_incremental_build(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> Warehouse:
    """:func:`load_new_files` from a folder of landing tables."""
    load_new_files(warehouse, landing.read_deliveries(spark, data_dir), landing.read_lexicon(spark, data_dir))
    return warehouse


def reports_from_csv(warehouse: Warehouse, history: str, new_files: str, lexicon: DataFrame) -> DataFrame:
    """The three reports, stacked, after loading a folder of historical and one of new CSV files.

    Years that can't be read count as missing.
    """
    stages = loads.Stages(index=False, checks=False, unreadable_years_missing=True)
    load_history(warehouse, landing.read_case_csv(warehouse.spark, history), lexicon, stages)
    load_new_files(warehouse, landing.read_delivery_csv(warehouse.spark, new_files), lexicon, stages)
    return reports.stacked_reports({t: warehouse.read_snapshot(t) for t in loads.REPORT_TABLES})


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports, stacked, after both builds and the correction of files that were delivered again."""
    wh = run_initial_build(spark, data_dir, Warehouse.fresh(spark, "corrections"))
    run_incremental_build(spark, data_dir, wh)
    correct_files(wh, landing.read_deliveries(spark, data_dir), landing.read_lexicon(spark, data_dir))
    return reports.stacked_reports({t: wh.read_snapshot(t) for t in loads.REPORT_TABLES})


def model_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports, stacked, after both builds and the change to the hosted model's stored answers."""
    wh = run_initial_build(spark, data_dir, Warehouse.fresh(spark, "model"))
    run_incremental_build(spark, data_dir, wh)
    loads.rescore(wh, landing.read_responses(spark, data_dir))
    return reports.stacked_reports({t: wh.read_snapshot(t) for t in loads.REPORT_TABLES})


def initial_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first build into a new warehouse and report each table's size."""
    wh = run_initial_build(spark, data_dir, Warehouse.fresh(spark, "initial"))
    return table_sizes(wh)


def incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first build, then one incremental build, and report each table's size."""
    wh = run_initial_build(spark, data_dir, Warehouse.fresh(spark, "incremental"))
    run_incremental_build(spark, data_dir, wh)
    return table_sizes(wh)
