"""Loads through all layers: the first load of the historical file and later delta loads.

Order of writes in every load: raw rows, index postings, dimensions, fact, reports, checks, and
last the commit row that makes the load visible. Each write overwrites only this load's
partition, so a load that stopped part-way is repeated by running it again: it gets the same
load id (the last committed id plus one), recomputes the same rows and overwrites them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.cleaning import is_year_number
from reviewstar.operators import dimensions as dims_mod
from reviewstar.operators import fact as fact_mod
from reviewstar.operators import quality, reports, search
from reviewstar.operators.enrichment import enrich, enrich_pending
from reviewstar.operators.joins import lookup_join
from reviewstar.operators.model_answers import with_model_values
from reviewstar.operators.star_schema import declared
from reviewstar.sources.landing import CASE_COLUMNS, earliest_deliveries, with_null_tokens
from reviewstar.sources.tables import Warehouse

RAW_COLUMNS = (*CASE_COLUMNS, "sentiment", "summary")
STAR_TABLES = ("dim_diagnosis", "dim_treatment", "dim_patient", "dim_review", "dim_date", "fact_imr")
REPORT_TABLES = tuple(r.table for r in reports.REPORTS)


@dataclass(frozen=True)
class Stages:
    """Which stages a load runs after it has written the raw rows. The fact needs the dimensions."""

    enrich: bool = True
    dimensions: bool = True
    fact: bool = True
    index: bool = True
    reports: bool = True
    checks: bool = True
    # A year that is no integer fails the load, unless it is to count as missing. Its row then stays in
    # the raw layer, goes to the table ``unreadable_years``, and enters neither dimension nor fact.
    unreadable_years_missing: bool = False


ALL_STAGES = Stages()
STAR_ONLY = Stages(index=False, reports=False, checks=False)
DIMENSIONS_ONLY = Stages(enrich=False, fact=False, index=False, reports=False, checks=False)


def landed_rows(cases: DataFrame) -> DataFrame:
    """Landing rows as raw rows: null tokens applied, a row id, no enrichment yet.

    The row id is unique within a load; with the load id it keys a raw row (and an index
    document). It is fixed when the load's raw partition is written.
    """
    base = with_null_tokens(cases)
    if "file_name" not in base.columns:
        base = base.withColumn("file_name", F.lit(None).cast("string"))
    return base.select(
        F.monotonically_increasing_id().alias("row_id"),
        *CASE_COLUMNS,
        "file_name",
        F.lit(None).cast("double").alias("sentiment"),
        F.lit(None).cast("string").alias("summary"),
    )


def star_rows(wh: Warehouse, raw: DataFrame, load_id: int, stages: Stages) -> DataFrame:
    """A load's raw rows as the star reads them."""
    if not stages.unreadable_years_missing:
        return raw
    unreadable = F.col("report_year").isNotNull() & ~is_year_number("report_year")
    wh.write_load(raw.where(unreadable).drop("load_id"), "unreadable_years", load_id)
    return raw.withColumn("report_year", F.when(~unreadable, F.col("report_year")))


def write_star(wh: Warehouse, df: DataFrame, table: str, load_id: int) -> None:
    """Write one load of a star table under its declared schema; the name of a row's file is kept beside it."""
    wh.write_load(declared(df, table, *search.origin(df)), table, load_id)


def read_dimensions(wh: Warehouse, through: int) -> dict[str, DataFrame]:
    return {spec.table: wh.read(spec.table, through) for spec in dims_mod.ALL_DIMENSIONS}


def _write_index(wh: Warehouse, raw_load: DataFrame, load_id: int) -> None:
    _at_once(lambda write: write(), [
        lambda: wh.write_load(search.posting_lists(raw_load), "postings", load_id, sort_within=["term"], partition_by="term_bucket"),
        lambda: wh.write_load(search.documents(raw_load), "documents", load_id, sort_within=search.DOC_KEY),
    ])


def _at_once(write: Callable[[Any], None], parts: Iterable[Any]) -> None:
    """Write tables that don't depend on each other as jobs that share the cluster; any failure is raised."""
    parts = list(parts)
    with ThreadPoolExecutor(len(parts)) as pool:
        list(pool.map(write, parts))


def _write_reports(wh: Warehouse, load_id: int, fact: DataFrame | None = None) -> None:
    fact = wh.read("fact_imr", load_id) if fact is None else fact
    dims = read_dimensions(wh, load_id)
    _at_once(lambda report: wh.write_load(reports.outcome_report(report, fact, dims), report.table, load_id), reports.REPORTS)


def _write_checks(wh: Warehouse, load_id: int) -> None:
    raw = wh.read("imr_raw", load_id)
    fact = wh.read("fact_imr", load_id)
    checks = {
        "check_id_uniqueness": quality.id_uniqueness(raw),
        "check_layer_counts": layer_counts(wh, load_id),
        "check_null_keys": quality.null_keys(fact),
    }
    _at_once(lambda table: wh.write_load(checks[table], table, load_id), checks)


def layer_counts(wh: Warehouse, through: int) -> DataFrame:
    names = [("BRONZE.IMR_RAW", "imr_raw")] + [(f"SILVER.{t.upper()}", t) for t in ("fact_imr", "dim_diagnosis", "dim_treatment", "dim_patient", "dim_review", "dim_date")]
    return quality.row_counts([(label, wh.read(t, through)) for label, t in names])


def _spread(cases: DataFrame) -> DataFrame:
    """The cases over all cores, where their files have fewer splits than that."""
    cores = cases.sparkSession.sparkContext.defaultParallelism
    return cases.repartition(cores) if cases.rdd.getNumPartitions() < cores else cases


def land_initial(wh: Warehouse, cases: DataFrame, lexicon: DataFrame | None = None) -> DataFrame:
    """Write the historical file as the raw rows of load 0, enriched when a lexicon is given."""
    raw = landed_rows(_spread(cases))
    if lexicon is not None:
        raw = enrich(raw, lexicon)
    wh.write_load(raw, "imr_raw", 0)
    return wh.read_load("imr_raw", 0)


def initial_load(wh: Warehouse, cases: DataFrame, lexicon: DataFrame, stages: Stages = ALL_STAGES) -> int:
    """Load the historical case file as load 0 and build every layer from it."""
    load_id = 0
    raw = land_initial(wh, cases, lexicon if stages.enrich else None)
    if stages.index:
        _write_index(wh, raw, load_id)
    raw = star_rows(wh, raw, load_id, stages)
    if stages.dimensions:
        _at_once(lambda spec: write_star(wh, dims_mod.build_dimension(spec, raw), spec.table, load_id), dims_mod.ALL_DIMENSIONS)
    if stages.fact:
        write_star(wh, fact_mod.build_fact(raw, read_dimensions(wh, load_id)), "fact_imr", load_id)
    if stages.reports:
        _write_reports(wh, load_id)
    if stages.checks:
        _write_checks(wh, load_id)
    wh.commit(load_id)
    return load_id


def pending_deliveries(wh: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Lines of the first delivery of each file name that no committed load has loaded."""
    first = earliest_deliveries(deliveries)
    loaded = wh.loaded_files().select("file_name")
    return first.join(loaded, "file_name", "left_anti")


def stage_delta(wh: Warehouse, lines: DataFrame) -> int:
    """Append new landing lines to the raw layer, not yet enriched. Returns the load id."""
    load_id = wh.last_committed() + 1
    wh.write_load(landed_rows(lines), "imr_raw_staged", load_id)
    return load_id


def raw_after_append(wh: Warehouse, load_id: int) -> DataFrame:
    """The raw table right after the append: committed rows plus the staged, unenriched ones."""
    return wh.read("imr_raw", load_id - 1).unionByName(wh.read_load("imr_raw_staged", load_id))


def corrected_deliveries(wh: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each loaded file that was delivered again since."""
    loaded = wh.loaded_files().groupBy("file_name").agg(F.max("arrived_at").alias("loaded_at"))
    latest = deliveries.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    newer = latest.join(loaded, "file_name").where(F.col("arrived_at") > F.col("loaded_at"))
    return deliveries.join(newer, ["file_name", "arrived_at"], "left_semi")


def _cases_of_correction(wh: Warehouse, new_raw: DataFrame, load_id: int) -> DataFrame:
    """Raw rows that the fact gets when this load corrects files."""
    before = F.col("load_id") < load_id
    staying = wh.read("fact_imr", load_id).where(before)
    corrected = new_raw.select("file_name").distinct()
    gone = lookup_join(wh.read("fact_imr", load_id - 1), corrected, "file_name", "left_semi").select("reference_id").distinct()
    earlier = lookup_join(wh.read("imr_raw", load_id).where(before & (F.col("load_id") > 0)), gone, "reference_id", "left_semi")
    first_loads = wh.loaded_files(load_id - 1).groupBy("file_name").agg(F.min("load_id").alias("first_load"))
    return fact_mod.corrected_cases(new_raw, earlier, staying, first_loads)


def delta_load(wh: Warehouse, lines: DataFrame, lexicon: DataFrame, stages: Stages = ALL_STAGES, corrects: bool = False) -> int:
    """Carry landing lines through every layer as one load; returns its id.

    ``lines`` are delivered lines (with ``file_name`` and ``arrived_at``); files already loaded
    must be removed by the caller (see :func:`pending_deliveries`). If the load ``corrects`` files, its
    lines take the place of all that earlier loads have of these files (see :func:`corrected_deliveries`).
    """
    load_id = stage_delta(wh, lines)
    before = load_id - 1
    if corrects:
        wh.start_correction(load_id, lines.select("file_name").distinct())
    staged = wh.read_load("imr_raw_staged", load_id).drop("load_id")
    # Only the staged rows are pending: every committed row was enriched before its commit, so
    # its sentiment is NULL only where its findings are NULL, which enrichment leaves NULL.
    enriched = enrich_pending(staged, lexicon) if stages.enrich else staged
    wh.write_load(enriched.select("row_id", *CASE_COLUMNS, "file_name", "sentiment", "summary"), "imr_raw", load_id)
    new_raw = wh.read_load("imr_raw", load_id)
    if stages.index:
        _write_index(wh, new_raw, load_id)
    new_raw = star_rows(wh, new_raw, load_id, stages)
    if stages.dimensions:
        _at_once(
            lambda spec: write_star(wh, dims_mod.grow_dimension(spec, wh.read(spec.table, before), new_raw), spec.table, load_id),
            dims_mod.ALL_DIMENSIONS)
    if stages.fact:
        cases = _cases_of_correction(wh, new_raw, load_id) if corrects else fact_mod.new_cases(new_raw, wh.read("fact_imr", before))
        write_star(wh, fact_mod.build_fact(cases, read_dimensions(wh, load_id)), "fact_imr", load_id)
    if stages.reports:
        wh.write_load(gold_totals(wh, before, "Before Load"), "gold_before", load_id)
        _write_reports(wh, load_id)
        wh.write_load(gold_after(wh, load_id), "check_gold_after", load_id)
    if stages.checks:
        _write_checks(wh, load_id)
    wh.commit(load_id, lines.select("file_name", "arrived_at"))
    return load_id


def rescore(wh: Warehouse, responses: DataFrame) -> None:
    """Put a language model's stored answers in place of sentiments and summaries, in raw table, fact and reports.

    Both tables are written anew beside the old ones, since any of their rows may hold an answered text. If no
    value would change, and the reports tell already how many rows the model has scored, nothing is written.
    """
    before = wh.last_committed()
    load_id = before + 1
    raw = with_model_values(wh.read("imr_raw", before), responses)
    if "model_scored" in wh.read_snapshot(REPORT_TABLES[0], before).columns and raw.where("changed").isEmpty():
        return
    fact = with_model_values(wh.read("fact_imr", before), responses)
    tables = {"imr_raw": raw.drop("changed", "model_scored"), "fact_imr": declared(fact, "fact_imr", *search.origin(fact), "model_scored", "load_id")}
    _at_once(lambda table: wh.write_rewritten(tables[table], table, load_id), tables)
    _write_reports(wh, load_id, wh.read_rewritten("fact_imr", load_id))
    wh.commit(load_id, rewrites=tables)


def gold_totals(wh: Warehouse, through: int, status: str) -> DataFrame:
    """Rows and review totals of each report as of a load."""
    parts = []
    for table in REPORT_TABLES:
        df = wh.read_snapshot(table, through)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("aggregated_rows"),
            F.sum("num_reviews").cast("long").alias("total_reviews_processed"),
        ).select(F.lit(status).alias("status"), F.lit(table.upper()).alias("table_name"), "aggregated_rows", "total_reviews_processed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gold_after(wh: Warehouse, through: int) -> DataFrame:
    return gold_totals(wh, through, "After Load").select(
        "table_name", F.col("total_reviews_processed").alias("total_reviews_tracked")
    )


def raw_view(wh: Warehouse, through: int | None = None) -> DataFrame:
    """The raw table in its published column order."""
    return wh.read("imr_raw", through).select(*RAW_COLUMNS)
