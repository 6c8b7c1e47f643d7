"""Delta-load jobs: growing dimensions and fact, literal NOT IN rules, and replays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.functions.cleaning import normalized
from reviewstar.operators import dimensions as dims_mod
from reviewstar.operators.fact import FACT_COLUMNS
from reviewstar.operators.joins import lookup_join
from reviewstar.operators.keys import assign_keys
from reviewstar.operators.relational import not_in_pairs, not_in_values
from reviewstar.operators.star_schema import declared
from reviewstar.plans import loads
from reviewstar.plans.common import inputs, one_delta_load, staged_delta
from reviewstar.plans.silver import dimension_source
from reviewstar.sources.landing import earliest_deliveries, with_null_tokens
from reviewstar.sources.tables import Warehouse

DIMENSIONS_ONLY = loads.DIMENSIONS_ONLY


def _grown_dimension(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    src = inputs(spark, data_dir)
    wh = Warehouse.fresh(spark, spec.table + "-delta")
    loads.write_star(wh, dims_mod.build_dimension(spec, dimension_source(spec, src.cases)), spec.table, 0)
    wh.commit(0)
    lines = dimension_source(spec, earliest_deliveries(src.deliveries))
    loads.write_star(wh, dims_mod.grow_dimension(spec, wh.read(spec.table, 0), lines), spec.table, 1)
    wh.commit(1)
    return wh.read(spec.table).select(*spec.columns)


def dim_diagnosis_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis dimension after a delta load: unseen members appended after the largest key."""
    return _grown_dimension(spark, data_dir, dims_mod.DIAGNOSIS)


def dim_treatment_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment dimension after a delta load."""
    return _grown_dimension(spark, data_dir, dims_mod.TREATMENT)


def dim_patient_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient dimension after a delta load."""
    return _grown_dimension(spark, data_dir, dims_mod.PATIENT)


def dim_review_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review dimension after a delta load."""
    return _grown_dimension(spark, data_dir, dims_mod.REVIEW)


def dim_date_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension after a delta load: unseen years with their decade and bin."""
    return _grown_dimension(spark, data_dir, dims_mod.DATE)


def fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after a delta load: cases whose id the fact lacked are appended, nothing updated."""
    wh, _ = one_delta_load(spark, data_dir, loads.STAR_ONLY, "factdelta")
    return wh.read("fact_imr").select(*FACT_COLUMNS)


def silver_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star table sizes before and after one delta load; repeating the load adds nothing."""
    wh, src = one_delta_load(spark, data_dir, loads.STAR_ONLY, "silverdelta")
    again = loads.pending_deliveries(wh, src.deliveries)
    if again.limit(1).count() > 0:  # only files not loaded yet would make a second load
        loads.delta_load(wh, again, src.lexicon, loads.STAR_ONLY)
    before, after = 0, wh.last_committed()
    parts = [
        wh.read(t, after).agg(
            F.count_if(F.col("load_id") <= before).alias("rows_before"),
            F.count(F.lit(1)).alias("rows_after"),
        ).select(F.lit(t).alias("table_name"), "rows_before", "rows_after")
        for t in loads.STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def dim_diagnosis_delta_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """New diagnosis members under the literal rule: raw pairs tested with NOT IN against members."""
    wh, _, load_id = staged_delta(spark, data_dir, DIMENSIONS_ONLY, "aswritten")
    raw = loads.raw_after_append(wh, load_id)
    a, b = dims_mod.DIAGNOSIS.attrs
    passing = not_in_pairs(raw.select(a, b), (a, b), wh.read(dims_mod.DIAGNOSIS.table, 0))
    return passing.select(normalized(a).alias(a), normalized(b).alias(b)).distinct()


def fact_new_cases_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows picked by the literal ``reference_id NOT IN (fact ids)``, counted per id."""
    wh, _, load_id = staged_delta(spark, data_dir, loads.STAR_ONLY, "notin")
    raw = loads.raw_after_append(wh, load_id)
    passing = not_in_values(raw, "reference_id", wh.read("fact_imr", 0))
    return passing.groupBy("reference_id").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count("report_year").alias("with_year")
    )


def _stacked_dimensions(wh: Warehouse) -> DataFrame:
    parts = []
    for spec in dims_mod.ALL_DIMENSIONS:
        df = wh.read(spec.table)
        if isinstance(spec, dims_mod.YearDimension):
            attr1, attr2 = F.col("report_year").cast("string"), F.col("four_year_bin")
        else:
            attr1, attr2 = F.col(spec.attrs[0]), F.col(spec.attrs[1])
        parts.append(df.select(F.lit(spec.table).alias("dimension"), F.col(spec.key).cast("long").alias("sk"), attr1.alias("attr1"), attr2.alias("attr2")))
    return reduce(DataFrame.unionByName, parts)


# Members shown per dimension when inspecting a delta load.
NEWEST_SHOWN = {"dim_diagnosis": 10, "dim_treatment": 10, "dim_patient": 1, "dim_review": 4, "dim_date": 6}


def newest_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members with the largest keys of each dimension after a delta load."""
    wh, _ = one_delta_load(spark, data_dir, DIMENSIONS_ONLY, "newest")
    stacked = _stacked_dimensions(wh)
    parts = [stacked.where(F.col("dimension") == d).orderBy(F.desc("sk")).limit(n) for d, n in NEWEST_SHOWN.items()]
    return reduce(DataFrame.unionByName, parts)


def delta_cases_in_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of delta cases (ids containing 'SAM') after a delta load."""
    wh, _ = one_delta_load(spark, data_dir, loads.STAR_ONLY, "deltafact")
    return wh.read("fact_imr").where(F.col("reference_id").contains("SAM")).select(*FACT_COLUMNS)


def replay_delta_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final dimension keys after loading each delta delivery as its own load, in arrival order.

    Keys depend on that order: each load's new members get the next keys. A new member belongs to the
    first delivery that has it, so one pass finds all loads at once, however many deliveries there
    are. Each load is a partition of its own, as if they had run one by one.
    """
    src = inputs(spark, data_dir)
    wh = Warehouse.fresh(spark, "replay")
    lines = earliest_deliveries(src.deliveries)
    arrivals = assign_keys(
        lines.select("arrived_at", "file_name").distinct(), ["arrived_at", "file_name"], "load_id", first=1, step=1).checkpoint()
    for spec in dims_mod.ALL_DIMENSIONS:
        loads.write_star(wh, dims_mod.build_dimension(spec, dimension_source(spec, src.cases)), spec.table, 0)
        attrs = dims_mod.source_columns(spec)
        delivered = lookup_join(lines.select("arrived_at", "file_name", *attrs), arrivals, ["arrived_at", "file_name"])
        grown = dims_mod.grow_by_load(spec, wh.read(spec.table, 0), with_null_tokens(delivered, attrs))
        wh.write_loads(declared(grown, spec.table, "load_id"), spec.table)
    wh.commit(arrivals.count())
    return _stacked_dimensions(wh)
