"""Star jobs of the first load: dimensions, fact, and the checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.operators import dimensions as dims_mod
from reviewstar.operators import quality
from reviewstar.operators.fact import FACT_COLUMNS
from reviewstar.operators.star_schema import data_dictionary
from reviewstar.plans import loads
from reviewstar.plans.common import first_load
from reviewstar.sources import landing
from reviewstar.sources.tables import Warehouse
from reviewstar.functions.cleaning import null_token



def dimension_source(spec, cases: DataFrame) -> DataFrame:
    """The landing columns that a dimension is built from, null tokens applied."""
    attrs = dims_mod.source_columns(spec)
    return landing.with_null_tokens(cases.select(*attrs), attrs)


def _dimension(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    wh = Warehouse.fresh(spark, spec.table)
    loads.write_star(wh, dims_mod.build_dimension(spec, dimension_source(spec, landing.read_case_file(spark, data_dir))), spec.table, 0)
    wh.commit(0)
    return wh.read(spec.table).select(*spec.columns)


def dim_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized diagnosis pairs with keys 100, 105, ..."""
    return _dimension(spark, data_dir, dims_mod.DIAGNOSIS)


def dim_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized treatment pairs with keys 200, 207, ..."""
    return _dimension(spark, data_dir, dims_mod.TREATMENT)


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized age range and gender pairs with keys 400, 401, ..."""
    return _dimension(spark, data_dir, dims_mod.PATIENT)


def dim_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct normalized review type and determination pairs with keys 300, 302, ..."""
    return _dimension(spark, data_dir, dims_mod.REVIEW)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report year with its decade and four-year bin, keys 1, 2, ..."""
    return _dimension(spark, data_dir, dims_mod.DATE)


def _star(spark: SparkSession, data_dir: str, name: str):
    wh, _ = first_load(spark, data_dir, loads.STAR_ONLY, name)
    return wh, {t: wh.read(t) for t in loads.STAR_TABLES}


def fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case fact of the first load: five dimension keys, findings, sentiment and summary."""
    wh, tables = _star(spark, data_dir, "fact")
    return tables["fact_imr"].select(*FACT_COLUMNS)


def silver_initial_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each star table written by the first load."""
    wh, tables = _star(spark, data_dir, "silver")
    return quality.row_counts([(t, tables[t]) for t in loads.STAR_TABLES])


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data dictionary of the star: the declared columns stored with each table of the first load."""
    _, tables = _star(spark, data_dir, "schema")
    return data_dictionary(tables)


def check_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the raw table, the fact and the five dimensions after the first load."""
    wh, _ = _star(spark, data_dir, "layers")
    return loads.layer_counts(wh, 0)


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL foreign keys in the fact, one count per dimension key."""
    _, tables = _star(spark, data_dir, "nullkeys")
    return quality.null_keys(tables["fact_imr"])


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary- and unique-key violations in the star of the first load."""
    _, tables = _star(spark, data_dir, "uniquekeys")
    return quality.unique_keys(tables)


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and width violations in the star's declared text columns."""
    _, tables = _star(spark, data_dir, "columnrules")
    return quality.column_rules(tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose dimension key has no dimension row, per foreign key."""
    _, tables = _star(spark, data_dir, "foreignkeys")
    return quality.foreign_keys(tables["fact_imr"], tables)


def check_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows against distinct case ids."""
    return quality.id_uniqueness(landing.with_null_tokens(landing.read_case_file(spark, data_dir)))


def approx_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct case ids over the historical file and every delivered delta line."""
    cases = landing.read_case_file(spark, data_dir).select("reference_id")
    lines = landing.read_deliveries(spark, data_dir).select("reference_id")
    ids = cases.unionByName(lines).select(null_token("reference_id").alias("reference_id"))
    return quality.approx_id_uniqueness(ids)
