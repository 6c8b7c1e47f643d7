"""The case fact: one row per case with its five dimension keys, text and enrichment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.cleaning import normalized, year_number
from reviewstar.operators.dimensions import DATE, PAIR_DIMENSIONS
from reviewstar.operators.joins import lookup_join

# Case ids that are sent to every task to look for them in the fact; more are joined with a shuffle.
BROADCAST_IDS = 1_000_000

FACT_COLUMNS = (
    "reference_id",
    "diagnosis_sk",
    "treatment_sk",
    "patient_sk",
    "review_sk",
    "date_sk",
    "findings",
    "sentiment",
    "summary",
)


def eligible_cases(raw: DataFrame) -> DataFrame:
    """Raw rows that can enter the fact: a case id and a year. Repeats are all kept."""
    return raw.where(F.col("reference_id").isNotNull() & F.col("report_year").isNotNull())


def build_fact(raw: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Swap each row's attributes for dimension keys, looked up on normalized values.

    Rows without an id or a year are left out. The name of a row's landing file is kept if it has one. Each dimension is broadcast after its size is
    checked, so the fact is never shuffled for a lookup.
    """
    rows = eligible_cases(raw)
    origin = [c for c in ("file_name",) if c in rows.columns]
    keyed = rows.select(
        "reference_id",
        *origin,
        *[normalized(a).alias(a) for spec in PAIR_DIMENSIONS for a in spec.attrs],
        year_number("report_year").alias("report_year"),
        "findings",
        "sentiment",
        "summary",
    )
    for spec in PAIR_DIMENSIONS:
        keyed = lookup_join(keyed, dims[spec.table].select(spec.key, *spec.attrs), list(spec.attrs))
    keyed = lookup_join(keyed, dims[DATE.table].select(DATE.key, "report_year"), ["report_year"])
    return keyed.select(*FACT_COLUMNS, *origin)


def known_ids(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """The fact's rows with the id of any of ``rows``.

    The fact grows with every load, so it isn't shuffled for this: the ids of the new rows go to its rows
    as long as they are few enough.
    """
    return lookup_join(fact, rows.select("reference_id").distinct(), "reference_id", "left_semi", limit=BROADCAST_IDS)


def new_cases(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Eligible raw rows whose case id the fact does not hold yet (first write wins)."""
    rows = eligible_cases(raw)
    return rows.join(known_ids(fact.select("reference_id"), rows).distinct(), "reference_id", "left_anti")


def corrected_cases(lines: DataFrame, earlier: DataFrame, staying: DataFrame, first_loads: DataFrame) -> DataFrame:
    """Raw rows that enter the fact when files are corrected.

    ``lines`` are the corrected files' new rows. One enters unless a load before its file's own brought its
    id. ``earlier`` are raw rows of other files that had to give way to a corrected file's old row; they enter
    if nothing holds their id now, those of the first such load. ``staying`` are the fact rows that remain, and
    ``first_loads`` tells the load (``first_load``) that first brought each ``file_name``.
    """
    rows = lookup_join(eligible_cases(lines), first_loads, "file_name")
    known = lookup_join(known_ids(staying.select("reference_id", "file_name"), rows), first_loads, "file_name", "left")
    known = known.groupBy("reference_id").agg(F.min(F.coalesce("first_load", F.lit(0))).alias("known_since"))
    entering = rows.join(known, "reference_id", "left").where("known_since is null or known_since >= first_load")

    free = new_cases(earlier, staying.select("reference_id").unionByName(entering.select("reference_id")))
    first = free.groupBy("reference_id").agg(F.min("load_id").alias("load_id"))
    return entering.drop("known_since", "first_load").unionByName(free.join(first, ["reference_id", "load_id"], "left_semi"))
