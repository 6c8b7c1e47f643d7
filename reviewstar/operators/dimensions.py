"""Star dimensions: distinct normalized members with surrogate keys.

Four dimensions hold a pair of text attributes; the date dimension holds a year with its decade
and four-year bin. Members are insert-only: a load adds unseen members with the next keys of
the sequence and never changes an existing key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.cleaning import bin_end, bin_label, bin_start, decade, normalized, year_number
from reviewstar.operators.joins import lookup_join
from reviewstar.operators.keys import assign_keys, next_first_key


@dataclass(frozen=True)
class PairDimension:
    """A dimension keyed by two normalized text attributes."""

    table: str
    key: str
    attrs: tuple[str, str]
    first: int
    step: int
    widths: tuple[int, int] = (255, 255)

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attrs]


@dataclass(frozen=True)
class YearDimension:
    """The date dimension: one member per report year."""

    table: str = "dim_date"
    key: str = "date_sk"
    first: int = 1
    step: int = 1

    @property
    def columns(self) -> list[str]:
        return [self.key, "report_year", "decade", "four_year_bin", "four_year_bin_start", "four_year_bin_end"]


# The review star: table, key, natural key, and the sequence each key is drawn from.
DIAGNOSIS = PairDimension("dim_diagnosis", "diagnosis_sk", ("diagnosis_category", "diagnosis_sub_category"), 100, 5)
TREATMENT = PairDimension("dim_treatment", "treatment_sk", ("treatment_category", "treatment_sub_category"), 200, 7)
REVIEW = PairDimension("dim_review", "review_sk", ("review_type", "determination"), 300, 2)
PATIENT = PairDimension("dim_patient", "patient_sk", ("age_range", "patient_gender"), 400, 1, (50, 50))
DATE = YearDimension()

PAIR_DIMENSIONS = (DIAGNOSIS, TREATMENT, PATIENT, REVIEW)
ALL_DIMENSIONS = (DIAGNOSIS, TREATMENT, PATIENT, REVIEW, DATE)


def source_columns(spec: PairDimension | YearDimension) -> list[str]:
    """The natural key, which is also what the raw table calls the columns it comes from."""
    return list(spec.attrs) if isinstance(spec, PairDimension) else ["report_year"]


def members(spec: PairDimension | YearDimension, raw: DataFrame, *others: str) -> DataFrame:
    """Natural keys of all raw rows, repeats included, with the columns named in ``others``.

    Pairs are normalized and come from every row, with or without id and year; years are never NULL.
    """
    if isinstance(spec, PairDimension):
        return raw.select(*(normalized(a).alias(a) for a in spec.attrs), *others)
    return raw.select(year_number("report_year").alias("report_year"), *others).where(F.col("report_year").isNotNull())


def with_year_attributes(df: DataFrame) -> DataFrame:
    y = F.col("report_year")
    return df.withColumns({
        "decade": decade(y),
        "four_year_bin": bin_label(y),
        "four_year_bin_start": bin_start(y),
        "four_year_bin_end": bin_end(y),
    })


def build_dimension(spec: PairDimension | YearDimension, raw: DataFrame) -> DataFrame:
    """The dimension of a first load: all members, keys from the start of the sequence."""
    return grow_dimension(spec, None, raw)


def grow_dimension(spec: PairDimension | YearDimension, existing: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Members of ``raw`` absent from ``existing``, keyed after the largest stored key.

    Members are compared on normalized values, so a padded or NULL raw value whose member
    exists adds nothing. Returns only the new members; the caller appends them.
    """
    return _keyed(spec, existing, members(spec, raw).distinct())


def grow_by_load(spec: PairDimension | YearDimension, existing: DataFrame, raw: DataFrame) -> DataFrame:
    """What :func:`grow_dimension` adds if the raw rows of each ``load_id`` are loaded one after another.

    A member belongs to the first load that has it, and the keys of a load follow those of the loads
    before. Returns the new members with their ``load_id``.
    """
    first_seen = members(spec, raw, "load_id").groupBy(*source_columns(spec)).agg(F.min("load_id").alias("load_id"))
    return _keyed(spec, existing, first_seen, "load_id")


def _keyed(spec: PairDimension | YearDimension, existing: DataFrame | None, found: DataFrame, *before: str) -> DataFrame:
    """The found members absent from ``existing``, keyed in the order of ``before`` and the natural key."""
    natural, first = source_columns(spec), spec.first
    if existing is not None:
        found = lookup_join(found, existing.select(*natural), natural, "left_anti")
        first = next_first_key(existing, spec.key, spec.first, spec.step)
    keyed = assign_keys(found, [*before, *natural], spec.key, first, spec.step)
    if isinstance(spec, YearDimension):
        keyed = with_year_attributes(keyed)
    return keyed.select(*spec.columns, *before)
