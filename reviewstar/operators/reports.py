"""Outcome reports: review counts and mean sentiment per group of dimension values.

Each report joins the fact to the dimensions it groups by (broadcast after a size check) and
aggregates with a map-side partial aggregate, so a group holding a large share of the fact
never lands whole in one task. Only the key columns and sentiment are read from the fact.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewstar.operators.dimensions import DATE, DIAGNOSIS, PATIENT, REVIEW, TREATMENT
from reviewstar.operators.joins import lookup_join


@dataclass(frozen=True)
class Report:
    name: str
    table: str
    dims: tuple  # dimension specs joined to the fact
    keys: tuple[str, ...]  # group keys, in output order


# The three published reports.
YEAR_DETERMINATION = Report(
    "gold_year_determination", "imr_year_determination", (DATE, REVIEW), ("report_year", "determination"),
)
DIAG_TREAT_OUTCOME = Report(
    "gold_diag_treat_outcome",
    "imr_diag_treat_outcome",
    (DATE, DIAGNOSIS, TREATMENT, REVIEW),
    ("report_year", "diagnosis_category", "treatment_category", "determination"),
)
DEMOGRAPHICS_OUTCOME = Report(
    "gold_demographics_outcome",
    "imr_demographics_outcome",
    (DATE, PATIENT, REVIEW),
    ("report_year", "age_range", "patient_gender", "determination"),
)
REPORTS = (YEAR_DETERMINATION, DIAG_TREAT_OUTCOME, DEMOGRAPHICS_OUTCOME)


def outcome_report(report: Report, fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Group keys, ``num_reviews`` (fact rows) and ``avg_sentiment`` (mean of non-NULL values).

    If the fact tells which sentiments are a language model's (``model_scored``), these are counted too.
    """
    flags = [c for c in ("model_scored",) if c in fact.columns]
    rows = fact.select(*[spec.key for spec in report.dims], "sentiment", *flags)
    for spec in report.dims:
        wanted = [c for c in spec.columns if c == spec.key or c in report.keys]
        rows = lookup_join(rows, dims[spec.table].select(*wanted), spec.key)
    return rows.groupBy(*report.keys).agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.avg("sentiment").alias("avg_sentiment"),
        *(F.count_if(flag).alias(flag) for flag in flags),
    )


def stacked_reports(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The three reports in one frame: ``report``, ``report_year``, ``attr1``, ``attr2``, ``determination``."""
    parts = []
    for report in REPORTS:
        df = tables[report.table]
        middle = [k for k in report.keys if k not in ("report_year", "determination")]
        attr1 = F.col(middle[0]) if middle else F.lit(None).cast("string")
        attr2 = F.col(middle[1]) if middle else F.lit(None).cast("string")
        parts.append(df.select(
            F.lit(report.name).alias("report"),
            "report_year",
            attr1.alias("attr1"),
            attr2.alias("attr2"),
            "determination",
            "num_reviews",
            "avg_sentiment",
            *(c for c in ("model_scored",) if c in df.columns),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
