"""How cases and outcomes change over time: versions of each case, distinct cases by span, shifts between years."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.functions.cleaning import normalized, year_number
from reviewstar.operators.outcomes import OVERTURNED, outcome
from reviewstar.sources.landing import CASE_COLUMNS

# Size of a stored summary of distinct ids, as a power of two; estimates are off by about 1 %.
SUMMARY_BITS = 14


def case_versions(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of each case: ``reference_id``, ``version``, ``valid_from``, ``valid_to`` and the case's values.

    Both frames hold raw case rows. The history comes first, its rows having no time; then each arrival brings
    one state, told by the last line of the last file. A state that equals the one before is no new version. The
    current version has no ``valid_to``.
    """
    names = [c for c in CASE_COLUMNS if c != "reference_id"]
    kinds = {"report_year": year_number("report_year"), "findings": F.col("findings")}
    values = F.struct(*(kinds.get(c, normalized(c)).alias(c) for c in names))
    missing_last = F.struct(*(x for c in names for x in (values[c].isNull().alias(f"no_{c}"), values[c].alias(c))))
    known = F.col("reference_id").isNotNull()
    first = history.where(known).groupBy("reference_id").agg(F.min_by(values, missing_last).alias("values")).withColumn(
        "valid_from", F.lit(None).cast("timestamp"))
    later = deliveries.where(known).groupBy("reference_id", F.col("arrived_at").alias("valid_from")).agg(
        F.max_by(values, F.struct("file_name", "line_no")).alias("values"))
    in_order = Window.partitionBy("reference_id").orderBy(F.asc_nulls_first("valid_from"))
    states = first.unionByName(later).withColumn("before", F.lag("values").over(in_order))
    changed = states.where(F.col("before").isNull() | ~F.col("values").eqNullSafe(F.col("before")))
    return changed.select(
        "reference_id", F.row_number().over(in_order).alias("version"), "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "values.*")


def case_summaries(cases: DataFrame, month: Column) -> DataFrame:
    """A small summary of the distinct case ids of each month, year and determination, which can be merged later."""
    eligible = cases.where(F.col("reference_id").isNotNull() & F.col("report_year").isNotNull())
    return eligible.groupBy(
        month.alias("month"), year_number("report_year").alias("report_year"), normalized("determination").alias("determination"),
    ).agg(F.hll_sketch_agg("reference_id", SUMMARY_BITS).alias("summary"))


def cases_by_span(summaries: DataFrame) -> DataFrame:
    """Distinct cases of each group in every span of months, from their summaries alone.

    ``month`` is NULL for what came before the first month. Spans from ``first_month`` NULL include it.
    """
    months: Sequence[date] = sorted(r[0] for r in summaries.select("month").dropna().distinct().collect())  # calendar months
    every = F.array(*map(F.lit, months)).cast("array<date>")
    began = F.concat(F.filter(every, lambda m: m <= F.col("month")), F.array(F.lit(None).cast("date")))
    ended = F.filter(every, lambda m: F.col("month").isNull() | (m >= F.col("month")))
    first = F.when(F.col("month").isNull(), F.array(F.lit(None).cast("date"))).otherwise(began)
    spans = summaries.select("*", F.explode(first).alias("first_month")).select("*", F.explode(ended).alias("last_month"))
    return spans.groupBy("first_month", "last_month", "report_year", "determination").agg(
        F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double").alias("approx_cases"))


@F.arrow_udf(T.DoubleType())
def _two_sided(z: pa.Array) -> pa.Array:
    return pa.array([math.erfc(abs(x.as_py()) / math.sqrt(2)) for x in z], pa.float64())


def outcome_shifts(cases: DataFrame, area: Sequence[str]) -> DataFrame:
    """For each area and year, how the share of overturned denials differs from the year before.

    ``cases`` has ``determination``, ``report_year`` and the columns of ``area``. ``z_score`` tests both shares for
    being equal, ``p_value`` is two-sided, and ``q_value`` bounds the share of false finds among all rows up to it
    (Benjamini and Hochberg, 1995).
    """
    decided = cases.withColumn("outcome", outcome("determination")).where(F.col("outcome").isNotNull())
    counted = decided.groupBy(*area, "report_year").agg(
        F.count("*").alias("reviews"), F.count_if(F.col("outcome") == OVERTURNED).alias("overturned"))
    before = counted.select(
        *area, (F.col("report_year") + 1).alias("report_year"), F.col("reviews").alias("previous_reviews"), F.col("overturned").alias("previous_overturned"))
    both = counted.join(before, [*area, "report_year"])
    share = (F.col("overturned") + F.col("previous_overturned")) / (F.col("reviews") + F.col("previous_reviews"))
    spread = F.sqrt(share * (1 - share) * (1 / F.col("reviews") + 1 / F.col("previous_reviews")))
    difference = F.col("overturned") / F.col("reviews") - F.col("previous_overturned") / F.col("previous_reviews")
    tested = both.withColumn("z_score", F.when((share > 0) & (share < 1), difference / spread).otherwise(0.0)).withColumn("p_value", _two_sided("z_score"))
    # One row an area and year: few enough for one order over all of them.
    order = Window.orderBy("p_value")
    ranked = tested.withColumn("scaled", F.col("p_value") * F.count("*").over(Window.partitionBy()) / F.count("*").over(order))
    q_value = F.least(F.lit(1.0), F.min("scaled").over(Window.orderBy(F.desc("p_value"))))
    return ranked.withColumn("q_value", q_value).drop("scaled")
