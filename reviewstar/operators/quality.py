"""Data-quality checks across the layers. Each check returns a small DataFrame of counts.

Of the star's declared rules only types and NOT NULL hold on every write. Keys and widths are checked
here, by jobs that count violations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewstar.functions.cleaning import NULL_TOKENS, is_year_text
from reviewstar.operators.dimensions import ALL_DIMENSIONS, DATE, PAIR_DIMENSIONS
from reviewstar.operators.joins import lookup_join
from reviewstar.operators.star_schema import ID_WIDTH, YEAR_BIN_WIDTH


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def id_uniqueness(raw: DataFrame) -> DataFrame:
    """Total rows against distinct non-NULL ids; NULL ids count as duplicates."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("reference_id").alias("unique_reference_ids"),
    ).select(
        F.lit("Reference_ID Uniqueness Check").alias("check_name"),
        "total_records",
        "unique_reference_ids",
        (F.col("total_records") - F.col("unique_reference_ids")).alias("duplicates"),
    )


def approx_id_uniqueness(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct non-NULL ids."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.approx_count_distinct("reference_id", relative_error).cast("double").alias("approx_unique_ids"),
    ).withColumn("approx_duplicates", F.col("total_records") - F.col("approx_unique_ids"))


def row_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``table_name``, ``row_count`` for each named table."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables])


def null_keys(fact: DataFrame) -> DataFrame:
    """One row per fact key: ``issue`` 'NULL <Key>' and the number of fact rows where it is NULL."""
    keys = [spec.key for spec in ALL_DIMENSIONS]
    counts = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    labels = {k: "NULL " + "_".join(p.capitalize() for p in k.split("_")[:-1]) + "_SK" for k in keys}
    stack = ", ".join(f"'{labels[k]}', `{k}`" for k in keys)
    return counts.selectExpr(f"stack({len(keys)}, {stack}) as (issue, count)")


def unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of each declared primary and unique key of the star."""
    declared: list[tuple[str, list[str]]] = []
    for spec in PAIR_DIMENSIONS:
        declared += [(spec.table, [spec.key]), (spec.table, list(spec.attrs))]
    declared += [(DATE.table, [DATE.key]), (DATE.table, ["report_year"]), ("fact_imr", ["reference_id"])]
    parts = []
    for table, cols in declared:
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        # One partial aggregate per key value, then one row of totals.
        per_value = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).withColumn("has_null", any_null)
        repeated = (F.col("n") > 1) & ~F.col("has_null")
        parts.append(per_value.agg(
            F.count_if(repeated).alias("duplicate_values"),
            F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).alias("duplicate_rows"),
            F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).alias("null_rows"),
        ).select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(cols)).alias("key_columns"),
            F.col("duplicate_values").cast("long"),
            F.col("duplicate_rows").cast("long"),
            F.col("null_rows").cast("long"),
        ))
    return _union(parts)


def column_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NOT NULL and width violations of each declared text column of the star."""
    rules: list[tuple[str, str, int]] = []
    for spec in PAIR_DIMENSIONS:
        rules += [(spec.table, a, w) for a, w in zip(spec.attrs, spec.widths)]
    rules += [(DATE.table, "four_year_bin", YEAR_BIN_WIDTH), ("fact_imr", "reference_id", ID_WIDTH)]
    parts = []
    for table in dict.fromkeys(t for t, _, _ in rules):
        mine = [(c, w) for t, c, w in rules if t == table]
        counts = tables[table].agg(*[
            F.struct(
                F.count_if(F.col(c).isNull()).alias("null_rows"),
                F.count_if(F.length(c) > w).alias("too_long_rows"),
            ).alias(c)
            for c, w in mine
        ])
        for c, w in mine:
            parts.append(counts.select(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(w).cast("int").alias("max_length"),
                F.col(f"`{c}`.null_rows").alias("null_rows"),
                F.col(f"`{c}`.too_long_rows").alias("too_long_rows"),
            ))
    return _union(parts)


def foreign_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL key has no row in the dimension, per declared foreign key."""
    parts = []
    for spec in ALL_DIMENSIONS:
        name = "FK_" + spec.table.split("_", 1)[1].upper()
        keys = fact.select(spec.key).where(F.col(spec.key).isNotNull())
        orphans = lookup_join(keys, dims[spec.table].select(spec.key).distinct(), spec.key, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows")).select(F.lit(name).alias("constraint_name"), "orphan_rows"))
    return _union(parts)


def null_token_profile(landing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: values the null-token rule turns into NULL, real NULLs, and values kept."""
    aggs = []
    for c in columns:
        col = F.col(c)
        aggs.append(F.struct(
            F.count_if(col.isin(*NULL_TOKENS)).alias("token_null"),
            F.count_if(col.isNull()).alias("already_null"),
            F.count_if(col.isNotNull() & ~col.isin(*NULL_TOKENS)).alias("kept"),
        ).alias(c))
    counts = landing.agg(*aggs)
    return _union([
        counts.select(
            F.lit(c).alias("column_name"),
            F.col(f"`{c}`.token_null").alias("token_null"),
            F.col(f"`{c}`.already_null").alias("already_null"),
            F.col(f"`{c}`.kept").alias("kept"),
        )
        for c in columns
    ])


# Raw attribute width limits checked by the raw validation, after trimming spaces.
ATTRIBUTE_WIDTHS = {
    "diagnosis_category": 255,
    "diagnosis_sub_category": 255,
    "treatment_category": 255,
    "treatment_sub_category": 255,
    "determination": 255,
    "review_type": 255,
    "age_range": 50,
    "patient_gender": 50,
}


def raw_rule_violations(raw: DataFrame) -> DataFrame:
    """Raw rows with the list of rules each breaks (``rules``); rows breaking none are left out.

    The duplicate-id rule needs each id's row count. It comes from a partial aggregate of ids;
    the repeated ids are joined back (broadcast when their count is proven small, else a shuffle
    join whose hot ids adaptive execution splits).
    """
    id_counts = raw.where(F.col("reference_id").isNotNull()).groupBy("reference_id").agg(F.count(F.lit(1)).alias("id_rows"))
    dupes = id_counts.where(F.col("id_rows") > 1).select("reference_id", F.lit(True).alias("dup")).checkpoint()
    # Rows without an id skip the join (NULL keys would all land in one task).
    with_id = lookup_join(raw.where(F.col("reference_id").isNotNull()), dupes, "reference_id", "left")
    rows = with_id.unionByName(raw.where(F.col("reference_id").isNull()).withColumn("dup", F.lit(None).cast("boolean")))
    too_long: Column = reduce(lambda a, b: a | b, [F.coalesce(F.length(F.trim(c)) > w, F.lit(False)) for c, w in ATTRIBUTE_WIDTHS.items()])
    checks = [
        ("null_id", F.col("reference_id").isNull()),
        ("id_too_long", F.coalesce(F.length("reference_id") > ID_WIDTH, F.lit(False))),
        ("duplicate_id", F.coalesce(F.col("dup"), F.lit(False))),
        ("null_year", F.col("report_year").isNull()),
        ("bad_year", F.col("report_year").isNotNull() & ~is_year_text("report_year")),
        ("attribute_too_long", too_long),
        ("null_findings", F.col("findings").isNull()),
    ]
    rules = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    return rows.withColumn("rules", rules).drop("dup").where(F.size("rules") > 0)


def rule_counts(violations: DataFrame) -> DataFrame:
    """``rule``, ``reference_id``, ``rows`` from the output of :func:`raw_rule_violations`."""
    return (
        violations.select(F.explode("rules").alias("rule"), "reference_id")
        .groupBy("rule", "reference_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
