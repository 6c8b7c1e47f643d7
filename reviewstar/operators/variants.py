"""Values that are probably one value misspelt, re-cased or padded.

Comparing all values with each other is avoided by their character pairs. A changed character touches two
pairs at most, so values within some edit distance have all but a few pairs in common, and one of the rarest
pairs of either must be among the rarest of the other. Only values that share such a pair are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allowed_distance(length: Column) -> Column:
    """Characters that may differ between values of which the shorter has this length."""
    return F.when(length >= 8, 2).when(length >= 4, 1).otherwise(0)


def similar_values(counted: DataFrame) -> DataFrame:
    """Pairs of variants: ``attribute``, ``variant``, ``likely_value``, ``distance``, ``variant_rows``, ``likely_rows``.

    ``counted`` has each ``value`` of an ``attribute`` once with its ``rows``. Two values are variants if, in lower
    case and without white space around them, few characters differ (see :func:`allowed_distance`) and all digits
    are the same. The value on more rows is the likely one, of equals the first in code-point order.
    """
    plain = F.lower(F.regexp_replace("value", r"^\s+|\s+$", ""))
    values = counted.withColumn("plain", plain).withColumn("digits", F.regexp_replace("plain", r"[^0-9]", "")).checkpoint()
    same = ["attribute", "digits"]

    forms = values.select(*same, "plain").distinct().where(allowed_distance(F.length("plain")) > 0)
    pairs = forms.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("plain") - 1), lambda i: F.substr("plain", i, F.lit(2)))).alias("pair"))
    repeated = pairs.groupBy(*same, "plain", "pair").count()
    each = repeated.select(*same, "plain", F.explode(F.transform(F.sequence(F.lit(1), F.col("count")), lambda i: F.struct(F.col("pair"), i.alias("nth")))).alias("pair"))
    spread = each.groupBy(*same, "pair").agg(F.count("*").alias("holders"))
    rarest = Window.partitionBy(*same, "plain").orderBy("holders", "pair")
    kept = each.join(spread, [*same, "pair"]).withColumn("place", F.row_number().over(rarest)).where(
        F.col("place") <= 2 * allowed_distance(F.length("plain")) + 1).select(*same, "plain", "pair")
    met = kept.join(kept.withColumnRenamed("plain", "other"), [*same, "pair"]).where("plain < other").select(*same, "plain", "other").distinct()
    distance = met.withColumn("distance", F.levenshtein("plain", "other"))
    near = distance.where(F.col("distance") <= allowed_distance(F.least(F.length("plain"), F.length("other"))))

    # Values that differ in case or white space alone have one plain form.
    equal = values.select(*same, "plain", F.col("plain").alias("other"), F.lit(0).alias("distance")).distinct()
    side = lambda form, name: values.select(*same, F.col("plain").alias(form), F.struct("rows", "value").alias(name))
    both = near.unionByName(equal).join(side("plain", "a"), [*same, "plain"]).join(side("other", "b"), [*same, "other"])
    both = both.where((F.col("distance") > 0) | (F.col("a.value") < F.col("b.value")))
    a_is_likely = (F.col("a.rows") > F.col("b.rows")) | ((F.col("a.rows") == F.col("b.rows")) & (F.col("a.value") < F.col("b.value")))
    likely, variant = F.when(a_is_likely, F.col("a")).otherwise(F.col("b")), F.when(a_is_likely, F.col("b")).otherwise(F.col("a"))
    return both.select(
        "attribute", variant["value"].alias("variant"), likely["value"].alias("likely_value"), "distance",
        variant["rows"].alias("variant_rows"), likely["rows"].alias("likely_rows"))
