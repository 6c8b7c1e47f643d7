"""Mixes sources to target weights by weighted sampling without replacement.

A source's target is turned into whole passes over its documents and a rest. Every document is in
each whole pass. For the rest each document draws an exponential key, divided by its quality weight
(Efraimidis and Spirakis, 2006), and documents are taken in the order of their keys until their
sizes add up to the rest, so better documents tend to come first. Where one doesn't fit any more, later
ones that do are taken instead, until none fits.

The running sum is not taken over a whole source in one task: keys fall into fixed buckets, the sums
of the buckets tell in which one the rest runs out, and only that bucket is sorted. What is still missing then
is less than a document, so a few of the next fitting ones are looked at at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.llm.storage import stored, text_key, unused
from reviewstar.operators.joins import lookup_join

KEY_BUCKETS = 4096
# Documents of a source that are looked at in one go to fill what is missing.
LOOKED_AT = 256


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def clean_share(text: Column) -> Column:
    """Quality weight of a text: the share of its characters that are no symbols, at least 0.05."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>!", ""))
    return F.coalesce(F.greatest(1 - F.try_divide(10 * symbols, F.length(text)), F.lit(0.05)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to a table of ``unknown``, ``source`` and ``source_size``, one row per source.

    Sources in code-point order, the unknown one last, weigh ``weights`` in turn. Together they get
    ``share`` times all sizes. No target exceeds ``most`` times its source's size; what a source
    can't use goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("unknown", "source")
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    # With sources in the order in which they fill up, those that do are the first ones. ``level`` is
    # the target per unit of weight if exactly the sources before this one are full.
    filling = Window.orderBy(most * F.col("source_size") / F.col("weight"), "unknown", "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    total = share * F.sum("source_size").over(everything)
    full = F.coalesce(F.sum(most * F.col("source_size")).over(earlier), F.lit(0.0))
    left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = weighed.withColumn("level", (total - full) / left).withColumn("place", F.row_number().over(filling))
    open_place = F.when(most * F.col("source_size") > F.col("level") * F.col("weight"), F.col("place"))
    level = F.min(F.when(open_place.isNotNull(), F.struct("place", "level"))).over(everything)["level"]
    limit = most * F.col("source_size")
    return levels.select("unknown", "source", "source_size",
                         F.coalesce(F.least(limit, level * F.col("weight")), limit).cast("double").alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: id, ``text_key``, ``size`` in words, ``source_size``, ``target``, ``taken``.

    ``taken`` counts the words that the mix takes of a document, repeats included. Documents are taken
    whole. The sum over a source is never more than its target, and less by no more than the size of the
    smallest document that could still be taken. A null source is a source of its own,
    a null text has no words and is never taken. Repeated rows draw the same key and are taken
    together. The same input and seed give the same result; other columns are left out.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), documents[id_col], text_key(documents[text_col])), 11)
    key = -F.log((bits + 0.5) / float(1 << 53)) / clean_share(documents[text_col])
    drawn = stored(documents.select(
        documents[id_col],
        text_key(documents[text_col]).alias("text_key"),
        documents[source_col].isNull().alias("unknown"),
        F.coalesce(documents[source_col].cast("string"), F.lit("")).alias("source"),
        word_count(documents[text_col]).alias("size"),
        key.alias("key"),
    ))
    source = ["unknown", "source"]
    bucket = F.least(F.floor((1 - F.exp(-F.col("key"))) * KEY_BUCKETS), F.lit(KEY_BUCKETS - 1)).alias("bucket")
    sums = drawn.groupBy(*source, bucket).agg(F.sum("size").alias("sum"))
    targets = source_targets(sums.groupBy(*source).agg(F.sum("sum").alias("source_size")), weights, share, most)
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    targets = stored(targets.withColumn("passes", passes)
                     .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))

    # The bucket in which the running sum passes the rest, and the sum before it.
    running = Window.partitionBy(*source).orderBy("bucket")
    before = F.sum("sum").over(running) - F.col("sum")
    last = (sums.withColumn("before", before).join(targets, source).where(F.col("before") <= F.col("rest"))
            .groupBy(*source).agg(F.max(F.struct("bucket", "before")).alias("last")))
    last = stored(last)
    edge = lookup_join(drawn.withColumn("bucket", bucket), last.join(targets.select(*source, "rest"), source), source)
    edge = edge.where(F.col("bucket") == F.col("last.bucket"))
    # Rows with one key count together: the frame of an ordered sum ends at the last of its peers.
    summed = edge.withColumn("sum", F.col("last.before") + F.sum("size").over(Window.partitionBy(*source).orderBy("key")))
    cut = last.join(
        summed.where(F.col("sum") <= F.col("rest")).groupBy(*source).agg(F.max("key").alias("key"), F.max("sum").alias("sum")),
        source, "left",
    ).join(targets, source).select(
        *source, "source_size", "target", "passes",
        F.col("last.bucket").alias("cut_bucket"), F.col("key").alias("cut_key"),
        (F.col("rest") - F.coalesce("sum", "last.before")).alias("gap"))
    placed = lookup_join(drawn.withColumn("bucket", bucket), stored(cut), source)
    inside = (F.col("bucket") < F.col("cut_bucket")) | (
        (F.col("bucket") == F.col("cut_bucket")) & F.coalesce(F.col("key") <= F.col("cut_key"), F.lit(False)))
    outside = placed.where(~inside & (F.col("size") > 0) & (F.col("size") <= F.col("gap")))
    filling = _filling(stored(outside.groupBy(*source, "gap", "key").agg(F.sum("size").alias("size"))), source)
    chosen = lookup_join(placed, filling.withColumn("fills", F.lit(True)), [*source, "key"], "left")
    extra = (inside | F.col("fills").isNotNull()).cast("long")
    return chosen.select(id_col, "text_key", "size", "source_size", "target",
                         (F.col("size") * (F.col("passes") + extra)).cast("long").alias("taken"))


def _filling(documents: DataFrame, source: Sequence[str]) -> DataFrame:
    """The source and key of documents that fill each source's ``gap``: in the order of keys, each that still fits."""
    order = Window.partitionBy(*source).orderBy("key")

    def take(done: Column, document: Column) -> Column:
        fits = document["size"] <= done["gap"]
        return F.struct(
            (done["gap"] - F.when(fits, document["size"]).otherwise(0)).alias("gap"),
            F.when(fits, F.concat(done["taken"], F.array(document["key"]))).otherwise(done["taken"]).alias("taken"))

    filled = []
    while True:
        fitting = documents.where(F.col("size") <= F.col("gap")).withColumn("place", F.row_number().over(order))
        next_ones = fitting.where(F.col("place") <= LOOKED_AT).groupBy(*source).agg(
            F.max(F.col("gap").cast("double")).alias("gap"), F.max("key").alias("last"), F.array_sort(F.collect_list(F.struct("key", "size"))).alias("next"))
        none = F.struct(F.col("gap"), F.array().cast("array<double>").alias("taken"))
        looked_at = stored(next_ones.select(*source, "last", F.aggregate("next", none, take).alias("done")))
        if looked_at.isEmpty():
            break
        filled.append(looked_at.select(*source, F.explode("done.taken").alias("key")))
        # What was passed over didn't fit, and the gap only gets smaller.
        documents = lookup_join(documents.drop("gap"), looked_at.select(*source, "last", "done.gap"), list(source)).where(
            F.col("key") > F.col("last")).drop("last")
    return reduce(DataFrame.unionByName, filled) if filled else documents.select(*source, "key")


def mixed_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **mixing) -> DataFrame:
    """The documents that a mix takes, with all their columns and ``copies``, how often each is taken.

    A column ``copies`` that they have already is replaced.
    """
    documents = documents.drop("copies")
    same_id, same_text = unused(documents, "id", "text_key")
    mix = mix_sources(documents, id_col=id_col, text_col=text_col, **mixing).where("taken > 0").select(
        F.col(id_col).alias(same_id), F.col("text_key").alias(same_text), (F.col("taken") / F.col("size")).cast("int").alias("copies"),
    ).dropDuplicates([same_id, same_text])
    taken = documents[id_col].eqNullSafe(mix[same_id]) & (text_key(documents[text_col]) == mix[same_text])
    return documents.join(mix, taken).drop(same_id, same_text)
