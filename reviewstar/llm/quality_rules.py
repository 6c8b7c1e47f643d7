"""Quality rules on text statistics, with limits that the corpus sets itself.

Besides two fixed rules (too short, too repetitive), a document is rejected if its statistics are far
from those of its language and source. What is usual there is estimated by the minimum covariance
determinant (Rousseeuw and Van Driessen, 1999): the mean and covariance of the half of the documents
that lie closest together, found by repeatedly keeping the half with the smallest Mahalanobis
distances. Junk in the other half doesn't move these estimates. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewstar.llm.storage import stored
from reviewstar.operators.joins import lookup_join

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 0.5

# Concentration steps; the estimates settle within a few.
STEPS = 4
# What the half of a normal sample that lies closest to its centre keeps of the covariance, in as many
# dimensions as there are statistics.
HALF_COVARIANCE = 0.474
# Documents whose weight the covariance within all groups has in that of one group.
PRIOR_ROWS = 100
# A group whose closest half is smaller can't tell a stray document from a usual one.
LEAST_HALF = 3
# Squared distance beyond which a document is rejected: about one usual document in ten thousand.
CUTOFF = 23.5
# The statistics, with the least spread that each is granted, so that a source of very even documents
# doesn't reject harmless ones.
LEAST_SPREAD = {"word_length": 0.1, "symbols": 0.02, "duplicate_lines": 0.5, "repeated_words": 0.1}


def text_statistics(documents: DataFrame, text_col: str, keep: Sequence[Column]) -> DataFrame:
    """``keep`` and the counts that the rules need; a null text counts as empty.

    ``n_repeat_words`` are words in windows of three that stand twice or more in the text. Windows are
    compared by a 64-bit hash, sorted with their places, so long texts take little more than linear time.
    """
    text = F.coalesce(documents[text_col], F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select(
        *keep,
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    names = [c for c in counted.columns if c not in ("words", "lines")]
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    hashed = counted.select(
        *names,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("words", window), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    names = [c for c in hashed.columns if c != "windows"]
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.select(*names, F.when(some, placed).alias("placed"))
    again = F.filter("placed", lambda w, i: F.coalesce(
        (w.hash == F.get("placed", i - 1).hash) | (w.hash == F.get("placed", i + 1).hash),
        w.hash == F.get("placed", i - 1).hash, w.hash == F.get("placed", i + 1).hash, F.lit(False)))
    repeated = ordered.select(*names, F.sort_array(F.transform(again, lambda w: w.place)).alias("places"))
    # Each repeated window adds the words up to the next one, three at most.
    added = F.transform("places", lambda p, i: F.least(F.coalesce(F.get("places", i + 1) - p, F.lit(3)), F.lit(3)))
    total = F.aggregate(added, F.lit(0).cast("long"), lambda n, x: n + x)
    return repeated.select(*names, F.coalesce(total, F.lit(0)).alias("n_repeat_words"))


def _transformed() -> dict[str, Column]:
    """Statistics that spread alike in short and long texts, from the counts of ``text_statistics``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.col("n_symbols") / chars,
        "duplicate_lines": F.log1p("n_dup_lines"),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def _factor(estimates: DataFrame, names: Sequence[str]) -> DataFrame:
    """The lower Cholesky factor ``l_i_j`` of each row's covariance ``c_i_j``, beside the means ``m_i``."""
    kept = [F.col(c) for c in estimates.columns if not c.startswith("c_")]
    for i, row in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            # Rounding can't take the diagonal below a part of the spread that was added to it.
            value = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[row] ** 2 / 2))) if i == j else rest / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", value)
    return estimates.select(*kept, *(f"l_{i}_{j}" for i in range(len(names)) for j in range(i + 1)))


def _squared_distance(names: Sequence[str]) -> Column:
    """Mahalanobis distance from the group's mean, by substitution into the Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * y
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def usual_statistics(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Minimum-covariance-determinant estimates of each group, as means and Cholesky factors.

    ``rows`` has the transformed statistics and the columns of ``group``, without nulls. The work of a
    step is one approximate median and one sum per group, both combined before they are shuffled.

    A group has a mean of its own whatever its size, as languages differ in it; only its covariance
    leans on that within the other groups, the more the fewer documents it has. Groups of up to four
    documents are held against the centre of all groups, with the spread between groups added.
    """
    names = list(LEAST_SPREAD)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    quartiles = rows.groupBy(*group).agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in names))
    spread = lambda c: (F.get(c, F.lit(2)) - F.get(c, F.lit(0))) / 1.35
    estimates = quartiles.select(
        *group,
        *(F.get(c, F.lit(1)).alias(f"m_{i}") for i, c in enumerate(names)),
        *((F.pow(spread(names[i]), 2) + LEAST_SPREAD[names[i]] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs),
    )
    everywhere = Window.partitionBy()  # one row a group
    for _ in range(STEPS):
        estimates = stored(_factor(estimates, names))
        measured = lookup_join(rows, estimates, list(group)).select(*group, *names, _squared_distance(names).alias("distance"))
        middle = stored(measured.groupBy(*group).agg(F.percentile_approx("distance", 0.5).alias("middle")))
        sums = lookup_join(measured, middle, list(group)).where("distance <= middle").groupBy(*group).agg(
            F.count("*").alias("n"),
            *(F.avg(c).alias(f"a_{i}") for i, c in enumerate(names)),
            *(F.covar_pop(names[i], names[j]).alias(f"v_{i}_{j}") for i, j in pairs),
        )
        own = F.col("n") >= LEAST_HALF
        within = lambda v: F.sum(F.col("n") * F.col(v)).over(everywhere) / F.greatest(F.sum(F.col("n") - 1).over(everywhere), F.lit(1))
        leaning = lambda v: (F.col("n") * F.col(v) + PRIOR_ROWS * within(v)) / (F.col("n") - 1 + PRIOR_ROWS)
        # The mean of n documents is itself off by an n-th of their covariance.
        covariance = lambda i, j: F.when(own, leaning(f"v_{i}_{j}") * (1 + 1 / F.col("n")) / HALF_COVARIANCE).otherwise(
            within(f"v_{i}_{j}") / HALF_COVARIANCE + F.covar_pop(f"a_{i}", f"a_{j}").over(everywhere))
        estimates = sums.select(
            *group,
            *(F.when(own, F.col(f"a_{i}")).otherwise(F.avg(f"a_{i}").over(everywhere)).alias(f"m_{i}") for i in range(len(names))),
            *((covariance(i, j) + (LEAST_SPREAD[names[i]] ** 2 if i == j else 0)).alias(f"c_{i}_{j}") for i, j in pairs),
        )
    return stored(_factor(estimates, names))


def judge_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """One row per document: id, counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of their words in
    repeated windows. ``distance`` is the squared Mahalanobis distance from the usual statistics of
    the document's group, null where ``base_failed``; ``kept`` is false for those and for outliers.
    A null group value is a value of its own. A null or empty text fails. Repeated rows stay; other
    columns are left out.
    """
    group = [f"group_{i}" for i in range(len(group_cols))]
    keep = [documents[id_col].alias("id")]
    keep += [F.coalesce(documents[c].cast("string"), F.lit("\x1e")).alias(g) for c, g in zip(group_cols, group)]
    counted = text_statistics(documents, text_col, keep)
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = stored(counted.withColumn("base_failed", failed).withColumns(_transformed()))
    usual = usual_statistics(judged.where("not base_failed"), group)
    distance = F.when(~F.col("base_failed"), _squared_distance(list(LEAST_SPREAD)))
    return lookup_join(judged, usual, group, "left").withColumn("distance", distance).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance", (~F.col("base_failed") & (F.col("distance") <= CUTOFF)).alias("kept"))
