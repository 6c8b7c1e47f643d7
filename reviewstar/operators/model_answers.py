"""Stored answers of a hosted language model to findings texts, and the texts that it has yet to see.

Answers belong to a text by the MD5 of its UTF-8 bytes, so equal texts share theirs. Calls can fail or be
repeated: a text's sentiment is the one of its latest answer that has any, and its summary likewise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_digest(text: Column | str) -> Column:
    return F.md5(text)


def latest_answers(responses: DataFrame) -> DataFrame:
    """One row per ``text_md5``: ``model_sentiment``, ``model_summary`` (trimmed) and ``failed_calls``.

    Of answers given at the same time the one with the larger id counts. An empty summary is none.
    """
    summary = F.regexp_replace("summary", r"^\s+|\s+$", "")
    told = responses.withColumn("summary", F.when(summary != "", summary))

    def latest(value: str) -> Column:
        return F.max(F.when(F.col(value).isNotNull(), F.struct("answered_at", "response_id", value)))[value].alias(f"model_{value}")

    failed = F.count_if(F.col("sentiment").isNull() & F.col("summary").isNull()).alias("failed_calls")
    return told.groupBy("text_md5").agg(latest("sentiment"), latest("summary"), failed)


def with_answers(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """The cases with ``model_sentiment`` and ``model_summary``, NULL where the model gave none."""
    answers = latest_answers(responses).drop("failed_calls")
    # Each text is looked up once, so a text that many cases share meets its answer in one row.
    digest = cases.withColumn("text_md5", text_digest("findings"))
    return digest.join(answers, "text_md5", "left").drop("text_md5")


def with_model_values(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """``rows`` with the model's sentiment and summary in place of their own, each where the model gave one.

    ``model_scored`` tells whether a row's sentiment is the model's, ``changed`` whether either value is new.
    """
    values = {name: F.coalesce(f"model_{name}", name) for name in ("sentiment", "summary")}
    changed = ~(values["sentiment"].eqNullSafe(F.col("sentiment")) & values["summary"].eqNullSafe(F.col("summary")))
    found = with_answers(rows, responses).withColumns({**values, "model_scored": F.col("model_sentiment").isNotNull(), "changed": changed})
    return found.select(*rows.columns, "model_scored", "changed")


def pending_texts(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct findings that lack a sentiment or a summary, each once, with what is missing.

    ``failed_calls`` counts a text's answers with neither value, ``waiting_rows`` the cases that hold it.
    """
    texts = cases.where(F.col("findings").isNotNull()).groupBy(text_digest("findings").alias("text_md5")).agg(
        F.first("findings").alias("findings"), F.count("*").alias("waiting_rows"))
    missing = {f"needs_{value}": F.col(f"model_{value}").isNull() for value in ("sentiment", "summary")}
    found = texts.join(latest_answers(responses), "text_md5", "left").withColumns(missing).where("needs_sentiment or needs_summary")
    return found.select(
        "text_md5", "findings", "needs_sentiment", "needs_summary", F.coalesce("failed_calls", F.lit(0)).alias("failed_calls"), "waiting_rows")
