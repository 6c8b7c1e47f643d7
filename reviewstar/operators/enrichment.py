"""Text enrichment of case findings: a lexicon sentiment score and an extractive summary.

Both values depend on a text alone, never on corpus statistics, so enriching a delta gives the
same values as enriching everything. They are computed where the row is, in one Arrow-batched
function that passes over the text a fixed number of times; nothing is shuffled. Only the lexicon
travels to the tasks, after its size is checked.

Sentiment. ``s`` is the sum of lexicon weights of the tokens that are lexicon terms, each
negated when the previous token is a negation word; the score is ``s / sqrt(s*s + 15)``, the
normalization of VADER (Hutto and Gilbert, 2014). No match gives 0.0, NULL text gives NULL.

Summary. After Luhn (1958): a sentence scores the mean, over its tokens of four or more
characters, of each token's count in the whole text (0 if it has none). The two best sentences,
the earlier on ties, are joined in text order with one space. NULL gives NULL; a text without a
sentence gives ''.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewstar.functions.text import MIN_SUMMARY_TOKEN_LENGTH, NEGATION_WORDS, SENTENCE_PATTERN, TOKEN

SUMMARY_SENTENCES = 2
SENTIMENT_DAMPING = 15.0
# Most terms that a lexicon may have, since every task holds all of it.
LEXICON_LIMIT = 200_000

_SENTENCE = re.compile(SENTENCE_PATTERN)
ENRICHMENT = T.StructType([T.StructField("sentiment", T.DoubleType()), T.StructField("summary", T.StringType())])


def sentiment(tokens: list[str], weights: Mapping[str, int]) -> float:
    """Score of a text's lower-cased tokens, between -1 and 1."""
    s = 0
    for i, token in enumerate(tokens):
        if weight := weights.get(token):
            s += -weight if i and tokens[i - 1] in NEGATION_WORDS else weight
    return s / math.sqrt(s * s + SENTIMENT_DAMPING)


def sentences(text: str) -> list[str]:
    """Trimmed, non-empty sentences in text order."""
    return [s for m in _SENTENCE.finditer(text) if (s := m[0].strip(" "))]


def summary(text: str, tokens: list[str]) -> str:
    """The best sentences of a text, given its lower-cased tokens."""
    counts = Counter(tokens)
    found = sentences(text)

    def score(sentence: str) -> float:
        long = [counts[t] for t in TOKEN.findall(sentence.lower()) if len(t) >= MIN_SUMMARY_TOKEN_LENGTH]
        return sum(long) / len(long) if long else 0.0

    best = sorted(sorted(range(len(found)), key=lambda i: -score(found[i]))[:SUMMARY_SENTENCES])
    return " ".join(found[i] for i in best)


def lexicon_weights(lexicon: DataFrame) -> dict[str, int]:
    """The lexicon as a dictionary; refused if it is too large to be held by every task."""
    rows = lexicon.limit(LEXICON_LIMIT + 1).collect()
    if len(rows) > LEXICON_LIMIT:
        raise ValueError(f"the lexicon has more than {LEXICON_LIMIT} terms")
    return {row["term"]: int(row["weight"]) for row in rows}


def enrichment(text: Column, weights: Mapping[str, int]) -> Column:
    """``sentiment`` and ``summary`` of a text as one struct, both NULL where the text is."""

    @F.arrow_udf(ENRICHMENT)
    def enriched(texts: pa.Array) -> pa.Array:
        scores, summaries = [], []
        for value in texts:
            text = value.as_py()
            tokens = TOKEN.findall(text.lower()) if text is not None else []
            scores.append(None if text is None else sentiment(tokens, weights))
            summaries.append(None if text is None else summary(text, tokens))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(summaries, pa.string())], ["sentiment", "summary"])

    return enriched(text)


def enrich(rows: DataFrame, lexicon: DataFrame, text_col: str = "findings") -> DataFrame:
    """``rows`` with ``sentiment`` and ``summary`` computed from ``text_col`` (NULL text gives NULL)."""
    base = rows.drop("sentiment", "summary")
    found = base.withColumn("_enriched", enrichment(F.col(text_col), lexicon_weights(lexicon)))
    return found.select(*base.columns, "_enriched.sentiment", "_enriched.summary")


def enrich_pending(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score only the rows whose sentiment is still NULL; other rows keep both values as they are.

    A row with a sentiment but no summary is not pending and stays as it is.
    """
    pending = F.col("sentiment").isNull()
    found = raw.withColumn("_enriched", enrichment(F.when(pending, F.col("findings")), lexicon_weights(lexicon)))
    return found.withColumns({
        "sentiment": F.coalesce("sentiment", "_enriched.sentiment"),
        "summary": F.when(pending, F.col("_enriched.summary")).otherwise(F.col("summary")),
    }).drop("_enriched")
