"""Tokenization and sentence splitting, as JVM-side expressions.

Tokens are maximal runs of Unicode letters or digits in the lower-cased text; punctuation and
white space only separate them. Sentences are the trimmed, non-empty matches of a run of
characters other than ``.``, ``!``, ``?`` and newline, followed by any sentence marks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# The same for Python's own expressions, which lack the classes: word characters but the underscore.
TOKEN = re.compile(r"[^\W_]+")
SENTENCE_PATTERN = r"[^.!?\n]+[.!?]*"

# A token right after one of these words has its sentiment weight negated.
NEGATION_WORDS = ("no", "not", "never")

# Summary sentences are scored over tokens of at least this many characters.
MIN_SUMMARY_TOKEN_LENGTH = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of lower-cased letter-or-digit runs; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


# An upper-case AND that stands alone joins the parts of a query.
AND_OPERATOR = r"(?<!\S)AND(?!\S)"


def without_and_operator(query: Column | str) -> Column:
    """Query text with each separate upper-case word ``AND`` removed."""
    return F.regexp_replace(_col(query), AND_OPERATOR, " ")


def has_and_operator(query: Column | str) -> Column:
    return _col(query).rlike(AND_OPERATOR)
