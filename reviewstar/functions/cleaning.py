"""Expressions that clean landing values and derive the date attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values the landing format reads as missing (case-sensitive, compared exactly).
NULL_TOKENS = ("NULL", "null", "")

# Member value that stands for a missing dimension attribute.
UNSPECIFIED = "Unspecified"

# First year of the four-year bins; bins are [2001, 2004], [2005, 2008], ... and extend backwards.
BIN_ANCHOR_YEAR = 2001
BIN_WIDTH = 4

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_OUTER_WHITE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str) -> Column:
    """NULL when the value is a null token, else the value byte for byte."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def normalized(c: Column | str) -> Column:
    """Dimension form of an attribute: strip U+0020 at both ends, keep case, NULL -> Unspecified.

    Tabs and other white space are kept, so ``'A\\t'`` stays its own member.
    """
    return F.coalesce(F.trim(_col(c)), F.lit(UNSPECIFIED))


def year_number(c: Column | str) -> Column:
    """Report year as an integer, ignoring surrounding white space.

    NULL stays NULL. Any other value that is not an integer fails the job, so a bad year is
    never silently dropped from the star.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, _OUTER_WHITE_SPACE, "")
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(trimmed.rlike(_INTEGER_TEXT), trimmed.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("report_year is not an integer: "), c)).cast("int"))
    )


def is_year_number(c: Column | str) -> Column:
    """True when a non-NULL year is an integer, white space around it ignored."""
    return F.regexp_replace(_col(c), _OUTER_WHITE_SPACE, "").rlike(_INTEGER_TEXT)


def is_year_text(c: Column | str) -> Column:
    """True when a non-NULL year is digits with optional surrounding white space."""
    return _col(c).rlike(r"^\s*[0-9]+\s*$")


def decade(year: Column | str) -> Column:
    return (F.floor(_col(year) / 10) * 10).cast("int")


def bin_start(year: Column | str) -> Column:
    """First year of the four-year bin; floors toward minus infinity, so 2000 gives 1997."""
    y = _col(year)
    return (F.floor((y - BIN_ANCHOR_YEAR) / BIN_WIDTH) * BIN_WIDTH + BIN_ANCHOR_YEAR).cast("int")


def bin_end(year: Column | str) -> Column:
    return (bin_start(year) + (BIN_WIDTH - 1)).cast("int")


def bin_label(year: Column | str) -> Column:
    return F.concat(bin_start(year).cast("string"), F.lit("-"), bin_end(year).cast("string"))
