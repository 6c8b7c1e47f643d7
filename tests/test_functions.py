import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewstar.functions.cleaning import bin_end, bin_label, bin_start, decade, normalized, null_token, year_number
from reviewstar.functions.text import has_and_operator, tokens, without_and_operator
from reviewstar.operators.enrichment import sentences


def test_null_tokens_are_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("NULL",), ("null",), ("",), ("Null",), (" ",), (" NULL",), (None,), ("x",)], "v string")
    got = [r[0] for r in df.select(null_token("v")).collect()]
    assert got == [None, None, None, "Null", " ", " NULL", None, "x"]


def test_normalized_trims_spaces_only(spark):
    df = spark.createDataFrame([(" A ",), (None,), ("  ",), ("A\t",), ("a",)], "v string")
    got = [r[0] for r in df.select(normalized("v")).collect()]
    assert got == ["A", "Unspecified", "", "A\t", "a"]


def test_year_number_ignores_white_space(spark):
    df = spark.createDataFrame([(" 2016 ",), ("2000\t",), (None,)], "v string")
    assert [r[0] for r in df.select(year_number("v")).collect()] == [2016, 2000, None]


@pytest.mark.parametrize("bad", ["2016.0", "abc", "20 16"])
def test_year_number_fails_on_bad_year(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(PySparkException):
        df.select(year_number("v")).collect()


def test_decade_and_four_year_bins(spark):
    df = spark.createDataFrame([(1999,), (2000,), (2001,), (2016,), (2017,)], "y int")
    rows = df.select(decade("y"), bin_label("y"), bin_start("y"), bin_end("y")).collect()
    assert [tuple(r) for r in rows] == [
        (1990, "1997-2000", 1997, 2000),
        (2000, "1997-2000", 1997, 2000),
        (2000, "2001-2004", 2001, 2004),
        (2010, "2013-2016", 2013, 2016),
        (2010, "2017-2020", 2017, 2020),
    ]


def test_tokens_and_sentences(spark):
    text = "Héllo, WORLD! 2nd line?\n  third . "
    row = spark.createDataFrame([(text,)], "t string").select(tokens("t").alias("k")).first()
    assert row.k == ["héllo", "world", "2nd", "line", "third"]
    assert sentences(text) == ["Héllo, WORLD!", "2nd line?", "third ."]


def test_and_operator_is_a_separate_upper_case_word(spark):
    df = spark.createDataFrame([("a AND b",), ("a and b",), ("ANDROID x",), ("  x  AND  y ",)], "q string")
    rows = df.select(has_and_operator("q"), tokens(without_and_operator("q"))).collect()
    assert [tuple(r) for r in rows] == [
        (True, ["a", "b"]),
        (False, ["a", "and", "b"]),
        (False, ["android", "x"]),
        (True, ["x", "y"]),
    ]
