from reviewstar.operators.relational import not_in_pairs, not_in_values


def test_tuple_not_in_follows_three_valued_logic(spark):
    left = spark.createDataFrame(
        [("A", None), ("B", None), (None, None), ("A", "x"), ("A", " x"), ("C", "z")], "a string, b string"
    )
    right = spark.createDataFrame([("A", "x"), ("A", "Unspecified")], "a string, b string")
    got = sorted(tuple(r) for r in not_in_pairs(left, ("a", "b"), right).collect())
    assert got == [("A", " x"), ("B", None), ("C", "z")]


def test_tuple_not_in_with_empty_right_keeps_everything(spark):
    left = spark.createDataFrame([("A", None), (None, None)], "a string, b string")
    right = spark.createDataFrame([], "a string, b string")
    assert not_in_pairs(left, ("a", "b"), right).count() == 2


def test_scalar_not_in(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "x string")
    with_null = spark.createDataFrame([("a",), (None,)], "x string")
    empty = spark.createDataFrame([], "x string")
    plain = spark.createDataFrame([("a",)], "x string")
    assert not_in_values(left, "x", with_null).count() == 0
    assert not_in_values(left, "x", empty).count() == 3
    assert [r.x for r in not_in_values(left, "x", plain).collect()] == ["b"]
