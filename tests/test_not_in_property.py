"""NOT IN over two columns against a direct evaluation of SQL three-valued logic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from reviewstar.operators.relational import not_in_pairs

VALUES = st.sampled_from([None, "A", "B", " A", "x"])
MEMBERS = st.sampled_from(["A", "B", "x", "Unspecified"])


def _passes(row, members):
    """True when (a, b) NOT IN members evaluates to TRUE under three-valued logic."""
    a, b = row
    for x, y in members:
        if a == x and b == y:
            return False  # equal: NOT IN is false
        a_differs = a is not None and a != x
        b_differs = b is not None and b != y
        if not (a_differs or b_differs):
            return False  # unknown: NOT IN is not true
    return True


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(VALUES, VALUES), max_size=8), st.lists(st.tuples(MEMBERS, MEMBERS), max_size=4))
def test_not_in_pairs_matches_three_valued_logic(spark, rows, members):
    left = spark.createDataFrame(rows, "a string, b string")
    right = spark.createDataFrame(members, "a string, b string")
    got = sorted(not_in_pairs(left, ("a", "b"), right).collect(), key=lambda r: (str(r.a), str(r.b)))
    expected = sorted([r for r in rows if _passes(r, members)], key=lambda r: (str(r[0]), str(r[1])))
    assert [tuple(r) for r in got] == expected
