from reviewstar.operators import quality
from reviewstar.sources.landing import CASE_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in CASE_COLUMNS)


def row(ref, year, diag="A", findings="text"):
    return (ref, year, diag, "x", "T", "t", "Upheld", "Medical Necessity", "41-50", "Female", findings)


def test_rule_counts(spark):
    # Made-up raw rows, one or more broken rules each.
    rows = [
        row(None, "2016"),
        row(None, None, findings=None),
        row("R" * 51, " 2016\t"),
        row("D1", "2016"),
        row("D1", "20x6"),
        row("OK", "2015", diag=" " + "a" * 255 + " "),  # 255 characters once spaces are trimmed
        row("LONG", "2015", diag="b" * 256),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    got = {(r.rule, r.reference_id): r.rows for r in quality.rule_counts(quality.raw_rule_violations(raw)).collect()}
    assert got == {
        ("null_id", None): 2,
        ("null_year", None): 1,
        ("null_findings", None): 1,
        ("id_too_long", "R" * 51): 1,
        ("duplicate_id", "D1"): 2,
        ("bad_year", "D1"): 1,
        ("attribute_too_long", "LONG"): 1,
    }
