from pyspark.sql import functions as F

from reviewstar.operators import dimensions as dims_mod
from reviewstar.operators import reports
from reviewstar.plans import loads
from reviewstar.sources.landing import CASE_COLUMNS
from reviewstar.sources.tables import Warehouse

LEXICON = [("best", 3), ("bad", -2)]
SCHEMA = ", ".join(f"{c} string" for c in CASE_COLUMNS)


def case(ref, year, diag="A", sub="x", det="Upheld", text="best"):
    return (ref, year, diag, sub, "T", "t", det, "Medical Necessity", "41-50", "Female", text)


# Made-up cases: a sentinel clash, padded values, a NULL year and a repeated id.
INITIAL = [
    case("C1", "2016", "A", None),
    case("C2", "2016", "A", "Unspecified"),
    case("C3", " 2015", " A", "x"),
    case("C4", None, "B", "y"),
    case("C5", "2015", "A", "x", text="bad"),
    case("C5", "2015", "A", "x", text="bad"),
]
# Delta lines: a padded known member, a new NULL pair, a resent id and a late year.
DELTA = [
    case("SAM1", "2018", " A", "x"),
    case("SAM2", "2017", "C", None),
    case("C1", "2001", "Z", "z"),
    case("SAM3", "1999", "A", "x"),
]


def _frames(spark):
    cases = spark.createDataFrame(INITIAL, SCHEMA)
    lines = spark.createDataFrame(
        [(*r, "in/f1.csv", i + 1) for i, r in enumerate(DELTA)], SCHEMA + ", file_name string, line_no int"
    ).withColumn("arrived_at", F.lit("2025-01-01 00:00:00").cast("timestamp"))
    lex = spark.createDataFrame(LEXICON, "term string, weight int")
    return cases, lines, lex


def test_first_load_keys_and_sentinel(spark):
    cases, _, lex = _frames(spark)
    wh = Warehouse.fresh(spark, "test")
    loads.initial_load(wh, cases, lex, loads.STAR_ONLY)
    diag = {(r.diagnosis_category, r.diagnosis_sub_category): r.diagnosis_sk for r in wh.read("dim_diagnosis").collect()}
    assert diag == {("A", "Unspecified"): 100, ("A", "x"): 105, ("B", "y"): 110}
    fact = wh.read("fact_imr").collect()
    assert len(fact) == 5  # the NULL-year case is left out, both copies of C5 stay
    assert sum(1 for r in fact if r.diagnosis_sk == 100) == 2  # NULL and 'Unspecified' share a member
    dates = {r.report_year: r.date_sk for r in wh.read("dim_date").collect()}
    assert dates == {2015: 1, 2016: 2}


def test_delta_load_continues_keys_and_skips_known_ids(spark):
    cases, lines, lex = _frames(spark)
    wh = Warehouse.fresh(spark, "test")
    loads.initial_load(wh, cases, lex, loads.STAR_ONLY)
    loads.delta_load(wh, loads.pending_deliveries(wh, lines), lex, loads.STAR_ONLY)
    diag = {(r.diagnosis_category, r.diagnosis_sub_category): r.diagnosis_sk for r in wh.read("dim_diagnosis").collect()}
    assert diag[("C", "Unspecified")] == 115 and diag[("Z", "z")] == 120 and len(diag) == 5
    dates = {r.report_year: r.date_sk for r in wh.read("dim_date").collect()}
    assert dates == {2015: 1, 2016: 2, 1999: 3, 2001: 4, 2017: 5, 2018: 6}
    fact_ids = sorted(r.reference_id for r in wh.read("fact_imr").collect())
    assert fact_ids == ["C1", "C2", "C3", "C5", "C5", "SAM1", "SAM2", "SAM3"]
    # The same deliveries again: nothing is pending and nothing changes.
    assert loads.pending_deliveries(wh, lines).count() == 0


def test_incremental_equals_full_load_without_resent_ids(spark):
    cases, lines, lex = _frames(spark)
    fresh_lines = lines.where(F.col("reference_id") != "C1")
    with_reports = loads.Stages(index=False, checks=False)
    inc = Warehouse.fresh(spark, "test")
    loads.initial_load(inc, cases, lex, with_reports)
    loads.delta_load(inc, loads.pending_deliveries(inc, fresh_lines), lex, with_reports)
    full = Warehouse.fresh(spark, "test")
    everything = cases.unionByName(fresh_lines.select(*CASE_COLUMNS))
    loads.initial_load(full, everything, lex, with_reports)
    for report in reports.REPORTS:
        a = sorted(tuple(r) for r in inc.read_snapshot(report.table).collect())
        b = sorted(tuple(r) for r in full.read_snapshot(report.table).collect())
        assert a == b, report.table


def test_repeating_a_stopped_load_gives_the_same_tables(spark):
    cases, lines, lex = _frames(spark)
    wh = Warehouse.fresh(spark, "test")
    loads.initial_load(wh, cases, lex, loads.STAR_ONLY)
    # A load that wrote its raw rows and stopped before the commit ...
    loads.stage_delta(wh, loads.pending_deliveries(wh, lines))
    assert wh.last_committed() == 0
    # ... is simply run again.
    loads.delta_load(wh, loads.pending_deliveries(wh, lines), lex, loads.STAR_ONLY)
    assert wh.last_committed() == 1
    assert wh.read("imr_raw").count() == len(INITIAL) + len(DELTA)
    assert wh.read("fact_imr").count() == 8
    keys = wh.read(dims_mod.DIAGNOSIS.table).groupBy("diagnosis_sk").count().where("count > 1").count()
    assert keys == 0
