"""A language model's stored answers take the place of sentiments and summaries in every layer."""

import hashlib
from datetime import datetime

import pytest

from reviewstar.operators import reports, star_schema
from reviewstar.plans import builds, loads
from reviewstar.sources.landing import CASE_SCHEMA, DELIVERY_SCHEMA, RESPONSE_SCHEMA
from reviewstar.sources.tables import Warehouse


def case(ref, year, findings, determination="Upheld"):
    return (ref, year, "A", "x", "T", "t", determination, "Medical Necessity", "41-50", "Female", findings)


def answer(no, text, sentiment, summary):
    return no, datetime(2025, 1, no), hashlib.md5(text.encode()).hexdigest(), sentiment, summary


# Cases and answers made up for the test.
HISTORY = [case("C1", "2015", "best"), case("C2", "2015", "told"), case("C3", "2016", None), case(None, "2016", "told"), case("C4", "2016", "gone")]
DELIVERED = [(*case("S1", "2015", "told"), "f1", 1, datetime(2025, 2, 1)), (*case("S2", "2017", "short"), "f1", 2, datetime(2025, 2, 1))]
LATER = [(*case("S3", "2017", "late"), "f2", 1, datetime(2025, 3, 1))]
ANSWERS = [answer(1, "told", 0.5, None), answer(2, "short", None, " In short. "), answer(3, "told", 0.25, " "), answer(4, "gone", -1.0, "Nothing.")]


@pytest.fixture(scope="module")
def built(spark):
    lexicon = spark.createDataFrame([("best", 3)], "term string, weight int")
    wh = Warehouse.fresh(spark, "model")
    builds.load_history(wh, spark.createDataFrame(HISTORY, CASE_SCHEMA), lexicon)
    builds.load_new_files(wh, spark.createDataFrame(DELIVERED, DELIVERY_SCHEMA), lexicon)
    return wh, lexicon


def values(wh, table, through=None):
    rows = wh.read(table, through).collect()
    return sorted((r.reference_id or "", r.sentiment and round(r.sentiment, 3), r.summary) for r in rows)


def report(wh):
    stacked = reports.stacked_reports({t: wh.read_snapshot(t) for t in loads.REPORT_TABLES})
    return {r.report_year: (r.num_reviews, round(r.avg_sentiment, 3), r.model_scored)
            for r in stacked.where("report = 'gold_year_determination'").collect() if r.avg_sentiment is not None}


def test_answers_reach_every_layer_and_later_loads_go_on(spark, built):
    wh, lexicon = built
    old = values(wh, "imr_raw")
    fact_ids = sorted(r.reference_id for r in wh.read("fact_imr").collect())
    responses = spark.createDataFrame(ANSWERS, RESPONSE_SCHEMA)
    loads.rescore(wh, responses)
    expected = [("C1", 0.612, "best"), ("C2", 0.25, "told"), ("C3", None, None), ("C4", -1.0, "Nothing."), ("S1", 0.25, "told"), ("S2", 0.0, "In short.")]
    assert values(wh, "imr_raw") == [("", 0.25, "told"), *expected]
    assert values(wh, "fact_imr") == expected and [e[0] for e in expected] == fact_ids
    assert report(wh) == {2015: (3, round((0.6123724 + 0.5) / 3, 3), 2), 2016: (2, -1.0, 1), 2017: (1, 0.0, 0)}
    assert values(wh, "imr_raw", through=1) == old  # as the load before left it
    assert star_schema.data_dictionary({"fact_imr": wh.read("fact_imr")}).count() == len(star_schema.STAR_SCHEMAS["fact_imr"])

    loads.rescore(wh, responses)
    assert wh.last_committed() == 2  # nothing to change

    everything = spark.createDataFrame(DELIVERED + LATER, DELIVERY_SCHEMA)
    builds.load_new_files(wh, everything, lexicon)
    assert values(wh, "fact_imr") == [*expected, ("S3", 0.0, "late")]
    loads.rescore(Warehouse(spark, wh.root), spark.createDataFrame([*ANSWERS, answer(5, "late", 0.75, "Late.")], RESPONSE_SCHEMA))
    wh.forget_state()
    assert values(wh, "fact_imr") == [*expected, ("S3", 0.75, "Late.")]
    assert report(wh)[2017] == (2, 0.375, 1)


def test_a_stopped_change_of_answers_leaves_the_old_values(spark, built, monkeypatch):
    wh = Warehouse(spark, built[0].root)
    before, responses = values(wh, "fact_imr"), spark.createDataFrame([answer(9, "told", 1.0, "New.")], RESPONSE_SCHEMA)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "commit", stop)
        with pytest.raises(RuntimeError):
            loads.rescore(wh, responses)
    again = Warehouse(spark, wh.root)
    assert values(again, "fact_imr") == before
    loads.rescore(again, responses)
    assert ("C2", 1.0, "New.") in values(again, "fact_imr")
