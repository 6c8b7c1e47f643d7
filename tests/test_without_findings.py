"""Searches, builds and models on tables in which no case has findings, and on empty ones."""

from datetime import datetime

import pytest

from reviewstar.plans import builds
from reviewstar.sources import landing

CASE = ("C1", "2016", "A", "x", "T", "t", "Upheld", "M", "41-50", "Female", "NULL")
LINE = ("S1", *CASE[1:], "f1", 1, datetime(2025, 1, 1))
REQUEST = (1, datetime(2025, 2, 1), '{"query": "therapy AND fusion", "columns": ["Findings"]}')


@pytest.fixture(scope="module", params=["no findings", "no rows"])
def folder(spark, tmp_path_factory, request):
    path = str(tmp_path_factory.mktemp("landing"))
    some = request.param == "no findings"
    tables = {
        "review_cases": ([CASE] * some, landing.CASE_SCHEMA), "review_deltas": ([LINE] * some, landing.DELIVERY_SCHEMA),
        "sentiment_lexicon": ([("best", 3)], landing.LEXICON_SCHEMA), "search_requests": ([REQUEST], landing.REQUEST_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_builds(spark, folder):
    sizes = {r[0]: r[1] for r in builds.incremental_build(spark, folder).collect()}
    assert sizes["search_terms"] == 0 and sizes["fact_imr"] == sizes["imr_raw"] in (0, 2)
