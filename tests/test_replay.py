import tempfile
from datetime import datetime

from reviewstar.plans import incremental
from reviewstar.sources.landing import DELIVERY_SCHEMA

SCHEMA = ", ".join(f"{c} string" for c in (
    "reference_id", "report_year", "diagnosis_category", "diagnosis_sub_category", "treatment_category",
    "treatment_sub_category", "determination", "review_type", "age_range", "patient_gender", "findings"))


def case(ref, diag, sub):
    return (ref, "2016", diag, sub, "T", "t", "Upheld", "Medical Necessity", "41-50", "Female", "text")


def test_replay_keys_follow_arrival_order_and_skip_redeliveries(spark):
    # Made-up landing tables for the test.
    folder = tempfile.mkdtemp(prefix="reviewstar-replay-")
    spark.createDataFrame([case("C1", "A", "a")], SCHEMA).write.parquet(f"{folder}/review_cases.parquet")
    spark.createDataFrame([("best", 3)], "term string, weight int").write.parquet(f"{folder}/sentiment_lexicon.parquet")
    lines = [
        (*case("SAM1", "Z", "z"), "in/f1.csv", 1, datetime(2025, 3, 1)),   # named first, arrives second
        (*case("SAM2", "M", "m"), "in/f2.csv", 1, datetime(2025, 2, 1)),   # arrives first
        (*case("SAM3", "B", "b"), "in/f1.csv", 1, datetime(2025, 4, 1)),   # second delivery of f1: skipped
    ]
    spark.createDataFrame(lines, DELIVERY_SCHEMA).write.parquet(f"{folder}/review_deltas.parquet")
    out = incremental.replay_delta_files(spark, folder).where("dimension = 'dim_diagnosis'")
    keys = {(r.attr1, r.attr2): r.sk for r in out.collect()}
    assert keys == {("A", "a"): 100, ("M", "m"): 105, ("Z", "z"): 110}
