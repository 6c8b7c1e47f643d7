import os
import tempfile
import time
from datetime import datetime

from pyspark.sql import functions as F

from reviewstar.operators import search
from reviewstar.sources.landing import CASE_COLUMNS, DELIVERY_SCHEMA
from reviewstar.streaming.ingest import DeliveryIngest


def _delivery(file_name, arrived, n, tag):
    # Made-up delivered lines for the test.
    return [
        (f"SAM-{tag}-{i}", "2018", "A", "x", "T", "t", "Upheld", "NULL", "41-50", "", f"text {tag} {i}", file_name, i + 1, arrived)
        for i in range(n)
    ]


def _land(spark, folder, rows, stamp):
    df = spark.createDataFrame(rows, DELIVERY_SCHEMA)
    path = os.path.join(folder, f"delivery={int(stamp)}")
    df.coalesce(1).write.parquet(path)
    for f in os.scandir(path):
        os.utime(f.path, (stamp, stamp))


def test_parts_and_copies_of_a_delivery_load_each_line_once(spark):
    root = tempfile.mkdtemp(prefix="reviewstar-stream-")
    landing, target, ckpt = (os.path.join(root, p) for p in ("landing", "raw", "ckpt"))
    os.makedirs(landing)
    t0 = time.time() - 1000
    first = _delivery("in/a.csv", datetime(2025, 1, 1), 10, "a1")
    _land(spark, landing, first[:5] + first[:2], t0 + 1)  # copied lines
    _land(spark, landing, first[3:8], t0 + 2)  # a second part that repeats some lines
    DeliveryIngest(spark, landing, target, ckpt).run_available()
    _land(spark, landing, first[8:], t0 + 3)  # lands while the stream is stopped
    _land(spark, landing, _delivery("in/a.csv", datetime(2025, 2, 1), 12, "a2"), t0 + 4)
    stream = DeliveryIngest(spark, landing, target, ckpt)
    stream.run_available()
    rows = stream.result().collect()
    assert sorted(r.line_no for r in rows) == list(range(1, 11))
    assert all("-a1-" in r.reference_id for r in rows)


def test_ingest_loads_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="reviewstar-stream-")
    landing, target, ckpt = (os.path.join(root, p) for p in ("landing", "raw", "ckpt"))
    os.makedirs(landing)
    t0 = time.time() - 1000
    _land(spark, landing, _delivery("in/a.csv", datetime(2025, 1, 1), 3, "a1"), t0 + 1)
    _land(spark, landing, _delivery("in/b.csv", datetime(2025, 1, 2), 2, "b1"), t0 + 2)
    stream = DeliveryIngest(spark, landing, target, ckpt)
    stream.run_available()
    assert stream.result().count() == 5
    # More files land while the stream is stopped: a second delivery of a.csv and a new c.csv.
    _land(spark, landing, _delivery("in/a.csv", datetime(2025, 1, 3), 4, "a2"), t0 + 3)
    _land(spark, landing, _delivery("in/c.csv", datetime(2025, 1, 4), 1, "c1"), t0 + 4)
    restarted = DeliveryIngest(spark, landing, target, ckpt)
    restarted.run_available()
    restarted.run_available()  # nothing new: no change
    out = restarted.result()
    assert out.count() == 6
    assert out.where(F.col("reference_id").contains("a2")).count() == 0
    row = out.where(F.col("reference_id") == "SAM-a1-0").first()
    assert (row.review_type, row.patient_gender, row.sentiment) == (None, None, None)
    assert out.select("file_name", "line_no").distinct().count() == 6
    assert set(out.columns) >= set(CASE_COLUMNS)


def test_many_small_files_take_few_batches(spark):
    root = tempfile.mkdtemp(prefix="reviewstar-many-")
    landing, target = os.path.join(root, "landing"), os.path.join(root, "raw")
    os.makedirs(landing)
    for i in range(6):  # the last file repeats the name of the first
        _land(spark, landing, _delivery(f"in/{i % 5}.csv", datetime(2025, 1, 1 + i), 3, str(i)), time.time() - 1000 + i)
    stream = DeliveryIngest(spark, landing, target, os.path.join(root, "ckpt"))
    stream.run_available()
    assert sorted((r.file_name, r.arrived_at.day) for r in stream.result().collect()) == [(f"in/{i}.csv", i + 1) for i in range(5) for _ in range(3)]
    assert len([name for name in os.listdir(target) if name.startswith("batch_id=")]) == 1
