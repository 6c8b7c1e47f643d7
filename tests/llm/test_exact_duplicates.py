import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewstar.llm import exact_duplicates


def brute_copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    found = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is not None, i), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, ids[0], len(ids), place == 0, digest) for place, i in enumerate(ids)]
    return sorted(found, key=str)


def texts():
    draw = random.Random(3)
    rows = [(i, f"text {draw.randrange(40)}" + " more" * draw.randrange(3)) for i in range(300)]
    rows += [(i, "the same" * 50) for i in range(300, 600)]
    return rows + [(600, None), (601, ""), (None, "the same" * 50), (None, "alone"), (None, "alone"), (7, "the same"), (7, "the same"), (602, "é"), (603, "é")]


@pytest.mark.parametrize("bits", [64, 3])
def test_copies_match_brute_force(spark, monkeypatch, bits):
    """With a hash of three bits most texts share their hash with others."""
    monkeypatch.setattr(exact_duplicates, "text_hash", lambda text: F.shiftrightunsigned(F.xxhash64(text), 64 - bits))
    rows = texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("key", F.lit("x"))
    assert sorted(map(tuple, exact_duplicates.find_copies(docs).collect()), key=str) == brute_copies(rows)


def test_empty_table(spark):
    assert exact_duplicates.find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_directory_doubles_until_buckets_fit():
    held = np.array([9.0, 1, 1, 1, 0, 0, 1, 1])
    buckets = exact_duplicates.grow_directory(held, 4)
    assert buckets.tolist() == [0, 1, 2, 2, 4, 4, 4, 4]  # the first slot is too full even alone
    assert exact_duplicates.grow_directory(held, 20).tolist() == [0]
    assert exact_duplicates.grow_directory(np.ones(8), 2).tolist() == [0, 1, 2, 3]
