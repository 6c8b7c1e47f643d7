import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewstar.llm.hard_negatives import curve_keys, mine_hard_negatives
from reviewstar.llm.vector_codes import compress_vectors

WIDTH = 8
ODD = [(None, None), (900, None), (901, []), (902, [None] * WIDTH), (903, [float("nan")] * WIDTH), (904, [float("inf")] * WIDTH), (905, [1.0, 2.0])]


def vectors(n, copies=0):
    """Random vectors with two labels, some of them equal, and some that can't be used."""
    draw = np.random.default_rng(5)
    numbers = draw.normal(size=(n, WIDTH)).round(2)
    numbers[n - copies :] = numbers[0]
    rows = [(i, int(i % 3 == 0), v) for i, v in enumerate(numbers.tolist())]
    return rows, [*rows, *((i, 0, v) for i, v in ODD), (906, None, [0.1] * WIDTH)]


def brute_codes(numbers, parts, entries, rounds):
    cut = np.floor(numbers * 1024).astype(int).reshape(len(numbers), parts, -1).swapaxes(0, 1)
    books, found, error = cut[:, :entries].copy(), [], 0
    for part, book in zip(cut, books):
        nearest = lambda: ((part[:, None] - book[None]) ** 2).sum(axis=2)
        for _ in range(rounds):
            entry = nearest().argmin(axis=1)
            for e in set(entry.tolist()):
                book[e] = part[entry == e].sum(axis=0) // (entry == e).sum()
        found.append(nearest().argmin(axis=1))
        error = error + nearest().min(axis=1)
    return ["".join(f"{e:02x}" for e in code) for code in zip(*found)], error.tolist(), books


@pytest.mark.parametrize("n, copies, scale", [(200, 80, 1), (5, 0, 1), (60, 0, 9_000)])
def test_codes_match_brute_force(spark, n, copies, scale):
    usable, rows = vectors(n, copies)
    usable.append((906, None, [0.1] * WIDTH))
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(4)
    df = df.withColumns({"embedding": F.transform("embedding", lambda x: x * scale), "id": F.lit("x"), "coded": F.lit("x")})
    coded, books = compress_vectors(df, parts=2, entries=16, rounds=3)
    codes, errors, expected = brute_codes(np.array([v for _, _, v in usable]) * scale, 2, 16, 3)
    assert (books == expected).all()
    got = coded.select("vec_id", "code", "error").collect()
    assert sorted(map(tuple, got)) == [(i, code, error) for (i, _, _), code, error in zip(usable, codes, errors)]


def test_no_vectors_give_no_codes(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.collect() == [] and books.size == 0


def brute_negatives(rows, every, positives, negatives):
    ids, labels, numbers = (np.array(x) for x in zip(*rows))
    numbers = np.floor(numbers * 256).astype(int)
    found = []
    for a in np.flatnonzero(ids % every == 0):
        scores = numbers @ numbers[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near[:negatives], 1)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("block", [1024, 16])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("reviewstar.llm.hard_negatives.BLOCK", block)
    monkeypatch.setattr("reviewstar.llm.hard_negatives.PAGE", 4)
    usable, rows = vectors(300, copies=100)
    df = spark.createDataFrame(rows + rows[:20], "vec_id long, label int, embedding array<double>").repartition(4)
    got = mine_hard_negatives(df.withColumn("pack", F.lit("x")), "vec_id % 10 = 0")
    assert sorted(map(tuple, got.collect())) == brute_negatives(usable, 10, 5, 3)
    assert mine_hard_negatives(df, "vec_id % 10 = 0 and vec_id < 0").collect() == []
    assert mine_hard_negatives(df.where("false"), "true").collect() == []


def test_curve_passes_every_cell_once_by_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), axis=-1).reshape(-1, 3)
    keys = curve_keys(cells * 2 - 3, 3)
    path = cells[sorted(range(64), key=keys.__getitem__)]
    assert len(set(keys)) == 64 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
