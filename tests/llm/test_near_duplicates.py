import random

import xxhash

from reviewstar.llm.components import connected_components
from reviewstar.llm.near_duplicates import Ring, near_duplicate_groups, text_fingerprint


def brute_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(ids, near):
    """Smallest member of each id's connected group."""
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            root[a] = min(root[b] for b in ids if a == b or near(a, b))
    return root


def test_fingerprint_matches_its_definition():
    for text in ("", "One", "One two", "one TWO three", "É a é A\x0bb \x0c c", "a b c d " * 50):
        assert text_fingerprint(text, 3) == brute_fingerprint(text)


def test_groups_match_all_pairs(spark):
    draw = random.Random(1)
    texts = []
    for i in range(60):
        words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
        texts += [" ".join(words), " ".join(words[:-1] + ["changed"]), " ".join(words[2:])]
    texts += [None, "", "same", "same"]
    prints = [brute_fingerprint(t or "") for t in texts]
    near = lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3
    expected = grouped(range(len(texts)), near)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: r.group_id for i, r in got.items()} == expected
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == dict(enumerate(prints))
    assert 0 < len({*expected.values()}) < len(texts) - 30


def test_ring_links_every_pair_within_the_bits():
    import numpy as np

    draw = random.Random(2)
    for max_bits in (1, 2, 3, 5):
        ring = Ring(max_bits)
        for _ in range(300):
            a = draw.getrandbits(64)
            b = a
            for bit in draw.sample(range(64), draw.randint(0, max_bits + 2)):
                b ^= 1 << bit
            found = any(len(ring.near(np.uint64(a), np.array([b], np.uint64), i)) for i in range(ring.size))
            assert found == ((a ^ b).bit_count() <= max_bits)


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (200, 200), (301, 300), (300, 301)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 300: 300, 301: 300}
