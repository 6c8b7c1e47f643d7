"""Operators that find words in texts, against direct versions over small made-up texts."""

import hashlib
import random
import re
from collections import Counter

from reviewstar.llm import decontamination, license_scan, quality_rules, substring_dedup, token_counts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def random_texts(seed, n=40):
    """Texts from few words, so that passages repeat, with passages copied between them."""
    draw = random.Random(seed)
    words = ["alpha", "BETA", "é", "x#", "a|b", "9", "to be", "delta"]
    texts = [" ".join(draw.choice(words) + str(draw.randrange(9)) for _ in range(draw.randrange(90))) for _ in range(n)]
    for i in range(0, n - 1, 3):
        texts[i + 1] += "\n" + texts[i][20:400]
    return [*texts, "", None, texts[4], "one\x0btwo\x0cthree\rfour\n\nfour\nfour"]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_repeated_passages(spark):
    texts = random_texts(1)
    split = [SPACED.findall(t or "") for t in texts]
    for length, shortest in ((1, 1), (2, 10), (7, 2), (12, 2), (12, 6), (30, 10)):
        count = Counter(tuple(w[k : k + length]) for w in split for k in range(len(w) - length + 1))
        got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(frame(spark, texts), length, shortest).collect()}
        for i, w in enumerate(split):
            gone = {k + j for k in range(len(w) - length + 1) if count[tuple(w[k : k + length])] > 1 for j in range(length)}
            kept = " ".join(x for k, x in enumerate(w) if k not in gone)
            assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
            assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_benchmark_windows(spark):
    texts = random_texts(2)
    items = [("a", lower(texts[3] or "")[:200]), ("b", "Alpha1, beta"), ("c", texts[7]), ("c", "delta3"), ("d", "..."), (None, "é9 é9")]
    windows = {}
    for item, text in items:
        w = WORD.findall(lower(text or ""))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item or "")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (10**6, 100):
        found = decontamination.find_benchmark_windows(frame(spark, texts), benchmark, block_bytes=block_bytes).collect()
        assert len(found) == len(texts)
        for r in found:
            w = WORD.findall(lower(texts[r.doc_id] or ""))
            hit, ids = set(), set()
            for n in {len(x) for x in windows}:
                for k in range(len(w) - n + 1):
                    if names := windows.get(tuple(w[k : k + n])):
                        hit |= {*range(k, k + n)}
                        ids |= names
            covered = [i for s in r.spans for i in range(s.start, s.end)]
            assert (r.n_words, covered, r["items"]) == (len(w), sorted(hit), sorted(ids))


def test_text_statistics(spark):
    texts = random_texts(3)
    docs = frame(spark, texts)
    for r in quality_rules.text_statistics(docs, "text", [docs.doc_id]).collect():
        text = texts[r.doc_id] or ""
        w = SPACED.findall(text)
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        count = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        again = {k + j for k in range(len(w) - 2) if count[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len({*lines}), len(again))


def test_outliers_are_rejected_and_usual_texts_kept(spark):
    draw = random.Random(4)
    usual = [" ".join(f"{draw.choice('abcdefgh') * draw.randint(3, 7)}{k}" for k in range(200)) for _ in range(150)]
    junk = [" ".join(f"{x}###" for x in t.split()) for t in usual[:30]]
    rows = [(i, t, "en", "s") for i, t in enumerate(usual + junk + ["too short"])]
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[i] for i in range(150)) and not any(kept[i] for i in range(150, 181))


def test_small_groups_that_differ_from_the_corpus_are_kept(spark):
    draw = random.Random(6)
    text = lambda low, high: " ".join(f"{draw.choice('abcdefgh') * draw.randint(low, high)}{k}" for k in range(100))
    rows = [(text(3, 7), "en", True) for _ in range(400)]
    for lang, n in (("ja", 30), ("zh", 8), ("th", 3)):  # written without spaces, so words are long
        rows += [(text(12, 28), lang, True) for _ in range(n)]
    rows += [(" ".join(f"{x}######" for x in text(12, 28).split()), "ja", False) for _ in range(5)]
    docs = spark.createDataFrame([(i, *r[:2], "s") for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()}
    assert [kept[i] for i in range(len(rows))] == [r[2] for r in rows]


def test_token_counts_are_greedy_longest_matches(spark):
    pieces = [b" a", b"ab", b" ab", b"bab", b"abc", b"c", b" cab", b"cabba", b"ba", "é".encode()]
    known = {*pieces, *(bytes([i]) for i in range(256))}

    def brute(text):
        total = 0
        for word in text.encode().split():
            rest = b" " + word
            while rest:
                rest = rest[max(n for n in range(1, len(rest) + 1) if rest[:n] in known) :]
                total += 1
        return total

    draw = random.Random(5)
    texts = ["".join(draw.choice("aaabbbcc é") for _ in range(draw.randrange(60))) for _ in range(200)]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(frame(spark, texts), pieces).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_license_phrases_and_templates(spark):
    texts = [
        "All rights\nreserved. ALL RIGHTS RESERVED!",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License 2.0",
        "Licensed under the Apache Permissive License, Version 2.0.",
        "CC BY, see the GNU General Public License",
        "Copyright (c) 2020 Some Body Inc. All rights reserved",
        "Copyright one two three four five six seven all rights reserved",
        "hall rights reserved", None,
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert [got[i]["labels"] for i in range(9)] == [
        ["reserved"], ["apache-2.0"], ["apache-2.0"], [], ["cc-by", "gpl"], ["copyright", "reserved"], ["copyright", "reserved"], [], []]
    assert (got[0].n_phrases, got[0].first_word, got[0].last_word, got[0].score) == (2, 0, 3, 1.0)
    assert (got[4].n_phrases, got[4].first_word, got[4].last_word) == (2, 0, 5)
    assert got[8].n_words == 0 and got[8].first_word is None and got[8].score == 0


def test_template_regions():
    automaton = license_scan.compile_template("x", "start [very] {} end")
    accepted = ["start end", "start very end", "start a b end", "start very a b end", "start a b c d e f g h end"]
    for text in accepted:
        assert automaton.end_of_match(text.encode().split(), 0) == len(text.split())
    for text in ("start a b c", "start a start end", "start", "end", "very end"):
        assert automaton.end_of_match(text.encode().split(), 0) is None


def test_standard_file_headers_name_the_gpl_version():
    matcher = license_scan.LicenseMatcher(license_scan.PHRASES, license_scan.TEMPLATES)
    header = (
        "This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public "
        "License as published by\n * the Free Software Foundation, either version {} of the License, or\n * (at your option) any later version."
    )
    only = "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"
    labels = [matcher.scan(t)["labels"] for t in (header.format(3), header.format(2), only, header.format(4))]
    assert labels == [["gpl", "gpl-3.0"], ["gpl", "gpl-2.0"], ["gpl", "gpl-2.0"], ["gpl"]]
