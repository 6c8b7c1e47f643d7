"""Texts with very many candidates, wording that many items share, and pages with left-out end tags."""

import random
import time

import pytest
from pyspark.sql import functions as F

from reviewstar.llm import decontamination, license_scan, secret_scan, source_mixing
from reviewstar.llm.page_text import read_page


@pytest.mark.parametrize("source, lines", [
    ("<article><p class=ad>Buy now<p>Real text one<p>Real text two</article>", ["Real text one", "Real text two"]),
    ("<article><ul><li>One<li class=share>Tweet<li>Two</ul>Three</article>", ["One", "Two", "Three"]),
    ("<article>One<nav>Two<p>Three</article><p>Four", ["One", "Two", "Three"]),
    ("<article>One<div class=ad><p>Buy<div>now</div>cheap</div>Two</article>", ["One", "Two"]),
    ("<article>One<section><aside>note</section>Two</article><aside>x</aside>", ["One", "Two"]),
    ("<article><b>Bold<p>Next</b> part<table><tr><td>1<td class=ad>2<td>3<tr><td>4</table></article>", ["Bold", "Next part", "1", "3", "4"]),
    ("<p>a<span class=ad>b<p>c", ["ab", "c"]),
    ("</p></div>text</nav><nav>menu</nav> on", ["text", "on"]),
])
def test_elements_end_as_html_ends_them(source, lines):
    assert read_page(source).lines == lines


def test_page_reading_takes_linear_time():
    begin = time.perf_counter()
    for part in ("<b>", "<b><p>", "<nav>", "<li class=ad>x", "<div class=ad>", "</p>", "<p class=ad><i>"):
        read_page("<article>" + part * 40_000 + "end</article>")
    assert time.perf_counter() - begin < 20


def test_secrets_match_a_direct_version():
    # Made-up strings; none is a real credential.
    draw = random.Random(4)
    parts = ["token=", "Ab1" * 7, "AKIA" + "Z9" * 8, "0123456789abcdef", " ", "/", "password: ", "\n"]
    for _ in range(300):
        text = "".join(draw.choice(parts) for _ in range(12))
        spans = secret_scan.find_spans(text)
        patterned = [s for s in spans if s[1] != 3]
        loose = [
            (m.start(), m.end()) for m in secret_scan.LOOSE.finditer(text)
            if secret_scan.MIXED.match(m[0]) and not any(s[0] < m.end() and m.start() < s[2] for s in patterned)]
        assert [(s[0], s[2]) for s in spans if s[1] == 3] == loose
    begin = time.perf_counter()
    assert len(secret_scan.find_spans("token=Abcdefgh0123 Xy1Xy1Xy1Xy1Xy1Xy1Xy1Xy1\n" * 100_000)) == 200_000
    assert time.perf_counter() - begin < 20


def test_wording_shared_by_many_items(spark):
    instruction = "choose the one best answer for each of these questions now"
    items = spark.createDataFrame([(i, f"{instruction} item{i} has words{i} of its{i} own{i}") for i in range(10_000)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Well: {instruction}!"), (2, "nothing of the kind"), (3, f"{instruction} item7 " * 50)], "doc_id long, text string")
    begin = time.perf_counter()
    got = {r.doc_id: r for r in decontamination.find_benchmark_windows(docs, items).collect()}
    assert time.perf_counter() - begin < 60
    assert len(got[1]["items"]) == len(got[3]["items"]) == 10_000 and got[2]["items"] == []
    assert [(s.start, s.end) for s in got[1].spans] == [(1, 12)]


def test_replaced_wording_has_any_length():
    matcher = license_scan.LicenseMatcher(license_scan.PHRASES, license_scan.TEMPLATES)
    labels = lambda text: matcher.scan(text)["labels"]
    assert labels("Copyright 2001-2015 The Regents of the University of California. All rights reserved.") == ["copyright", "reserved"]
    assert labels("Copyright law is old. Copyright Jo, all rights") == []
    assert matcher.scan("copyright jo all rights reserved and all rights reserved")["score"] == 8 / 9
    begin = time.perf_counter()
    matcher.scan("copyright " * 50_000 + "x " * 50_000)
    assert time.perf_counter() - begin < 20


def test_mix_goes_on_until_nothing_fits(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "LOOKED_AT", 3)
    draw = random.Random(2)
    rows = [(i, "w " * draw.choice([1, 7, 40, 900]), f"s{i % 4}") for i in range(400)] + [(1000, "w " * 5000, "s1"), (1001, "w " * 300, "t")]
    mix = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("gap", F.lit("x"))).collect()
    by_id = {r.doc_id: r for r in mix}
    for source in {s for *_, s in rows}:
        own = [by_id[i] for i, _, s in rows if s == source]
        passes = own[0].target // own[0].source_size
        unused = [r.size for r in own if r.taken == passes * r.size]
        gap = own[0].target - sum(r.taken for r in own)
        assert 0 <= gap and (not unused or gap < min(unused)), source
