"""Operators that weigh a text by the rest of the corpus, and the model that learns from labels."""

import random

from pyspark.sql import functions as F

from reviewstar.llm import page_text, quality_classifier, secret_scan, source_mixing


def test_secrets_held_by_many_owners_are_examples(spark):
    # Made up for the test; none of these is a real credential.
    live, copied, loose = "a1b2c3d4e5f60718", "00ff00ff00ff00ff", "Zx9Yw8Vu7Ts6Rq5Po4Nm3"
    rows = [(0, f"TOKEN: '{live}xyz', é {loose}", "s0"), (9, "secret=short password = ", "s0"), (10, "AKIA" + "B7" * 7 + " AKIA12", None)]
    rows += [(i, f"key {copied} {loose if i < 3 else ''}", f"s{i}") for i in range(1, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("en"))
    got = {r.doc_id: [(secret_scan.KINDS[s.kind], s.start, s.end, s.live) for s in r.secrets] for r in secret_scan.scan_secrets(docs).collect()}
    assert got[0] == [("assign", 0, 27, True), ("hex", 8, 24, True), ("loose", 32, 53, False)]
    assert got[1][0] == ("hex", 4, 20, False) and got[9] == [] and got[10] == [("access", 0, 18, True)]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, "<x>").collect()}
    assert masked[0] == f"<x>', é {loose}" and masked[3] == rows[5][1] and masked[10] == "<x> AKIA12"


def brute_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        level = (total - sum(most * sizes[s] for s in full)) / max(1e-9, sum(weight[s] for s in names if s not in full))
        target = {s: most * sizes[s] if s in full else level * weight[s] for s in names}
        if not (over := {s for s in names if s not in full and target[s] > most * sizes[s]}):
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    draw = random.Random(1)
    rows = [(i, "w " * int(draw.lognormvariate(3, 1)), draw.choice("aaaaaabbcdef") if i % 11 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = {r.doc_id: r for r in source_mixing.mix_sources(docs.repartition(5)).collect()}
    sizes, taken = {}, {}
    for i, text, source in rows:
        r = mix[i]
        assert r.size == len(text.split()) and r.taken <= 2 * r.size
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
    target = brute_targets(sizes)
    for i, _, source in rows:
        assert mix[i].source_size == sizes[source] and abs(mix[i].target - target[source]) < 1e-6 * sizes[source]
    assert all(abs(taken[s] - target[s]) <= 5 for s in sizes)
    again = {r.doc_id: r.taken for r in source_mixing.mix_sources(docs).collect()}
    assert again == {i: r.taken for i, r in mix.items()}


def test_better_documents_come_first(spark):
    rows = [(i, "plain words here now", "a") for i in range(400)] + [(i, "#### ** $$ ||||", "a") for i in range(400, 800)]
    mix = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.25)
    taken = [r.doc_id for r in mix.where("taken > 0").collect()]
    assert len(taken) == 200 and sum(i < 400 for i in taken) > 170


def test_classifier_tells_held_out_texts(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    documents, labels = read("documents"), read("labels")
    held_out = F.crc32(labels.doc_id.cast("string")) % 4 == 2
    model = quality_classifier.train(documents, labels.where(~held_out), "quality")
    scored = documents.select("doc_id", quality_classifier.quality_score(documents, model).alias("score"))
    rows = scored.join(labels.where(held_out), "doc_id").collect()
    assert len(rows) > 50 and sum((r.score >= 0.7) == (r.quality == 1) for r in rows) >= 0.95 * len(rows)


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(500):
        a, b = ("".join(draw.choice("abcd") for _ in range(draw.randrange(10))) for _ in "ab")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found, rest = page_text.shared_lines(a, b), iter(b)
        assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


def test_short_articles_in_long_templates_lose_the_template():
    template = [f"menu entry {chr(97 + i) * 3}" for i in range(24)]
    page = lambda *lines: page_text.Page([*template[:12], *lines, *template[12:]], False)
    ships, bread = ["A ship came in", "with tea on board", "and left by night", "for the north"], ["Mix flour", "add warm water", "knead it well", "bake until brown"]
    assert page_text.without_template(page(*ships), [page(*bread)]) == ships
    # The same article with another counter and an edited line tells nothing about the template.
    copy = page("A ship came in", "with green tea on board", "and left by night", "for the north", "seen 12 times")
    assert page_text.without_template(page(*ships), [copy]) == page(*ships).lines
    assert page_text.without_template(page(*ships), [copy, page(*bread)]) == ships


def test_page_texts(spark):
    article = (
        "<html><head><title>t</title><script>var t='</p><p>no';</script></head><body><nav><a>menu</a></nav>"
        "<div class='top ad'>buy <div>now</div></div><article><header><h1>Head &amp; line</h1></header>"
        "<p>Some <b>bold</b>\n text<br>next &lt;tag&gt; a < b<!-- gone > --><section id=comments><p>reader</p></section></article><footer>f</footer>"
    )
    plain = lambda *lines: "".join(f"<p>{line}</p>" for line in ("site header", *lines, "site footer"))
    rows = [
        (1, "http://a.example/x/1", article), (2, "http://b.example/news/1", plain("first story")),
        (3, "http://b.example/news/2?page=1", plain("second story", "more")), (4, "http://b.example/news/2#top", plain("second story", "more")),
        (5, "http://c.example/", plain("alone")), (6, None, plain("no url")), (7, "http://b.example/news/3", None),
    ]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got[1] == "Head & line\nSome bold text\nnext <tag> a < b"
    assert got[2] == "first story" and got[5] == "site header\nalone\nsite footer" and got[7] == ""
    assert got[6] == "site header\nno url\nsite footer"
    assert got[3] == got[4] == "second story\nmore"


def test_copies_and_task_edges_keep_no_template(spark):
    """Every page loses its site's template: within long runs of copies, and wherever the pages are cut into tasks."""
    stories = ["one quiet harbour", "two loaves of rye", "three old maps"]
    html = lambda story: f"<div>site header</div><div>pick a section</div><p>{story}</p><p>{story[::-1]}</p><div>site footer</div>"
    rows = [(f"http://h{host}.example/{at:02}", html(stories[at // 7])) for host in range(40) for at in range(0, 21, 1 if host % 8 == 0 else 7)]
    rows += [(f"http://large.example/{at:05}", html(f"tale {chr(97 + at % 26) * 4}")) for at in range(page_text.HOST_PAGES + 200)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string")
    found = page_text.extract_main_text(pages).collect()
    assert len(found) == len(rows)
    wrong = [r for r in found if r.text.split("\n") != [(story := rows[r.page_id][1].split("<p>")[1][:-4]), story[::-1]]]
    assert not wrong, wrong[:3]
