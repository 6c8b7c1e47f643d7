import math
import re
import time
from collections import Counter

import regex

from reviewstar.operators.enrichment import enrich, enrich_pending, summary

LEXICON = [("best", 3), ("tion", 2), ("ther", 1), ("ble", 1), ("thon", -1), ("ou", -1), ("nt", -2), ("idiot", -3), ("stupid", -3), ("worthless", -3)]


def brute_tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


def brute_sentiment(text):
    if text is None:
        return None
    weights = dict(LEXICON)
    toks = brute_tokens(text)
    s = 0
    for i, t in enumerate(toks):
        if t in weights:
            w = weights[t]
            s += -w if i > 0 and toks[i - 1] in ("no", "not", "never") else w
    return s / math.sqrt(s * s + 15)


def brute_summary(text):
    if text is None:
        return None
    sents = [m.strip(" ") for m in re.findall(r"[^.!?\n]+[.!?]*", text)]
    sents = [s for s in sents if s]
    counts = Counter(brute_tokens(text))
    scored = []
    for i, s in enumerate(sents):
        long_toks = [t for t in brute_tokens(s) if len(t) >= 4]
        score = sum(counts[t] for t in long_toks) / len(long_toks) if long_toks else 0.0
        scored.append((-score, i))
    keep = sorted(i for _, i in sorted(scored)[:2])
    return " ".join(sents[i] for i in keep)


# Texts made up for the test, with odd spacing, repeats, negations and empty sentences.
TEXTS = [
    "best",
    "not best",
    "zzz",
    None,
    "",
    "   ",
    "Never stupid. The therapy was the best therapy. Therapy again!! Worthless?",
    "One sentence only",
    "First line\nsecond line. third... fourth? Fourth again",
    "Équipe très BEST. Not worthless, never idiot.",
    "best",
]


def test_sentiment_examples(spark):
    lex = spark.createDataFrame(LEXICON, "term string, weight int")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, findings string")
    got = {r.id: r.sentiment for r in enrich(rows, lex).collect()}
    assert round(got[0], 6) == 0.612372
    assert round(got[1], 6) == -0.612372
    assert got[2] == 0.0
    assert got[3] is None


def test_enrichment_matches_brute_force(spark):
    lex = spark.createDataFrame(LEXICON, "term string, weight int")
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, findings string")
    got = {r.id: (r.sentiment, r.summary) for r in enrich(rows, lex).collect()}
    assert len(got) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        sentiment, summary = got[i]
        expected = brute_sentiment(t)
        assert (sentiment is None and expected is None) or math.isclose(sentiment, expected, abs_tol=1e-12)
        assert summary == brute_summary(t), (i, t)


def test_pending_rows_only(spark):
    lex = spark.createDataFrame(LEXICON, "term string, weight int")
    rows = spark.createDataFrame(
        [("a", "best", 0.5, None), ("b", "best", None, None), ("c", None, None, None)],
        "reference_id string, findings string, sentiment double, summary string",
    )
    got = {r.reference_id: (r.sentiment, r.summary) for r in enrich_pending(rows, lex).collect()}
    assert got["a"] == (0.5, None)  # a row with a sentiment is not pending, even without a summary
    assert round(got["b"][0], 6) == 0.612372 and got["b"][1] == "best"
    assert got["c"] == (None, None)


def test_enrichment_shuffles_nothing(spark):
    lex = spark.createDataFrame(LEXICON, "term string, weight int")
    rows = spark.createDataFrame([(1, "best")], "id int, findings string")
    plan = enrich(rows, lex)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "Exchange" not in plan


def test_summary_time_grows_with_the_text():
    def seconds(n):
        text = "therapy " * n  # one sentence
        start = time.perf_counter()
        summary(text, text.split())
        return time.perf_counter() - start

    seconds(10_000)
    assert min(seconds(400_000) for _ in range(3)) < 12 * min(seconds(100_000) for _ in range(3))
