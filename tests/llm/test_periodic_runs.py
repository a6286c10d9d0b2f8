"""Runs of repeated words against a search of every period and place."""

import random
import re

from fintally.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs int, collapsed string"


def all_runs(words):
    """Every run as (start, length, smallest period), found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repetitions(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def made_up_texts():
    """Made-up texts of few and many different words, some of which repeat a stretch up to any place."""
    rng = random.Random(11)
    texts = [None, "", " \n ", "a", "b " * 5, "b\t" * 6, "a b " * 4, "x y " * 9]
    for k in range(150):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 60]))}" for _ in range(rng.choice([10, 40, 300, 900]))]
        for _ in range(k % 3):
            start = rng.randrange(len(words))
            period, end = 1 + rng.randrange(max(1, (len(words) - start) // 3)), rng.randint(start, len(words))
            for i in range(start, end):
                words[i] = words[start + (i - start) % period]
        texts.append(" ".join(words))
    return [*texts, texts[9], texts[9]]


def test_runs_match_a_full_search(spark):
    texts = made_up_texts()
    documents = spark.createDataFrame([(k, t, 0, "clash") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(documents).collect()}
    longest = 0
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        assert got[k] == (runs, without_repetitions(words, runs))
        longest = max([longest, *(p for _, _, p in runs)])
    assert longest > 64


def test_a_very_long_text_that_repeats_itself(spark):
    """A made-up text of 400,000 words: 100,000 different ones, four times over."""
    words = [f"n{k}" for k in range(100_000)]
    documents = spark.createDataFrame([(1, " ".join(words * 4)), (1, "short"), (None, "go " * 7)], "doc_id long, text string")
    got = sorted(periodic_runs.collapse_runs(documents).collect(), key=lambda r: len(r.collapsed))
    assert [tuple(r.runs[0]) if r.runs else None for r in got] == [(0, 7, 1), None, (0, 400_000, 100_000)]
    assert got[2].collapsed == " ".join(words)
    assert periodic_runs.collapse_runs(documents.limit(0)).count() == 0
