"""Every stage of the corpus pipeline against plain Python, over small made-up tables with odd rows."""

import itertools
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from fintally.llm import corpus_queries, packing, quality

WORDS = ["river", "stone", "cloud", "lamp", "tree", "moss", "fern", "path", "hill", "wind", "über", "été"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents():
    """Made-up texts: sentences, shouted ones, copies, near copies, benchmark passages; ids repeat or are null."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(20, 60))) for _ in range(120)]
    texts = [t.upper().replace(" ", "!! ") if k % 4 == 0 else t for k, t in enumerate(texts)]
    rows = [(k, t) for k, t in enumerate(texts)]
    rows += [(200 + k, texts[k].replace(" ", "  ", 1)) for k in (1, 2, 3)] + [(300 + k, texts[k] + " and more") for k in (5, 6, 7)]
    rows += [(400, passage() + " " + texts[9]), (401, passage())]
    rows += [(None, texts[10]), (None, texts[10]), (None, "a text of its own " + texts[11][:40]), rows[13], rows[13], (14, texts[15] + " changed"),
             (500, None), (501, ""), (502, " ")]
    return [(i, t, "en", None, len(t or "")) for i, t in rows]


def passage():
    return " ".join(random.Random(1).sample([f"{w}{k}" for w in WORDS[:10] for k in "abc"], 20))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    documents = spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)
    documents.write.parquet(str(folder / "documents.parquet"))
    labels = [(k, int(k % 4 > 0), 0) for k in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([("item", passage())], "item_id string, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups(texts, alike):
    """How many groups of texts that ``alike`` links, directly or not."""
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and alike(texts[a], texts[b]):
            old = group[b]
            group = [group[a] if g == old else g for g in group]
    return len(set(group))


def test_stages(spark, folder):
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        before = documents
        documents = corpus_pipeline.stored(stage(spark, documents, folder), "stage")
        assert documents.columns == before.columns
        was, now = ([tuple(r) for r in df.collect()] for df in (before, documents))
        assert now and not set(now) - set(was)
        kept[name] = was, now

    was, now = kept["quality"]
    model = corpus_queries.quality_model(spark.createDataFrame(was, SCHEMA), spark.read.parquet(os.path.join(folder, "labels.parquet")))
    scores = quality.score_quality(spark.createDataFrame(was, SCHEMA).coalesce(1), model).collect()
    assert sorted(map(str, now)) == sorted(str(r) for r, s in zip(was, scores, strict=True) if s.score >= corpus_queries.GOOD_SCORE)
    assert 80 < len(now) < len(was) - 20

    was, now = kept["exact duplicates"]
    plain = [[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows] for rows in (was, now)]
    assert sorted(plain[1]) == sorted(set(plain[0])) and len(now) < len(was) - 5

    was, now = kept["near duplicates"]
    sets = {r[1]: shingles(r[1]) for r in was}

    def alike(a, b):
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])

    assert len(now) == groups([r[1] for r in was], alike) < len(was)
    assert not any(alike(a[1], b[1]) for a, b in itertools.combinations(now, 2))

    was, now = kept["benchmark passages"]
    assert sorted(map(str, now)) == sorted(str(r) for r in was if passage() not in (r[1] or ""))
    assert len(now) < len(was)


def test_run_packs_what_the_stages_keep(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(corpus_queries.default_tokenizer())
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        documents = corpus_pipeline.stored(stage(spark, documents, folder), "stage")
    want = [[*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_TOKEN] for r in documents.collect()]
    got = [np.frombuffer(r.ids, "<u4").tolist() for r in corpus_pipeline.run(spark, folder).collect()]
    assert sorted(got) == sorted(want)
