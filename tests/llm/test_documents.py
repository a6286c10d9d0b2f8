"""The document operators against plain Python on small made-up tables with odd rows."""

import hashlib
import itertools
import os
import math
import random
import re
from collections import defaultdict
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from fintally.llm import (
    corpus_queries,
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    repeated_passages,
    sharding,
    suffix_tree_lm,
    token_counts,
)
from fintally.llm.text_arrays import BLOCK_BYTES, LETTER_OR_DIGIT, blocks, split_words
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, kept string, shard int"
VOCABULARY = ["river", "Stone", "über", "cloud,", "42", "lamp", "été.", "go", "tree", "moss", "fern", "The"]


def made_up_texts():
    """Made-up texts: random words with copies, near copies, shared passages, and odd values."""
    rng = random.Random(7)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.randint(1, 90))) for _ in range(40)]
    texts += [texts[3], texts[3].replace(" ", " \n ", 2), texts[5]]
    words = " ".join(rng.choices(VOCABULARY, k=120)).split()
    for k in range(6):
        copy = list(words)
        copy[k * 19] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0][:20] + " ".join(words[10:40]) + texts[1][:30]]
    return [*texts, "", None, "   ", "x", "a b c", "a b c", "ab" * 400, "ab" * 300, "The " * 150]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(spark, documents, texts, nothing):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    # The first call treats nearly all digests as rare, the second all of them as frequent.
    for share in (0.9, 0.001):
        got = exact_dedup.exact_duplicates(documents, frequent_share=share).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.kept) for r in exact_dedup.exact_duplicates(repeated).collect()) == [
        ("1", True), ("1", True), ("None", False), ("None", True)]


def test_exact_duplicates_match_sql(spark, data_root):
    import duckdb

    path = os.path.join(data_root, "sf0.001", "documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    assert_same_rows(exact_dedup.exact_duplicates(spark.read.parquet(path)), con, exact_dedup.EXACT_DUPLICATES_SQL)


def test_shards_have_exact_sizes(documents, texts, nothing):
    rows = sharding.shuffle_into_shards(documents, 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} <= {len(texts) // 7, len(texts) // 7 + 1}
    assert sharding.shuffle_into_shards(nothing, 7).count() == 0


def test_shards_hold_whole_documents(spark, documents, texts, tmp_path, monkeypatch):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    shuffle, dealt = sharding.shuffle_into_shards, []
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda df, shards: dealt.append(df.columns) or shuffle(df, shards))
    got = {r.doc_id: (r["size"], r.text_crc32) for r in corpus_queries.shuffled_shards(spark, str(tmp_path)).collect()}
    assert dealt == [documents.columns]
    assert got == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}


def test_hypergeometric_draws():
    rng = np.random.default_rng(1)
    draws = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert abs(sharding.draw_hypergeometric(rng, 10**12, 3 * 10**12, 10**6) - 250_000) < 5_000
    matrix = sharding.communication_matrix([5, 0, 17, 9], 4, 3)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 9] and sorted(matrix.sum(axis=0)) == [7, 8, 8, 8]


def test_benchmark_passages(spark, documents, texts, nothing):
    items = [(1, " ".join(texts[44].split()[20:50])), (2, "Tree moss"), (3, None), (10, "..."), (11, texts[7])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    want = {}
    for i, text in enumerate(texts):
        found, hit, named = words(text), set(), set()
        for item, passage in items:
            passage = words(passage)
            size = min(13, len(passage))
            windows = {tuple(passage[k:k + size]) for k in range(len(passage) - size + 1)} if size else set()
            places = [k for k in range(len(found) - size + 1) if tuple(found[k:k + size]) in windows]
            hit |= {k + j for k in places for j in range(size)}
            named |= {str(item)} if places else set()
        want[i] = (len(found), len(hit), sorted(named))
    for block_bytes in (1 << 20, 1):
        got = decontamination.find_benchmark_passages(documents, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
        # Made-up rows that share an id or have none: each is judged for itself.
        rows = documents.sparkSession.createDataFrame([(1, texts[7]), (1, "Tree moss"), (None, texts[7]), (None, "x")], "doc_id long, text string")
        got = decontamination.find_benchmark_passages(rows, benchmark, block_bytes=block_bytes).collect()
        assert sorted(str((r.doc_id, r["items"])) for r in got) == sorted(
            str((i, want[7][2] if t == texts[7] else ["2"] if t == "Tree moss" else [])) for i, t in rows.collect())
    assert decontamination.find_benchmark_passages(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0


def test_near_duplicates(documents, texts, nothing):
    sets = []
    for t in texts:
        w = re.split(r"[\x20\x09-\x0D]+", lowered(t).strip(" \t\n\r\x0b\x0c"))
        w = [x for x in w if x]
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = [new if c == old else c for c in component]
    got = {r.doc_id: tuple(r)[1:] for r in near_dedup.near_duplicates(documents).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_near_duplicates_in_a_large_family(spark, monkeypatch):
    """Made-up copies of one text that is not in the table, most of them just too different to be linked."""
    rng = random.Random(3)
    copies = []
    for k in range(1500):
        copy = [f"w{n}" for n in range(200)]
        for place in rng.sample(range(200), 4 + k % 2):
            copy[place] = f"n{k}-{place}"
        copies.append(copy)
    sets = [{tuple(c[i:i + 5]) for i in range(196)} for c in copies]
    number = {}
    held = np.zeros((len(sets), len(set().union(*sets))), np.float32)
    for row, s in enumerate(sets):
        held[row, [number.setdefault(x, len(number)) for x in s]] = 1
    shared = held @ held.T
    sizes = np.array([len(s) for s in sets])
    linked = 100 * shared >= 75 * (sizes[:, None] + sizes - shared)
    component = np.arange(len(sets))
    while (least := np.where(linked, component, len(sets)).min(axis=1)).tolist() != component.tolist():
        component = least
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 400)
    table = spark.createDataFrame([(k, " ".join(c)) for k, c in enumerate(copies)], "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table).collect()}
    assert len(set(component.tolist())) > 20
    assert got == dict(enumerate(component.tolist()))


@pytest.mark.parametrize("length", [1, 2, 5, 50])
def test_same_strings(length):
    # Made-up codes with few letters, so that many long strings repeat.
    parts = [np.random.default_rng(k % 7).integers(1, 4, 20 + 9 * k) for k in range(12)]
    text = np.concatenate([np.append(part, 0) for part in parts])
    suffixes, classes = repeated_passages.same_strings(text, length)
    want, found = {}, {}
    for at, same in zip(suffixes.tolist(), classes.tolist(), strict=True):
        string = text[at:at + length].tolist()
        want.setdefault(tuple(string) if len(string) == length and 0 not in string else ("alone", at), []).append(at)
        found.setdefault(same, []).append(at)
    assert sorted(suffixes) == list(range(len(text)))
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


@pytest.mark.parametrize("common_pieces", [repeated_passages.COMMON_PIECES, 1])
def test_repeated_passages(documents, texts, nothing, monkeypatch, common_pieces):
    monkeypatch.setattr(repeated_passages, "COMMON_PIECES", common_pieces)
    seen, want = set(), {}
    for i, t in enumerate(texts):
        t = (t or "").encode()
        strings = [t[k:k + 50] for k in range(len(t) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        want[i] = (len(t), bytes(b for k, b in enumerate(t) if k not in gone), sum(k - 1 not in gone for k in gone))
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.spans)) for r in got} == want
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_packing_round_trip(documents, texts, nothing, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = packing.pack_documents(documents, tokenizer_path, sequence_tokens=256).collect()
    for i, t in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256 and sum(sequences.values()) > 0.85 * 256 * len(sequences)
    assert packing.pack_documents(nothing, tokenizer_path).count() == 0


def test_words_are_encoded_once(tokenizer_path, monkeypatch):
    """Ten thousand made-up words fit into a megabyte with their tokens."""
    monkeypatch.setattr(packing, "CACHE_BYTES", 1 << 20)
    words, encoded = packing.TokenCache(tokenizer_path), []
    text = " ".join(f"{a}{b}{c}{d}" for a, b, c, d in itertools.product("bcdfghklmn", "aeiouyrstw", "bcdfghklmn", "aeiouyrstw"))
    learn = words._learn
    monkeypatch.setattr(words, "_learn", lambda new: encoded.append(len(new)) or learn(new))
    _, data, offsets = next(blocks(pa.array([text])))
    first, again = words.encode(data, offsets)[0], words.encode(data, offsets)[0]
    assert encoded == [10_000, 0]
    assert first.tolist() == again.tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_forgotten_words_are_encoded_again(tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "CACHE_BYTES", 2000)
    words = packing.TokenCache(tokenizer_path)
    rng = random.Random(5)
    for _ in range(40):
        # Made-up words with all that the tokenizer treats in a way of its own.
        some = ["".join(rng.choices(["a", "Be", "é", "e\u0301", "Σ", "7", "'s", "'", "!!", ".", "$", "\u0338", "<|endoftext|>"], k=3)) for _ in range(30)]
        _, data, offsets = next(blocks(pa.array([" ".join(some), "", "and so on, and so on."])))
        ids, starts = words.encode(data, offsets)
        want = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in (" ".join(some), "", "and so on, and so on.")]
        assert [ids[a:b].tolist() for a, b in itertools.pairwise(starts.tolist())] == want


@pytest.mark.parametrize("least", [131, 171, 250])
def test_long_documents_are_cut_to_save_padding(least):
    rng, counts, room = np.random.default_rng(3), {}, 256
    for size in rng.integers(least, room + 1, 20_000).tolist():
        counts[size] = counts.get(size, 0) + 1
    cuts, layout = packing.plan_sequences(counts, room)
    sizes = np.repeat(list(counts), list(counts.values()))
    ranks = np.concatenate([np.arange(n) for n in counts.values()])
    rows, before, new_sizes, new_ranks = cuts.cut(sizes, ranks)
    assert (np.bincount(rows, new_sizes) == sizes).all()
    assert len(set(zip(rows.tolist(), before.tolist(), strict=True))) == len(rows)
    assert len(set(zip(new_sizes.tolist(), new_ranks.tolist(), strict=True))) == len(rows)
    sequences = []
    for size, rank in zip(new_sizes.tolist(), new_ranks.tolist(), strict=True):
        k = np.searchsorted(layout.starts[size], rank, "right") - 1
        sequences.append(layout.sequences[size][k] + (rank - layout.starts[size][k]) // layout.pieces[size][k])
    filled = np.bincount(sequences, new_sizes)
    assert filled.max() <= room
    assert sizes.sum() >= 0.97 * room * np.count_nonzero(filled)


def test_cut_documents_keep_their_tokens(spark, tokenizer_path):
    text = "river stone cloud lamp tree moss fern go " * 30
    documents = spark.createDataFrame([(i, text[:900 + 7 * i]) for i in range(60)], "doc_id long, text string").repartition(4)
    tokenizer = packing.Tokenizer.from_file(tokenizer_path)
    lengths = [len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in documents.collect()]
    room = 16 * math.ceil(max(lengths) / 16)
    pieces = packing.pack_documents(documents, tokenizer_path, sequence_tokens=room).collect()
    assert len(pieces) > 60
    for row in documents.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text, add_special_tokens=False).ids, packing.END_TOKEN]
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in inside] == [sum(q.length for q in inside[:k]) for k in range(len(inside))]
        assert sum(p.length for p in inside) <= room


def test_longest_match_counts(documents, texts, nothing, tokenizer_path):
    def greedy(word, pieces):
        count = 0
        while word:
            size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
            if not size:
                return 1
            word, count = word[size:], count + 1
        return count

    rng = random.Random(3)
    for _ in range(300):
        pieces = {bytes(rng.choices(b"ab", k=rng.randint(1, 4))) for _ in range(rng.randint(1, 7))}
        counter = token_counts.LongestMatchCounter(pieces)
        for _ in range(10):
            word = bytes(rng.choices(b"ab", k=rng.randint(1, 9)))
            assert counter[word] == greedy(word, pieces)
    pieces = set(token_counts.read_vocabulary(tokenizer_path))
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, tokenizer_path).collect()}
    for i, t in enumerate(texts):
        words = re.findall(rb"[a-z\x80-\xff]+|[0-9]|[^a-z0-9\x80-\xff\x20\x09-\x0d]+", lowered(t).encode())
        assert got[i] == sum(greedy(w + token_counts.END, pieces) for w in words)
    assert token_counts.count_tokens(nothing, tokenizer_path).count() == 0


def test_quality_on_held_out_texts(spark, nothing):
    """Made-up texts: plain sentences are good, shouted ones bad."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = rng.choices(VOCABULARY, k=rng.randint(3, 60))
        rows.append((i, " ".join(w.upper() + "!!" for w in words) if i % 4 == 0 else " ".join(words), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labelled = quality.labelled_sample(table.select("doc_id", "text"), table.filter("doc_id < 200").select("doc_id", "label"), "label")
    model = quality.fit_quality(labelled)
    scores = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 > 0) for i in range(200, 400))
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    unlabelled = quality.fit_quality(labelled.limit(0))
    assert [round(r.score, 3) for r in quality.score_quality(odd, unlabelled).collect()] == [0.5] * 3


def test_language_model(spark, documents, texts, nothing):
    from pyspark.sql import functions as F

    scored = {r.doc_id: r for r in suffix_tree_lm.score_texts(documents, F.col("doc_id") % 3 != 0).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", lowered(t)), "\n"] for t in texts]
    seen = [w for i, t in enumerate(tokens) if i % 3 for w in t]
    for i, t in enumerate(tokens):
        base = sum(np.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in t)
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in seen for w in t), len(seen))
        assert abs(r.base_score - base) < 1e-6 * len(t) and r.score < 0
    held = [scored[i] for i in range(0, len(texts), 3)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert suffix_tree_lm.score_texts(nothing, F.lit(True)).count() == 0
    assert suffix_tree_lm.score_texts(documents, F.lit(False)).filter("n_known = 0").count() == len(texts)


def test_language_model_spells_unseen_words(spark):
    """Made-up words: the held-out ones are unseen, and the last is far longer than any in training."""
    from pyspark.sql import functions as F

    rng = random.Random(9)
    rows = [(k, " ".join(rng.choice(["walk", "talk", "sing"]) + rng.choice(["s", "ed", "ing", str(k)]) for _ in range(20))) for k in range(100)]
    unseen = [f"sang{k}" for k in range(300)] + ["walkings", "zqxvjkpw", "zq" * 400]
    table = spark.createDataFrame(rows + [(1000 + k, w) for k, w in enumerate(unseen)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in suffix_tree_lm.score_texts(table, F.col("doc_id") < 1000).collect()}
    assert sum(10 ** scores[1000 + k] for k in range(len(unseen))) < 0.01
    assert scores[1300] > scores[1301] + 3
    assert scores[1302] < -800


def test_language_model_tree_against_brute_force(spark):
    """Every string's probability from counts of all contexts in plain Python; made-up texts, some empty or repeated."""
    from pyspark.sql import functions as F

    rng = random.Random(3)
    rows = [(" ".join(rng.choices(["an", "ant", "and", "hand", "a"], k=rng.randint(0, 12))), k % 4 > 0) for k in range(60)] + [(None, True)]
    depth = suffix_tree_lm.DEPTH
    counts, strings = defaultdict(lambda: defaultdict(int)), set()
    for text, trains in rows:
        padded = "\n" * depth + (text or "") + "\n"
        for end in range(depth, len(padded)):
            strings.add(padded[end - depth:end + 1])
            for length in range(depth + 1):
                counts[padded[end - length:end]][padded[end]] += trains

    def probability(context, symbol):
        base = (lambda s: probability(context[1:], s)) if context else (lambda s: 1 / 256)
        after = {s: n for s, n in counts[context].items() if n}
        size = sum(after.values())
        gain = sum(n * math.log(n / size / base(s)) for s, n in after.items())
        if context and (size < suffix_tree_lm.LEAST_COUNT or gain <= 0.5 * len(after) * math.log(size)):
            return base(symbol)
        return (after.get(symbol, 0) + len(after) * base(symbol)) / (size + len(after))

    table = spark.createDataFrame(rows, "text string, trains boolean")
    found = {r.gram: r.p for r in suffix_tree_lm.gram_probabilities(suffix_tree_lm.count_grams(table)).collect()}
    assert found == pytest.approx({int.from_bytes(s.encode()): probability(s[:-1], s[-1]) for s in strings}, rel=1e-9)

    # Small tables, repeated and missing ids give every row the score it has alone.
    documents = table.select(F.lit(None).cast("long").alias("doc_id"), "text", "trains").unionByName(
        table.select(F.lit(1).alias("doc_id"), "text", "trains"))
    whole, parts = ([r.score for r in suffix_tree_lm.score_texts(documents, F.col("trains"), table_grams=n).orderBy("score").collect()]
                    for n in (10**6, 100))
    assert whole == pytest.approx(parts, abs=1e-4) and whole[::2] == pytest.approx(whole[1::2])


def test_fitting_quality_holds_no_weighted_sets(spark, monkeypatch):
    """Two million features (made-up words) take 16 MB as weights, which must not all be there at once."""
    from pyspark.sql import functions as F

    words = F.expr("array_join(transform(sequence(1, 1000), i -> cast(hash(id, i) AS string)), ' ')")
    labelled = spark.range(2000).select(words.alias("text"), (F.col("id") % 2).cast("int").alias("label"))
    fit_hinge, held = quality.fit_hinge, []

    def fit(*args, **settings):
        held.append(tracemalloc.get_traced_memory()[0])
        return fit_hinge(*args, **settings)

    monkeypatch.setattr(quality, "fit_hinge", fit)
    tracemalloc.start()
    try:
        quality.fit_quality(labelled)
    finally:
        tracemalloc.stop()
    assert held[0] < 10e6


def test_long_columns_take_little_memory():
    """Eight megabytes of made-up texts are looked at in small blocks, whose arrays take far more than the texts."""
    rng = np.random.default_rng(4)
    texts = pa.array([" ".join(map(str, rng.integers(0, 5000, 1600))) for _ in range(1000)])
    model = quality.QualityModel(np.ones(quality.FEATURES), np.ones(quality.FEATURES), 0.0, 1.0, 0.0)
    item = next(blocks(texts[:1]))[1:]
    phrases = decontamination._phrases([("item", split_words(*item, LETTER_OR_DIGIT).hashes)], 13)
    for look, size in ((model.scores, BLOCK_BYTES), (lambda *block: decontamination.search_shard(*block, phrases), decontamination.SHARD_BYTES)):
        tracemalloc.start()
        try:
            for _, data, offsets in blocks(texts, size):
                look(data, offsets)
            assert tracemalloc.get_traced_memory()[1] < 60e6
        finally:
            tracemalloc.stop()
