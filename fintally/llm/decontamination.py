"""Finding benchmark passages in training documents with FM-indexes.

Each shard of documents gets an FM-index: the Burrows-Wheeler transform of its
words in a wavelet matrix, with sampled suffix positions. All windows of the
benchmark are searched backwards in it at once, and the places found are merged
into spans to remove. A word that no benchmark item holds cannot be part of a
match, so only runs of benchmark words that are long enough enter the index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.llm.text_arrays import LETTER_OR_DIGIT, blocks, split_words

WINDOW_WORDS = 13
#: Text under one index. Memory for a task is some 20 times this.
SHARD_BYTES = 1 << 20
#: Bytes of benchmark text that are searched in one pass over the documents.
PHRASE_BLOCK_BYTES = 16 << 20
_SAMPLE_EVERY = 16


class WaveletMatrix:
    """Counts of any symbol before any place in a sequence, one step for each bit of a symbol."""

    def __init__(self, sequence: np.ndarray, bits: int) -> None:
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (sequence >> shift) & 1 == 1
            before = np.zeros(len(sequence) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((shift, before, len(sequence) - int(before[-1])))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        start = np.zeros_like(places)
        for shift, before, zeros in self.levels:
            one = (symbols >> shift) & 1 == 1
            places = np.where(one, zeros + before[places], places - before[places])
            start = np.where(one, zeros + before[start], start - before[start])
        return places - start


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix array by prefix doubling. Each 0 in the text ends the suffixes before it and is unique."""
    stops = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(stops)
    rank[stops] = np.arange(len(stops))
    longest = int(np.diff(stops, prepend=-1).max())
    width = 1
    while True:
        later = np.zeros_like(rank)
        later[:-width or None] = rank[width:]
        key = rank * (int(rank.max()) + 1) + later
        width *= 2
        if width < longest and (int(key.max()) + 1) ** 2 < 1 << 63:
            rank = key  # room for twice the width before anything is sorted
            continue
        order = np.argsort(key)
        in_order = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(in_order[1:] != in_order[:-1])])
        if width >= longest or rank[order[-1]] == len(text) - 1:
            return order


class FMIndex:
    """Backward search over a text of positive symbols in runs that each end with a 0."""

    def __init__(self, text: np.ndarray) -> None:
        suffixes = sort_suffixes(text)
        self.last = text[suffixes - 1]
        size = int(text.max()) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.ranks = WaveletMatrix(self.last, max(1, (size - 1).bit_length()))
        # Run starts are sampled too, so a walk back never leaves its run.
        sampled = (suffixes % _SAMPLE_EVERY == 0) | (self.last == 0)
        self.samples = np.where(sampled, suffixes, -1)

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of the windows, which are rows of symbols aligned to the right."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.last), np.int64)
        for step in range(1, windows.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            if not len(live):
                break
            symbols = windows[live, -step]
            known = symbols < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            low[live] = self.before[symbols] + self.ranks.rank(symbols, low[live])
            high[live] = self.before[symbols] + self.ranks.rank(symbols, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the suffix order, by walking back to sampled ones."""
        places, steps = np.empty(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            found = self.samples[rows]
            done = found >= 0
            places[waiting[done]] = found[done] + steps
            waiting, rows, steps = waiting[~done], rows[~done], steps + 1
            symbols = self.last[rows]
            rows = self.before[symbols] + self.ranks.rank(symbols, rows)
        return places


class Phrases(NamedTuple):
    """Distinct windows of a block of benchmark items, as numbered words aligned to the right."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def _phrases(items: list[tuple[str, np.ndarray]], window: int) -> Phrases:
    vocabulary = np.unique(np.concatenate([words for _, words in items]))
    owners: dict[bytes, set[str]] = {}
    for name, words in items:
        codes = (np.searchsorted(vocabulary, words) + 1).astype(np.int64)
        for start in range(max(1, len(codes) - window + 1)):
            owners.setdefault(codes[start:start + window].tobytes(), set()).add(name)
    windows, lengths = np.zeros((len(owners), window), np.int64), np.zeros(len(owners), np.int64)
    for k, key in enumerate(owners):
        codes = np.frombuffer(key, np.int64)
        windows[k, window - len(codes):], lengths[k] = codes, len(codes)
    return Phrases(vocabulary, windows, lengths, [sorted(x) for x in owners.values()])


def phrase_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, block_bytes: int) -> Iterator[Phrases]:
    """The benchmark's windows in blocks of bounded size; items without words have none."""
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit("")))
    items, size = [], 0
    for name, text in rows.toLocalIterator():
        for _, data, offsets in blocks(pa.array([text])):
            words = split_words(data, offsets, LETTER_OR_DIGIT).hashes
            if len(words):
                items.append((name, words))
                size += len(data)
        if size >= block_bytes:
            yield _phrases(items, window)
            items, size = [], 0
    if items:
        yield _phrases(items, window)


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch joined into one; ``starts`` ascend."""
    reach = np.maximum.accumulate(ends) if len(ends) else ends
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > reach[:-1]
    return starts[new], np.concatenate([reach[:-1][new[1:]], reach[-1:]])


def search_shard(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, list, list]:
    """For each text: number of words, merged word spans that match, and sorted names of the items found."""
    words = split_words(data, offsets, LETTER_OR_DIGIT)
    texts, counts = len(offsets) - 1, np.diff(words.first)
    spans, items = [[] for _ in range(texts)], [[] for _ in range(texts)]
    codes = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[codes] == words.hashes
    run_starts = known.copy()
    run_starts[1:] &= ~known[:-1]
    run_starts[words.first[:-1][counts > 0]] |= known[words.first[:-1][counts > 0]]
    run_starts = np.flatnonzero(run_starts)
    stops = np.sort(np.concatenate([np.flatnonzero(~known), words.first[1:]]))
    run_ends = stops[np.searchsorted(stops, run_starts, "right")]
    long_enough = run_ends - run_starts >= phrases.lengths.min()
    run_starts, sizes = run_starts[long_enough], (run_ends - run_starts)[long_enough]
    if not len(sizes):
        return counts, spans, items
    # The indexed text: each run's word numbers and a 0. origin has the word at each place.
    firsts = np.cumsum(sizes + 1) - sizes - 1
    origin = np.arange(int((sizes + 1).sum())) + np.repeat(run_starts - firsts, sizes + 1)
    text = codes[np.minimum(origin, len(codes) - 1)] + 1
    text[firsts + sizes] = 0
    index = FMIndex(text)
    low, high = index.search(phrases.windows, phrases.lengths)
    hits = high - low
    window = np.repeat(np.arange(len(hits)), hits)
    rows = np.arange(len(window)) + np.repeat(low - np.cumsum(hits) + hits, hits)
    places = origin[index.locate(rows)]
    order = np.argsort(places, kind="stable")
    window, places = window[order], places[order]
    owner = np.searchsorted(words.first, places, "right") - 1
    for text_hits in np.split(np.arange(len(owner)), np.flatnonzero(np.diff(owner)) + 1) if len(owner) else []:
        t = owner[text_hits[0]]
        starts = places[text_hits] - words.first[t]
        spans[t] = list(zip(*(x.tolist() for x in _merge(starts, starts + phrases.lengths[window[text_hits]])), strict=True))
        items[t] = sorted({name for w in set(window[text_hits].tolist()) for name in phrases.items[w]})
    return counts, spans, items


def benchmark_matches(benchmark: DataFrame, item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                      block_bytes: int = PHRASE_BLOCK_BYTES) -> Callable[[Column], Column]:
    """A function of a text column that gives each text's ``n_words, n_hit, spans, items``; see ``find_benchmark_passages``."""
    context = benchmark.sparkSession.sparkContext
    span_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def searcher(phrases: Broadcast | None) -> Callable[[Column], Column]:
        def search(texts: pa.Array) -> pa.Array:
            counts, spans, items = [np.zeros(0, np.int64)], [], []
            for _, data, offsets in blocks(texts, SHARD_BYTES):
                if phrases is None:
                    words = np.diff(split_words(data, offsets, LETTER_OR_DIGIT).first)
                    found = words, [[]] * len(words), [[]] * len(words)
                else:
                    found = search_shard(data, offsets, phrases.value)
                counts.append(found[0])
                spans += found[1]
                items += found[2]
            return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), pa.array(spans, span_type),
                                               pa.array(items, pa.list_(pa.string()))], names=["n_words", "spans", "items"])

        return F.arrow_udf(search, "n_words long, spans array<struct<first:long,end:long>>, items array<string>")

    searchers = [searcher(context.broadcast(p)) for p in phrase_blocks(benchmark, item_col, item_text_col, window, block_bytes)]

    def matches(text: Column) -> Column:
        found = [search(text) for search in searchers or [searcher(None)]]
        spans, items = found[0]["spans"], found[0]["items"]
        if len(found) > 1:
            spans = _joined_spans(F.array_sort(F.concat(*[f["spans"] for f in found])))
            items = F.array_sort(F.array_distinct(F.concat(*[f["items"] for f in found])))
        hit = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
        return F.struct(found[0]["n_words"].alias("n_words"), hit.alias("n_hit"), spans.alias("spans"), items.alias("items"))

    return matches


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS,
                            block_bytes: int = PHRASE_BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, spans, items``.

    Words are runs of letters and digits with A-Z lowered. An item matches where
    ``window`` of its words stand in a row, or all of them if it has fewer.
    ``spans`` are the merged runs of matching words, as first and end word numbers,
    ``n_hit`` their words, and ``items`` the sorted ids of matching items as text (an item
    without an id counts under the empty name). Null and empty texts have no words.
    Every row is judged for itself, so ids may repeat or be null. The benchmark is indexed in
    blocks of ``block_bytes``, which doesn't change the results.
    """
    matches = benchmark_matches(benchmark, item_col, item_text_col, window, block_bytes)
    return documents.select(F.col(id_col).alias("doc_id"), matches(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def _joined_spans(spans):
    """Sorted spans with those that overlap or touch joined."""
    none = F.slice(spans, 1, 0)

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["first"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))
    return F.aggregate(spans, none, add)


def is_contaminated(n_hit, n_words):
    """Whether matching words make up a twentieth of a document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
