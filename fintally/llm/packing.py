"""Packing documents into training sequences as a cutting-stock problem.

Documents are tokenised once and cut where they exceed a sequence. The pieces'
lengths, rounded up to a few hundred sizes, give a histogram. A linear program over
patterns (sets of sizes that fit one sequence) covers it with as few sequences
as it can; new patterns come from a knapsack priced with the program's duals. Where they
leave much room, the emptiest sequences' pieces are cut to fill the gaps of the others. The
rounded patterns are then dealt to the pieces by their rank within their size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, lru_cache
from string import punctuation
from struct import pack
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fintally.llm.storage import stored
from fintally.llm.text_arrays import NOT_SPACE, SAME_BYTE, blocks, split_words

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
#: Tokens that separate one size from the next.
SIZE_STEP = 16
#: Share of padding from which pieces are cut to avoid it, and the smallest gap, in steps, that is worth a cut.
MOST_PADDING = 0.02
LEAST_GAP = 4
#: Counts of a size in a task (12 bytes each) that may be broadcast; with more, pieces are shuffled to them.
BROADCAST_COUNTS = 4_000_000
#: Memory for remembered words in each Python worker, and what a word takes beside its ids.
CACHE_BYTES = 64 << 20
WORD_BYTES = 25


class SpelledLetters(dict):
    """What a tokenizer's first steps make of each letter, found when a letter is first met."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.steps = tokenizer.pre_tokenizer

    def __missing__(self, letter: int) -> str:
        self[letter] = "".join(x for x, _ in self.steps.pre_tokenize_str(chr(letter)))
        return self[letter]


class TokenCache:
    """Token ids (little-endian 32-bit) of stretches of text without ASCII white space, found by their 64-bit hash.

    Only for tokenizers that treat such stretches independently. Kept by each Python worker from task to
    task. A corpus has millions of different words, so they are rows of arrays, sorted by ``hashes``: ``starts``
    and ``sizes`` tell where in ``ids`` a word's tokens are, and ``met`` whether it was met again.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = SpelledLetters(self.tokenizer)
        self.stops = lru_cache(10_000)(lambda stops: self._ids(stops).tobytes())
        self.mark = self._ids("\x01")
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.starts, self.sizes, self.met = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        # Words of letters may go straight to the model if the steps before it only
        # lower their case, spell their bytes and split off the punctuation at their end.
        probes = ["Qwertyuiopasdfghjklzxcvbnm", "Größe", "été", "Straße.", "niño,", "sum.***", *(f"a{c}" for c in punctuation)]
        self.plain = all(self._plain_ids(p) == self._ids(p).tobytes() for p in probes)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _plain_ids(self, text: str) -> bytes | None:
        """Ids of a word of letters with nothing but ASCII punctuation after it; None for other words."""
        word = text.rstrip(punctuation)
        stops = text[len(word):]
        if "\u03a3" in word or not (word := word.lower()).isalpha():  # a capital sigma's lower case depends on its place
            return None
        if not word.isascii():
            if not is_normalized("NFC", word):
                return None
            word = word.translate(self.letters)
        ids = [t.id for t in self.model.tokenize(word)]
        return pack(f"<{len(ids)}I", *ids) + (self.stops(stops) if stops else b"")

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of new words; those that aren't plain are encoded a thousand at a time, with a rare character between them."""
        found = [self._plain_ids(word) if self.plain else None for word in words]
        rest = []
        for k, word in enumerate(words):
            if found[k] is None and (len(self.mark) != 1 or "\x01" in word):
                found[k] = self._ids(word).tobytes()
            elif found[k] is None:
                rest.append(k)
        for start in range(0, len(rest), 1000):
            some = rest[start:start + 1000]
            ids = self._ids(" \x01 ".join([*(words[k] for k in some), ""]))
            ends = np.flatnonzero(ids == self.mark[0])
            starts, joined = np.concatenate([[0], ends[:-1] + 1]), ids.tobytes()
            for k, a, b in zip(some, (4 * starts).tolist(), (4 * ends).tolist(), strict=True):
                found[k] = joined[a:b]
        return found

    def _forget(self) -> None:
        """Keep only words that were met again since the last time, or none if those still take half of the room."""
        keep = self.met
        if (WORD_BYTES * keep.sum() + 4 * self.sizes[keep].sum()) > CACHE_BYTES // 2:
            keep = np.zeros_like(keep)
        self.hashes, starts, self.sizes = self.hashes[keep], self.starts[keep], self.sizes[keep]
        self.ids, self.starts = take_spans(self.ids, starts, self.sizes)
        self.met = np.zeros(len(self.hashes), bool)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text's begin."""
        words = split_words(data, offsets, NOT_SPACE, SAME_BYTE)
        if WORD_BYTES * len(self.hashes) + 4 * len(self.ids) > CACHE_BYTES:
            self._forget()
        distinct = pa.array(words.hashes).dictionary_encode()
        each, hashes = distinct.indices.to_numpy(), distinct.dictionary.to_numpy()
        where = np.empty(len(hashes), np.int64)
        where[each] = np.arange(len(each))
        order = np.argsort(hashes)
        hashes, where = hashes[order], where[order]
        place = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == hashes[inside]
        self.met[place[known]] = True
        new, text = where[~known], data.tobytes()
        found = self._learn([text[a:b].decode("utf-8", "replace") for a, b in
                             zip(words.starts[new].tolist(), words.ends[new].tolist(), strict=True)])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        before = place[~known]
        self.starts = np.insert(self.starts, before, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, before, sizes)
        self.hashes = np.insert(self.hashes, before, hashes[~known])
        self.met = np.insert(self.met, before, False)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])
        row = np.empty(len(hashes), np.int64)
        row[order] = place + np.cumsum(~known) - ~known  # new words before a word move it on
        row = row[each]
        ids, starts = take_spans(self.ids, self.starts[row], self.sizes[row])
        return ids, np.append(starts, len(ids))[words.first]


def take_spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of ``values`` end to end, and where each begins."""
    first = np.cumsum(sizes) - sizes
    return values[np.arange(sizes.sum()) + np.repeat(starts - first, sizes)], first


@cache
def token_cache(path: str) -> TokenCache:
    """The worker's one cache for a tokenizer file."""
    return TokenCache(path)


def cut_documents(documents: DataFrame, tokenizer_path: str, id_col: str, text_col: str,
                  sequence_tokens: int, end_token: int) -> DataFrame:
    """Pieces of tokenised documents: ``doc_id, start, length, doc_tokens, ids, size, part, place``.

    ``size`` is the length in steps of ``SIZE_STEP``, rounded up, and ``place``
    counts the pieces of a size within the task ``part`` that made them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = token_cache(tokenizer_path)
        part, seen = TaskContext.get().partitionId(), np.zeros(sequence_tokens // SIZE_STEP + 2, np.int64)
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                owners, starts, lengths, totals, ids = [], [], [], [], []
                encoded, first = words.encode(data, offsets)
                encoded, first = encoded.tobytes(), (4 * first).tolist()
                for k in range(len(offsets) - 1):
                    tokens = encoded[first[k]:first[k + 1]] + end
                    for start in range(0, len(tokens), 4 * sequence_tokens):
                        ids.append(tokens[start:start + 4 * sequence_tokens])
                        owners.append(row + k)
                        starts.append(start // 4)
                        lengths.append(len(ids[-1]) // 4)
                        totals.append(len(tokens) // 4)
                sizes = -(-np.array(lengths) // SIZE_STEP)
                order = np.argsort(sizes, kind="stable")
                first = np.searchsorted(sizes[order], sizes)
                places = np.empty_like(order)
                places[order] = np.arange(len(order))
                places = places - first + seen[sizes]
                seen += np.bincount(sizes, minlength=len(seen))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(owners)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(totals, pa.int64()), pa.array(ids, pa.binary()), pa.array(sizes, pa.int32()),
                     pa.array(np.full(len(ids), part, np.int32)), pa.array(places)],
                    names=["doc_id", "start", "length", "doc_tokens", "ids", "size", "part", "place"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, length long, "
                                "doc_tokens long, ids binary, size int, part int, place long")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``room``: an unbounded knapsack by dynamic programming."""
    order = np.argsort(sizes)
    ascending, worth = sizes[order], prices[order]
    fitting = np.searchsorted(ascending, np.arange(room + 1), "right")
    value, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        value[r] = value[r - 1]
        if n := fitting[r]:
            options = value[r - ascending[:n]] + worth[:n]
            k = int(options.argmax())
            if options[k] > value[r]:
                value[r], choice[r] = options[k], order[k]
    pattern, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if choice[r] < 0:
            r -= 1
        else:
            pattern[choice[r]] += 1
            r -= sizes[choice[r]]
    return float(value[room]), pattern


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, room: int, gap: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, covering ``counts`` pieces of each size.

    Column generation on the covering program, by the revised simplex method, until
    it is within ``gap`` of its lower bound. Uses are rounded down and what is left over
    is packed first-fit, largest first.
    """
    if not len(sizes):
        return np.zeros((0, 0), np.int64), np.zeros(0, np.int64)
    basis = np.diag(room // sizes).astype(float)
    inverse, uses = np.diag(1 / np.diag(basis)), counts / np.diag(basis)
    costs = np.ones(len(sizes))
    for _ in range(20 * len(sizes) + 100):
        prices = costs @ inverse
        if prices.min() < -1e-9:
            entering, cost = np.zeros(len(sizes)), 0.0
            entering[prices.argmin()] = -1.0
        else:
            value, pattern = best_pattern(prices, sizes, room)
            if value <= 1 + gap:
                break
            entering, cost = pattern.astype(float), 1.0
        step = inverse @ entering
        able = step > 1e-9
        ratios = np.where(able, uses / np.where(able, step, 1), np.inf)
        leaving = int(ratios.argmin())
        uses = np.maximum(uses - ratios[leaving] * step, 0)
        uses[leaving] = ratios[leaving]
        inverse[leaving] /= step[leaving]
        others = np.arange(len(sizes)) != leaving
        inverse[others] -= np.outer(step[others], inverse[leaving])
        basis[:, leaving], costs[leaving] = entering, cost
    real = costs > 0
    patterns, times = basis.T[real].astype(np.int64), np.floor(uses[real] + 1e-6).astype(np.int64)
    patterns, times = patterns[times > 0], times[times > 0]
    left = np.maximum(counts - times @ patterns, 0) if len(times) else counts.copy()
    spaces, filled = np.zeros(0, np.int64), []
    for s in np.argsort(-sizes):
        for _ in range(int(left[s])):
            fits = np.flatnonzero(spaces >= sizes[s])
            if not len(fits):
                spaces = np.append(spaces, room)
                filled.append(np.zeros(len(sizes), np.int64))
                fits = [len(spaces) - 1]
            spaces[fits[0]] -= sizes[s]
            filled[fits[0]][s] += 1
    return np.array([*patterns, *filled]).reshape(-1, len(sizes)), np.concatenate([times, np.ones(len(filled), np.int64)])


class Cut(NamedTuple):
    """Pieces of one size to cut into pieces of others."""

    size: int
    into: tuple[int, ...]
    times: int


def choose_cuts(counts: dict[int, int], sizes: np.ndarray, patterns: np.ndarray, times: np.ndarray, room: int) -> list[Cut]:
    """Cuts that let the pieces of the emptiest sequences fill the gaps of the others."""
    uncut = dict(counts)
    free = room - patterns @ sizes
    order = np.argsort(-free, kind="stable")
    gaps = np.bincount(free, times, room + 1).astype(np.int64)
    gaps[:LEAST_GAP] = 0
    space = int(gaps @ np.arange(room + 1))
    cuts = []
    for j in order.tolist():
        filled, gap = int(room - free[j]), int(free[j])
        # Each sequence that is given up takes its own gap away and needs as much of the others' as it holds.
        given_up = min(int(times[j]), int(gaps[gap]), space // room)
        if gap < LEAST_GAP:
            break
        if given_up <= 0:
            continue
        gaps[gap] -= given_up
        space -= given_up * (gap + filled)
        for k in np.flatnonzero(patterns[j]).tolist():
            size = int(sizes[k])
            left = min(int(patterns[j, k]) * given_up, uncut[size])  # patterns may have room for more than there are
            uncut[size] -= left
            while left:
                into, used, rest = [], np.zeros_like(gaps), size
                while rest:
                    open_gaps = np.flatnonzero(gaps > used)
                    if not len(open_gaps):
                        return cuts
                    # A gap that takes all of the rest, or else the largest one.
                    at = int(open_gaps[min(np.searchsorted(open_gaps, rest), len(open_gaps) - 1)])
                    used[at] += 1
                    into.append(min(at, rest))
                    rest -= into[-1]
                some = min(left, int((gaps[used > 0] // used[used > 0]).min()))
                gaps -= some * used
                if at - into[-1] >= LEAST_GAP:
                    gaps[at - into[-1]] += some
                left -= some
                if len(into) > 1:
                    cuts.append(Cut(size, tuple(into), some))
    return cuts


class Pieces(NamedTuple):
    """What the cuts make of each piece, told by its size and rank.

    ``starts`` has for each size the ranks at which its next cut begins, the last one being where uncut pieces begin.
    ``made`` has for each of its cuts the new pieces' sizes and the rank of the first one.
    """

    starts: dict[int, np.ndarray]
    made: dict[int, list[list[tuple[int, int]]]]

    def cut(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each new piece: the row it comes from, the steps before it there, its size and its rank."""
        found = []
        for s in np.unique(size).tolist():
            rows = np.flatnonzero(size == s)
            starts = self.starts.get(s, np.zeros(1, np.int64))
            which = np.searchsorted(starts, rank[rows], "right") - 1
            for w in np.unique(which).tolist():
                some, before = rows[which == w], 0
                for into, first in self.made[s][w] if w < len(starts) - 1 else [(s, 0)]:
                    found.append((some, np.full(len(some), before), np.full(len(some), into), rank[some] - starts[w] + first))
                    before += into
        if not found:
            return (np.zeros(0, np.int64),) * 4
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def apply_cuts(counts: dict[int, int], cuts: list[Cut]) -> tuple[dict[int, int], Pieces]:
    """How many pieces of each size there are after the cuts, and where each of them comes from."""
    after = dict(counts)
    for cut in cuts:
        after[cut.size] -= cut.times
    pieces = Pieces({}, {})
    for size in {cut.size for cut in cuts}:
        own = [cut for cut in cuts if cut.size == size]
        pieces.starts[size] = np.cumsum([0, *(cut.times for cut in own)])
        pieces.made[size] = []
        for cut in own:
            made = []
            for into in cut.into:
                made.append((into, after.get(into, 0)))
                after[into] = after.get(into, 0) + cut.times
            pieces.made[size].append(made)
    return {size: n for size, n in after.items() if n}, pieces


def plan_sequences(counts: dict[int, int], room: int) -> tuple[Pieces, Layout]:
    """Which pieces to cut, and the sequence of each, for ``counts`` pieces of each size."""
    def solve(counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, wanted = np.array(sorted(counts.items()), np.int64).reshape(-1, 2).T
        return sizes, *solve_patterns(sizes, wanted, room)

    best, pieces = solve(counts), Pieces({}, {})
    if sum(s * n for s, n in counts.items()) < (1 - MOST_PADDING) * room * best[2].sum():
        after, cut = apply_cuts(counts, choose_cuts(counts, *best, room))
        if (again := solve(after))[2].sum() < best[2].sum():
            best, pieces = again, cut
    return pieces, lay_out(*best)


class Layout(NamedTuple):
    """For each size: ranks at which its next pattern begins, that pattern's first sequence and its pieces of the size."""

    starts: dict[int, np.ndarray]
    sequences: dict[int, np.ndarray]
    pieces: dict[int, np.ndarray]


def lay_out(sizes: np.ndarray, patterns: np.ndarray, times: np.ndarray) -> Layout:
    first = np.cumsum(times) - times
    layout = Layout({}, {}, {})
    for k, size in enumerate(sizes.tolist()):
        used = np.flatnonzero(patterns[:, k])
        slots = patterns[used, k] * times[used]
        layout.starts[size], layout.sequences[size], layout.pieces[size] = np.cumsum(slots) - slots, first[used], patterns[used, k]
    return layout


def pack_documents(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    Each document is its token ids and ``end_token``; a null text is just that. ``ids`` are
    a piece's tokens as little-endian unsigned 32-bit integers and ``offset`` its place in
    the sequence, gapless from 0. Documents are cut where they exceed a sequence, and
    where that saves padding if over ``MOST_PADDING`` of all sequences would be padding. Rows that
    repeat are packed each for itself. ``sequence_tokens`` must be a multiple of ``SIZE_STEP``.
    The driver sees one count for each size and nothing that grows with the documents.
    """
    pieces = stored(cut_documents(documents, tokenizer_path, id_col, text_col, sequence_tokens, end_token), "pieces")
    counts = pieces.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    cuts, layout = plan_sequences(histogram, sequence_tokens // SIZE_STEP)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, before, size, rank = cuts.cut(batch["size"].to_numpy(), batch["rank"].to_numpy())
            sequence, slot = np.empty_like(rank), np.empty_like(rank)
            for s in np.unique(size).tolist():
                some = np.flatnonzero(size == s)
                k = np.searchsorted(layout.starts[s], rank[some], "right") - 1
                within = rank[some] - layout.starts[s][k]
                sequence[some] = layout.sequences[s][k] + within // layout.pieces[s][k]
                slot[some] = within % layout.pieces[s][k]
            length = np.minimum(SIZE_STEP * size, batch["length"].to_numpy()[rows] - SIZE_STEP * before)
            columns = [SIZE_STEP * before, length, size, sequence, slot]
            whole = batch.select(["doc_id", "start", "ids", "doc_tokens"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*whole.columns, *(pa.array(c.astype(np.int64)) for c in columns)],
                                             names=[*whole.schema.names, "from", "length", "size", "sequence_id", "slot"])

    # Places within a task become ranks among all pieces of the size, by one short list for each task.
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (counts.select("part", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
              .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("size", "before"))).alias("before")))
    if counts.count() <= BROADCAST_COUNTS:
        before = F.broadcast(before)
    ranked = pieces.join(before, "part").select(
        "doc_id", "start", "length", "ids", "doc_tokens", F.col("size").cast("long").alias("size"),
        (F.col("place") + F.col("before")[F.col("size")]).alias("rank"))
    placed = ranked.mapInArrow(assign, f"doc_id {ranked.schema['doc_id'].dataType.simpleString()}, start long, ids binary, "
                                       "doc_tokens long, from long, length long, size long, sequence_id long, slot long")
    placed = placed.withColumn("start", F.col("start") + F.col("from")).withColumn(
        "ids", F.substring("ids", (4 * F.col("from") + 1).cast("int"), (4 * F.col("length")).cast("int")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "slot").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id",
                         (F.sum("length").over(inside) - F.col("length")).alias("offset"))
