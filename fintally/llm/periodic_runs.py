"""Texts that repeat themselves: stretches of words that come again and again.

A run is a stretch of words with a period: each word equals the one a period later.
Copies of a phrase in a row, boilerplate lists and looping machine text are runs.

Periods up to ``SHORT_PERIOD`` are found by comparing the text with itself moved by
each of them. Longer ones are found at scales that double. At the scale of ``g`` words each
position stands for the next ``g`` words, and positions with the least hash of some
window are marked. Inside a run the marks repeat at its period, so two successive
marks for the same words that lie ``g/2`` to ``g`` apart lead to a run. Its ends are then
found by comparing words. All texts of a block are searched at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.llm.text_arrays import blocks, mix

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Periods that are tried one by one.
SHORT_PERIOD = 8
#: Words compared at a time when the ends of runs are looked for.
COMPARED_WORDS = 1 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _short_runs(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all stretches with this period that are long enough."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:]
    edges = np.diff(same)
    starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    lengths = ends - starts + period
    enough = lengths >= max(LEAST_WORDS, LEAST_PERIODS * period)
    return starts[enough], lengths[enough]


def _marks(grams: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the least value of some window of ``width`` positions."""
    around = np.zeros(width - 1, np.uint64)
    least = np.concatenate([around, _sliding(grams, width, np.minimum), around])
    return np.flatnonzero(_sliding(least, width, np.maximum) == grams)


def _long_runs(words: np.ndarray, grams: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of the runs with periods over ``scale / 2`` and up to ``scale``.

    ``grams`` are hashes of the ``scale`` words from each position on.
    """
    marks = _marks(grams, scale // 2)
    marks = marks[np.argsort(grams[marks], kind="stable")]
    periods = np.diff(marks)
    pairs = (grams[marks[1:]] == grams[marks[:-1]]) & (periods > scale // 2) & (periods <= scale)
    at, periods = marks[:-1][pairs], periods[pairs]
    if not len(at):
        return at, at, at
    # From each pair on, the next ``scale`` words equal those a period later. Pairs that touch are one stretch.
    order = np.lexsort((at, periods))
    at, periods = at[order], periods[order]
    new = np.concatenate([[True], (np.diff(periods) > 0) | (np.diff(at) > scale)])
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
    starts, ends, periods = at[first], at[last] + scale, periods[first]
    # The marks of a run of four periods leave less than twice the scale to its ends.
    reach = np.arange(2 * scale)
    for k in range(0, len(starts), max(1, COMPARED_WORDS // len(reach))):
        part = slice(k, k + max(1, COMPARED_WORDS // len(reach)))
        lag = periods[part, None]
        before = starts[part, None] - 1 - reach
        after = ends[part, None] + reach
        differs = (before < 0) | (words[np.maximum(before, 0)] != words[np.maximum(before, 0) + lag])
        starts[part] -= np.where(differs.any(axis=1), differs.argmax(axis=1), len(reach))
        inside = after + lag < len(words)
        differs = ~inside | (words[np.where(inside, after, 0)] != words[np.where(inside, after + lag, 0)])
        ends[part] += np.where(differs.any(axis=1), differs.argmax(axis=1), len(reach))
    lengths = ends - starts + periods
    enough = lengths >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    return starts[enough], lengths[enough], periods[enough]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs in several texts, by start.

    ``words`` holds a number for each different word, text after text; each text ends with a
    number that stands nowhere else. ``first`` holds where each text begins, and the end.
    """
    found = [(*_short_runs(words, p), p) for p in range(1, SHORT_PERIOD + 1)]
    found = [(starts, lengths, np.full(len(starts), p)) for starts, lengths, p in found]
    places, sizes = np.arange(len(words)), np.repeat(np.diff(first), np.diff(first))
    grams, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while True:
        if scale > SHORT_PERIOD:
            # Only texts that can hold four periods of this scale stay.
            long = sizes > LEAST_PERIODS * (scale // 2 + 1)
            if not long.all():
                words, places, sizes = words[long], places[long], sizes[long]
                grams = grams[long[:len(grams)]]
            if len(words) < LEAST_PERIODS * (scale // 2 + 1):
                break
            starts, lengths, periods = _long_runs(words, grams[:len(words) - scale + 1], scale)
            found.append((places[starts], lengths, periods))
        grams = mix(grams[:-scale] * np.uint64(3) + grams[scale:]) if len(grams) > scale else grams[:0]
        scale *= 2
    starts, lengths, periods = (np.concatenate(x) for x in zip(*found, strict=True))
    # A stretch also has the multiples of its period; the smallest one counts.
    order = np.lexsort((periods, lengths, starts))
    starts, lengths, periods = starts[order], lengths[order], periods[order]
    once = np.ones(len(starts), bool)
    once[1:] = (np.diff(starts) != 0) | (np.diff(lengths) != 0)
    starts, lengths, periods = starts[once], lengths[once], periods[once]
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text, and the text without their repetitions."""
    for batch in batches:
        for row, data, offsets in blocks(batch["text"]):
            texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            number = defaultdict(count(len(texts)).__next__)
            first = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
            words = np.empty(first[-1], np.int64)
            for k, text in enumerate(texts):
                words[first[k]:first[k + 1] - 1] = np.fromiter(map(number.__getitem__, text), np.int64, len(text))
            words[first[1:] - 1] = np.arange(len(texts))
            starts, lengths, periods = find_runs(words, first)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts + periods, 1)
            np.add.at(change, starts + lengths, -1)
            kept = np.cumsum(change) == 0
            runs = np.searchsorted(starts, first)
            collapsed = [b" ".join(compress(text, kept[first[k]:first[k + 1]].tolist()) if runs[k] < runs[k + 1] else text)
                         for k, text in enumerate(texts)]
            starts = starts - np.repeat(first[:-1], np.diff(runs))
            fields = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, lengths, periods)],
                                                names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, len(texts)), pa.ListArray.from_arrays(pa.array(runs, pa.int32()), fields),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` (``start, length, period`` in words) and ``collapsed``, the text without repetitions.

    Words are runs without ASCII white space, numbered from 0. A run has at least six words and four periods, and
    no neighbouring word continues it; its period is the smallest it has. Runs come by start, then period. ``collapsed``
    joins by single spaces the words that no run holds after its first period. Null, empty and blank texts have no runs and
    an empty ``collapsed``. Repeated rows and rows without an id each give a row of their own.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_collapse, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                      "runs array<struct<start: long, length: long, period: long>>, collapsed string")
