"""Removing passages that repeat an earlier document, byte for byte.

Every string of ``MIN_BYTES`` bytes belongs to an anchor: the 16 bytes in it with the
smallest hash. Equal strings have equal anchors, so documents only need to be compared where
they share one. The neighbouring strings with one anchor form a piece of text. Copies of a piece
are settled by its digest; each different piece is sent once to the task of its anchor.
There, the pieces are sorted by suffix, and their Burrows-Wheeler transform
gives the common prefixes: intervals of suffixes are extended backwards byte by byte, all
of one length at a time, until ``MIN_BYTES``. What is still together then is the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fintally.llm.decontamination import sort_suffixes
from fintally.llm.storage import stored
from fintally.llm.text_arrays import blocks, mix, prefix_hashes, span_hashes

MIN_BYTES = 50
ANCHOR_BYTES = 16
#: Anchors with more pieces than this are split by a second, longer anchor.
COMMON_PIECES = 10_000
LONG_ANCHOR_BYTES = 32
#: Text whose suffixes are sorted together, unless one anchor has more; small enough for a processor's cache.
BLOCK_BYTES = 256 << 10


def anchored_runs(data: np.ndarray, offsets: np.ndarray,
                  anchor_bytes: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor hash of each run of ``MIN_BYTES`` strings with one anchor; runs cover all bytes of them."""
    count = len(data) - MIN_BYTES + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    places = np.arange(len(data) - anchor_bytes + 1)
    hashes = span_hashes(prefix_hashes(data), places, places + anchor_bytes)
    least, reach = hashes, 1
    wanted = MIN_BYTES - anchor_bytes + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    whole = np.repeat(offsets[1:], np.diff(offsets))[:count] - np.arange(count) >= MIN_BYTES
    new = whole.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    new[offsets[:-1][offsets[:-1] < count]] |= whole[offsets[:-1][offsets[:-1] < count]]
    starts = np.flatnonzero(new)
    stops = np.flatnonzero(new | ~whole)
    after = np.append(stops, count)[np.searchsorted(stops, starts, "right")]
    return starts, after + MIN_BYTES - 1, least[starts]


def same_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a text of byte codes with 0 between its parts, and the class of each suffix in it.

    Suffixes are in one class if they start with the same ``length`` codes, none of them 0.
    """
    suffixes = sort_suffixes(text)
    last = text[suffixes - 1].astype(np.uint16)  # numpy sorts numbers this short in linear time
    onward = np.argsort(last, kind="stable")  # each row's place without its first byte
    first = text[suffixes]
    edge = np.concatenate([[True], (first[1:] != first[:-1]) | (first[1:] == 0)])
    together = np.flatnonzero(~edge)  # rows in one interval with the row before
    here, before = onward[together], onward[together - 1]
    for _ in range(1, length):
        # Rows stay together if they begin alike and were together without their first byte.
        interval = np.cumsum(edge, dtype=np.int32)
        stay = interval[here] == interval[before]
        edge[together[~stay]] = True
        together, here, before = together[stay], here[stay], before[stay]
    return suffixes, np.cumsum(edge) - 1


def earlier_spans(pieces: list[bytes], owners: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each piece, the merged spans of ``MIN_BYTES`` strings that a piece with a smaller owner has too."""
    sizes = np.array([len(p) for p in pieces])
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    firsts = np.cumsum(sizes + 1) - sizes - 1
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    inside = np.arange(len(text)) - firsts[piece]
    text[inside < sizes[piece]] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 1
    suffixes, classes = same_strings(text, MIN_BYTES)
    owner = owners[piece[suffixes]]
    least = np.full(classes[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, classes, owner)
    starts = np.sort(suffixes[least[classes] < owner])
    starts = starts[inside[starts] + MIN_BYTES <= sizes[piece[starts]]]
    spans: list[list[tuple[int, int]]] = [[] for _ in pieces]
    if len(starts):
        new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) > MIN_BYTES) | (np.diff(piece[starts]) > 0)]))
        for a, b in zip(starts[new], starts[np.append(new[1:], len(starts)) - 1] + MIN_BYTES, strict=True):
            spans[piece[a]].append((int(inside[a]), int(b - firsts[piece[a]])))
    return spans


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchored run of the documents, as ``doc_id, anchor, digest, run``.

    A run whose text an earlier document of the same block has too is settled here: it becomes
    ``-run``, under an anchor of its own. So a passage in very many documents sends its anchor one row a block.
    """
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for row, data, offsets in blocks(batch["text"]):
            starts, ends, anchors = anchored_runs(data, offsets)
            owner = np.searchsorted(offsets, starts, "right") - 1
            docs, digests = ids[owner + row], span_hashes(prefix_hashes(data), starts, ends)
            runs = (starts - offsets[owner]) << 31 | (ends - starts)
            order = np.lexsort((docs, digests))
            new = np.concatenate([[True], np.diff(digests[order]) != 0])[:len(order)]
            first = np.empty_like(docs)
            first[order] = docs[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            settled = first < docs
            anchors = np.where(settled, mix(docs.astype(np.uint64) ^ mix(runs.astype(np.uint64))), anchors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs), pa.array(anchors.view(np.int64)), pa.array(np.where(settled, 0, digests.view(np.int64))),
                 pa.array(np.where(settled, -runs, runs))], names=["doc_id", "anchor", "digest", "run"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different pieces of each document to compare, with all their places in it."""
    for batch in batches:
        out: list[tuple[int, int, list[int], bytes]] = []
        for doc, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"], strict=True):
            if not wanted.is_valid:
                continue
            data, found = memoryview(text.as_buffer()), {}
            runs = wanted.values.flatten()
            for anchor, run, common in zip(*(r.to_pylist() for r in runs), strict=True):
                start = run >> 31
                piece = bytes(data[start:start + (run & (1 << 31) - 1)])
                if not common:
                    found.setdefault((anchor, piece), []).append(start)
                    continue
                whole = np.frombuffer(piece, np.uint8)
                for a, b, longer in zip(*anchored_runs(whole, np.array([0, len(whole)]), LONG_ANCHOR_BYTES), strict=True):
                    found.setdefault((int(longer.view(np.int64)), piece[a:b]), []).append(start + int(a))
            out += [(anchor, doc.as_py(), starts, piece) for (anchor, piece), starts in found.items()]
        anchors, docs, starts, pieces = zip(*out, strict=True) if out else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.list_(pa.int64())),
             pa.array(pieces, pa.binary())], names=["anchor", "doc_id", "starts", "piece"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that earlier documents have too, from pieces sorted by anchor, in blocks of whole anchors."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        owners = rows["doc_id"].to_numpy()
        found = [(doc, start + a, start + b) for doc, starts, spans in zip(
                     owners.tolist(), rows["starts"].to_pylist(), earlier_spans(rows["piece"].to_pylist(), owners), strict=True)
                 for a, b in spans for start in starts]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else ((),) * 3)],
                                          names=["doc_id", "a", "b"])

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for first in range(0, len(batch), 1000):
            waiting.append(batch.slice(first, 1000))
            size += waiting[-1].nbytes
            if size < BLOCK_BYTES:
                continue
            rows = pa.Table.from_batches(waiting)
            anchors = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield compared(rows.slice(0, whole))
                waiting = rows.slice(whole).to_batches()
                size = sum(b.nbytes for b in waiting)
    if waiting:
        yield compared(pa.Table.from_batches(waiting))


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, spans, kept``.

    ``spans`` are the byte ranges covered by strings of 50 bytes that also start in a document with
    a smaller id, merged and in order, and ``kept`` is the rest, as bytes. A null text is empty. Ids
    are whole numbers that don't repeat; rows without one are not compared and keep their text.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))

    runs = (rows.filter("doc_id IS NOT NULL").mapInArrow(_runs, "doc_id long, anchor long, digest long, run long")
            .repartition("anchor"))
    copies, around = Window.partitionBy("anchor", "digest"), Window.partitionBy("anchor")
    known = runs.select("*", F.min("doc_id").over(copies).alias("first_doc")).select(
        "*", F.min("doc_id").over(around).alias("least"), F.max("doc_id").over(around).alias("most"),
        (F.min("digest").over(around) < F.max("digest").over(around)).alias("differ"),
        (F.count("*").over(around) > COMMON_PIECES).alias("common"))
    repeated = (F.col("run") < 0) | (F.col("doc_id") > F.col("first_doc"))
    marked = stored(known.filter(repeated | ((F.col("least") < F.col("most")) & F.col("differ"))).select(
        "doc_id", F.when(~repeated, F.col("anchor")).alias("anchor"), F.abs("run").alias("run"), "common"), "runs")
    # Both joins read the text from one shuffle, which Spark reuses as they ask for the same columns.
    wanted = marked.filter("anchor IS NOT NULL").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "run", "common")).alias("wanted"))
    compared = (rows.join(wanted.hint("merge"), "doc_id", "left").select("doc_id", "text", "wanted")
                .mapInArrow(_pieces, "anchor long, doc_id long, starts array<long>, piece binary")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_compare, "doc_id long, a long, b long"))
    start = F.shiftright("run", 31)
    copied = marked.filter("anchor IS NULL").select(
        "doc_id", start.alias("a"), (start + F.col("run").bitwiseAND((1 << 31) - 1)).alias("b"))
    found = copied.unionByName(compared).groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, kept = [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                text, out, rest, at = text.as_py(), [], [], 0
                for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
                    if out and a <= out[-1][1]:
                        out[-1] = (out[-1][0], max(b, out[-1][1]))
                    else:
                        out.append((a, b))
                for a, b in out:
                    rest.append(text[at:a])
                    at = b
                merged.append(out)
                kept.append(b"".join([*rest, text[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(t.as_py()) for t in batch["text"]], pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    return rows.join(found.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<a:long,b:long>>, kept binary")
