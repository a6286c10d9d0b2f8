"""A language model over characters: a probabilistic suffix tree.

The tree's contexts are strings of up to ``DEPTH`` bytes that occur at least ``LEAST_COUNT`` times,
so the tree grows with the corpus. A context is kept if its next bytes differ from those after the
longest kept context that ends it by more than chance would explain. The next byte's distribution is
smoothed with that shorter context's. A text is scored byte by byte from the longest
kept context that ends there.

The tree is never gathered in one place. Spark works out the probability of each different string of ``DEPTH + 1`` bytes,
shortest contexts first, and texts are scored by looking their strings up, in as many passes as there are tables of bounded size.

Texts are lower-cased (A-Z); their words are joined by one space and followed by an
end mark. A word's probability is the mean of the tree's and of its plain share of the
corpus, so frequent long words cost no more than they should. A word never seen in training
has only the tree's half, the probability of its spelling, so all words' probabilities add up to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fintally.llm.storage import stored
from fintally.llm.text_arrays import LOWER, NOT_SPACE, Words, blocks, mix, split_words

DEPTH = 5
LEAST_COUNT = 1
#: Strings that are looked up in one pass over the texts, some 20 bytes each.
TABLE_GRAMS = 16_000_000
SPACE, END = 0x20, 0x0A
#: Words above this share of all are sent to every task: 4 million at most, 16 bytes each.
BROADCAST_SHARE = 2.5e-7


def joined_words(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have words, normalised and end to end, and where each begins."""
    some = np.flatnonzero(np.diff(words.first))
    sizes = words.ends - words.starts + 1
    places = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(places[-1]) + np.repeat(words.starts - places[:-1], sizes)
    text = LOWER[data[np.minimum(source, len(data) - 1)]]
    text[places[1:] - 1] = SPACE
    first = places[words.first[np.append(some, len(words.first) - 1)]]
    text[first[1:] - 1] = END
    return text, first


def text_grams(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts that have words, below the ``DEPTH`` bytes before it in one number; and where each text begins.

    Before a text's start stand end marks.
    """
    text, first = joined_words(data, words)
    inside = np.arange(len(text)) - np.repeat(first[:-1], np.diff(first))
    grams = text.astype(np.uint64)
    for k in range(1, DEPTH + 1):
        earlier = np.full(len(text), END, np.uint8)
        earlier[k:] = text[:-k]
        earlier[inside < k] = END
        grams |= earlier.astype(np.uint64) << np.uint64(8 * k)
    return grams, first


#: The end of a text without words.
EMPTY_GRAM = sum(END << 8 * k for k in range(DEPTH + 1))


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram, n`` for all strings of ``texts`` (``text, trains``): how often each occurs in texts to learn from, perhaps never.

    The next byte is the lowest of the number's bytes. Tasks add up their own grams first.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def summed() -> pa.RecordBatch:
            values, counts = (np.concatenate(x) for x in zip(*waiting, strict=True))
            order = np.argsort(values)
            values, counts = values[order], counts[order]
            new = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
            return pa.RecordBatch.from_arrays(
                [pa.array(values[new].astype(np.int64)), pa.array(np.add.reduceat(counts, new))], names=["gram", "n"])

        for batch in batches:
            learned = batch["trains"].to_numpy(zero_copy_only=False).astype(np.int64)
            for row, data, offsets in blocks(batch["text"]):
                words = split_words(data, offsets, NOT_SPACE)
                trains, some = learned[row:row + len(offsets) - 1], np.diff(words.first) > 0
                grams, first = text_grams(data, words)
                grams = np.append(grams, np.uint64(EMPTY_GRAM))
                order = np.argsort(grams)
                grams, each = grams[order], np.append(np.repeat(trains[some], np.diff(first)), trains[~some].sum())[order]
                new = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
                waiting.append((grams[new], np.add.reduceat(each, new)))
                size += len(new)
                if size > 1 << 22:
                    yield summed()
                    waiting, size = [], 0
        if size:
            yield summed()

    return texts.select("text", "trains").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def gram_probabilities(grams: DataFrame) -> DataFrame:
    """``gram, p``: the probability of each string's last byte after the longest kept context that ends before it."""
    levels = [grams]
    for length in range(DEPTH - 1, -1, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * (length + 1)) - 1)
        levels.append(stored(levels[-1].groupBy(shorter.alias("gram")).agg(F.sum("n").alias("n")), "grams"))
    known = None
    for length, level in enumerate(reversed(levels)):
        # A context has at most 256 next bytes, so these groups are small.
        after = Window.partitionBy(F.shiftright("gram", 8))
        level = level.withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * length) - 1))
        level = level.withColumn("base", F.lit(1 / 256)) if known is None else level.join(
            known.select(F.col("gram").alias("shorter"), F.col("p").alias("base")), "shorter")
        level = level.withColumn("size", F.sum("n").over(after)).withColumn("kinds", F.count_if(F.col("n") > 0).over(after))
        gain = F.sum(F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("size") / F.col("base")))).over(after)
        kept = (F.col("size") >= LEAST_COUNT) & (gain > 0.5 * F.col("kinds") * F.log("size"))
        kept = F.col("size") > 0 if known is None else kept
        smoothed = (F.col("n") + F.col("kinds") * F.col("base")) / (F.col("size") + F.col("kinds"))
        known = level.select("gram", F.when(kept, smoothed).otherwise(F.col("base")).alias("p"))
    return known


class GramTable(NamedTuple):
    """Log10 probabilities of strings, in order of the strings' hashes; ``starts`` has where each range of hashes begins."""

    grams: np.ndarray
    logs: np.ndarray
    starts: np.ndarray

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each string; 0 for those in other tables."""
        logs, live = np.zeros(len(grams), np.float32), np.arange(len(grams))
        bits = (len(self.starts) - 1).bit_length() - 1
        ranges = (mix(grams) >> np.uint64(64 - bits)).astype(np.int64)
        places, ends = self.starts[ranges], self.starts[ranges + 1]
        while len(live := live[places < ends]):
            places, ends = places[places < ends], ends[places < ends]
            found = self.grams[places] == grams[live]
            logs[live[found]] = self.logs[places[found]]
            live, places, ends = live[~found], places[~found] + 1, ends[~found]
        return logs


def gram_table(rows: pa.Table) -> GramTable:
    """The table of ``gram, p``."""
    grams = rows["gram"].to_numpy().astype(np.uint64)
    order = np.argsort(hashes := mix(grams))
    bits = max(1, len(grams).bit_length())
    ranges = (hashes[order] >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.searchsorted(ranges, np.arange((1 << bits) + 1)).astype(np.int32)
    return GramTable(grams[order], np.log10(rows["p"].to_numpy()[order]).astype(np.float32), starts)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, c``: the hash of each word and how often it occurs. Tasks add up their own words first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def summed() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "c"])

        for batch in batches:
            for _, data, offsets in blocks(batch["text"]):
                waiting.append(split_words(data, offsets, NOT_SPACE).hashes)
                size += len(waiting[-1])
            if size > 1 << 23:
                yield summed()
                waiting, size = [], 0
        if size:
            yield summed()

    return texts.select("text").mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def score_texts(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                table_grams: int = TABLE_GRAMS) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    The model learns from rows where ``training`` holds. Tokens are words (runs without ASCII white
    space) and one end for each text, null and empty ones included. ``n_known`` counts those seen in
    training and ``base_score`` is the text's log10 probability by token counts plus one. The model's is
    ``score``. The base takes all words never seen in training for one kind of token; the model spells
    them out, so odd strings cost more than likely new words. Rows are scored each for itself, so ids may repeat or be null. Words that make up
    ``BROADCAST_SHARE`` of the corpus are sent to every task; the counts of others are joined to their places.
    ``table_grams`` sets how much of the tree a task holds at a time and doesn't change the results.
    """
    context = documents.sparkSession.sparkContext
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("trains"))
    texts = rows.filter("trains")
    counts = stored(count_words(texts), "word-counts")
    ends = texts.count()
    words, kinds = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.filter(F.col("c") >= max(2, BROADCAST_SHARE * words)).toArrow()
    order = np.argsort(known := frequent["word"].to_numpy())
    shared = context.broadcast((known[order], frequent["c"].to_numpy()[order]))
    unit = float(np.log10(words + ends + kinds + (ends > 0) + 1))
    last = (ends + 1) / (max(words, ends) + 2)

    grams = stored(gram_probabilities(stored(count_grams(rows), "grams")), "tree")
    parts = max(1, -(-grams.count() // table_grams))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.select("doc_id", "text", F.lit(None).cast("array<float>").alias("logs"))
    for part in range(parts):
        table = context.broadcast(gram_table(grams.filter(F.pmod(F.xxhash64("gram"), F.lit(parts)) == part).toArrow()))
        if part < parts - 1:
            rows = stored(rows.mapInArrow(_add_logs(table), f"doc_id {id_type}, text string, logs array<float>"), "logs")
            table.destroy()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = shared.value
        for batch, row, found, logs in _word_logs(batches, table.value):
            sizes = np.diff(found.first)
            some, ends_at = sizes > 0, np.cumsum(np.maximum(sizes, 1))
            empty, logs = logs[ends_at - 1], np.delete(logs, ends_at[~some] - 1)
            plain = np.full(len(logs), 1 - last)
            plain[found.first[1:][some] - 1] = last
            hashes = found.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            settled = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            c = np.where(settled, seen[at], 0) if len(known) else np.zeros(len(hashes))
            model = np.log10(0.5 * 10.0 ** logs + 0.5 * plain * c / max(words, 1))
            sums = [np.diff(np.concatenate([[0], np.cumsum(np.where(settled, x, 0))])[found.first])
                    for x in (np.ones(len(c), np.int64), np.log10(c + 1), model)]
            sums[2][~some] = empty[~some]
            open_words = np.flatnonzero(~settled)
            spans = np.searchsorted(open_words, found.first).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(spans), pa.array(x[open_words])) for x in
                     (hashes, logs.astype(np.float32), plain.astype(np.float32))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(row, len(sizes)), pa.array(sizes + 1), *map(pa.array, sums), *lists],
                names=["doc_id", "n_tokens", "n_known", "base", "model", "words", "logs", "plain"])

    scored = rows.mapInArrow(score, f"doc_id {id_type}, n_tokens long, n_known long, "
                                    "base double, model double, words array<long>, logs array<float>, plain array<float>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "logs", "plain")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.logs").alias("log"), F.col("w.plain").alias("plain"))
    c = F.coalesce("c", F.lit(0))
    # A long word's spelling can be less probable than any double above 0, so its logarithm is kept.
    model = F.when(c > 0, F.log10(0.5 * F.pow(F.lit(10.0), "log") + 0.5 * F.col("plain") * c / max(words, 1))).otherwise(
        F.col("log") + float(np.log10(0.5)))
    looked_up = rare.join(counts.hint("merge"), "word", "left").groupBy("row").agg(
        F.count_if(c > 0).alias("more_known"), F.sum(F.log10(c + 1)).alias("more_base"),
        F.sum(model).alias("more_model"))

    def total(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(b, F.lit(0))

    return scored.select("row", "doc_id", "n_tokens", "n_known", "base", "model").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (total("n_known", "more_known") + int(ends > 0)).alias("n_known"),
        F.lit(words + ends).cast("long").alias("train_tokens"),
        (total("base", "more_base") + float(np.log10(ends + 1)) - unit * F.col("n_tokens")).alias("base_score"),
        total("model", "more_model").alias("score"))


def _word_logs(batches: Iterator[pa.RecordBatch], table: GramTable) -> Iterator[tuple[pa.RecordBatch, int, Words, np.ndarray]]:
    """Blocks of texts: batch, first row, words, and the log10 probability of each word with the space or end mark after it.

    A text without words has one entry, that of its end. What earlier tables gave is added.
    """
    for batch in batches:
        lists = batch["logs"]
        for row, data, offsets in blocks(batch["text"], 1 << 20):
            words = split_words(data, offsets, NOT_SPACE)
            byte_logs = table.look_up(text_grams(data, words)[0]).astype(np.float64)
            ends = np.cumsum(words.ends - words.starts + 1)
            logs = np.add.reduceat(byte_logs, np.concatenate([[0], ends[:-1]])) if len(ends) else np.zeros(0)
            empty = table.look_up(np.array([EMPTY_GRAM], np.uint64))[0]
            logs = np.insert(logs, words.first[:-1][np.diff(words.first) == 0], empty)
            if lists.null_count < len(lists):
                logs = logs + lists.slice(row, len(offsets) - 1).flatten().to_numpy()
            yield batch, row, words, logs


def _add_logs(table: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to each text's ``logs`` what one table knows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, words, logs in _word_logs(batches, table.value):
            sizes = np.maximum(np.diff(words.first), 1)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                             pa.array(logs.astype(np.float32)))
            part = batch.slice(row, len(sizes))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["text"], lists], names=["doc_id", "text", "logs"])

    return add
