"""Counting greedy word pieces without building them.

A word is cut into the longest vocabulary piece that starts it, then the longest
that starts the rest, and so on. The vocabulary is a trie whose failure links say
where matching goes on when no piece can grow, and each link knows how many
pieces are complete by then. One pass over a word's characters adds these up.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.llm.text_arrays import LOWER, blocks, split_words

_CACHED_WORDS = 1_000_000
#: Characters that stand for bytes in byte-level vocabularies: printable Latin-1
#: characters stand for themselves, the other bytes for characters from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
#: Follows the last byte of a word. No UTF-8 text holds this byte.
END = b"\xff"
#: Bytes of one kind form a word: letters and all non-ASCII bytes, single digits, or other signs.
_KINDS = np.array([0 if b == 0x20 or 0x09 <= b <= 0x0D else 2 if 0x30 <= b <= 0x39 else
                   1 if 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 else 3 for b in range(256)], np.uint8)


class LongestMatchCounter(dict):
    """Number of greedy longest-match pieces of words, which are bytes; counts are kept until there are too many."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        super().__init__()
        self.children: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                node = self.children[node].setdefault(byte, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    ends.append(False)
            ends[node] = node > 0
        # link[n] is the node to go on from when n has no fitting child (-1: no piece matches)
        # and popped[n] the pieces completed on the way there.
        self.link, self.popped = [-1] * len(ends), [0] * len(ends)
        level = [0]
        while level:
            following = []
            for parent in level:
                for byte, node in self.children[parent].items():
                    following.append(node)
                    if ends[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    back, popped = self.link[parent], self.popped[parent]
                    while back >= 0 and byte not in self.children[back]:
                        popped += self.popped[back]
                        back = self.link[back]
                    if back >= 0:
                        self.link[node], self.popped[node] = self.children[back][byte], popped
            level = following

    def __missing__(self, word: bytes) -> int:
        children, link, popped = self.children, self.link, self.popped
        node = count = 0
        for byte in word:
            while (step := children[node].get(byte)) is None:
                count += popped[node]
                node = link[node]
                if node < 0:
                    break
            if node < 0:
                break
            node = step
        while node > 0:
            count += popped[node]
            node = link[node]
        # A word that cannot be cut completely is a single unknown piece.
        count = count if node == 0 else 1
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = count
        return count


def read_vocabulary(path: str) -> list[bytes]:
    """Pieces of a byte-level vocabulary in a tokenizer file; word-final ones end in ``END``."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    suffix = model.get("end_of_word_suffix") or ""
    pieces = []
    for piece in model["vocab"]:
        final = bool(suffix) and piece.endswith(suffix)
        text = piece[:-len(suffix)] if final else piece
        if all(c in BYTE_OF for c in text):
            pieces.append(bytes(BYTE_OF[c] for c in text) + (END if final else b""))
    return pieces


@cache
def longest_match_counter(path: str) -> LongestMatchCounter:
    """The worker's one counter for a vocabulary file."""
    return LongestMatchCounter(read_vocabulary(path))


def count_tokens(documents: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row.

    A-Z is lowered. Words are runs of letters (with all non-ASCII characters), single
    digits, and runs of other signs; white space is dropped. A word that the vocabulary
    cannot spell counts as one token. Null and empty texts have none. The file must be
    readable on every executor and have a piece for the end of a word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = longest_match_counter(vocabulary_path)
        for batch in batches:
            for row, data, offsets in blocks(batch["text"], 8 << 20):
                hashes, first, spans = _words(data, offsets)
                _, where, each = np.unique(hashes, return_index=True, return_inverse=True)
                text = LOWER[data].tobytes()
                found = np.array([counter[text[a:b] + END] for a, b in spans[where].tolist()], np.int64)
                totals = np.concatenate([[0], np.cumsum(found[each])]) if len(each) else np.zeros(1, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(offsets) - 1), pa.array(np.diff(first)), pa.array(np.diff(totals[first]))],
                    names=["doc_id", "n_words", "n_tokens"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, each text's first word, and the words' byte spans."""
    kinds = _KINDS[data]
    found = []
    for kind in (1, 3):
        words = split_words(data, offsets, _KINDS == kind)
        found.append((words.hashes, words.starts, words.ends))
    digits = np.flatnonzero(kinds == 2)
    found.append((data[digits].astype(np.uint64), digits, digits + 1))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    return hashes[order], np.searchsorted(starts, offsets), np.stack([starts, ends[order]], axis=1)
