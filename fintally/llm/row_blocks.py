"""Comparing all rows of a group with each other, however many it has."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.llm.storage import stored


def in_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """``rows`` (``key, node``, ...) by ``block``, in tasks that read whole blocks one after the other.

    Any two rows of a key share a block. A key of over ``block_rows`` rows is dealt to parts that meet two by two, so no block
    grows with its key. ``part`` tells a block's two parts apart; rows of one part meet in several blocks and
    are ``at_home`` in one of them.
    """
    large = (rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("parts"))
             .filter("parts > 1"))
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    dealt = (rows.join(stored(large, "large-keys"), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.expr("int(pmod(xxhash64(node), parts))")))
    others = F.expr("if(parts > 1, filter(sequence(0, parts - 1), p -> p != part), array(0))")
    dealt = (dealt.withColumn("other", F.explode(others))
             .withColumn("block", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
             .withColumn("at_home", F.expr("other = if(part = 0 AND parts > 1, 1, 0)")))
    return dealt.drop("key", "parts", "other").repartition("block").sortWithinPartitions("block")


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks with the row at which each begins, and the end. Rows come in block order."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        block = table["block"].to_numpy()
        if held and held[-1]["block"][-1].as_py() != block[0]:
            yield _with_edges(held)
            held = []
        last = int(np.flatnonzero(block != block[-1])[-1]) + 1 if block[0] != block[-1] else 0
        if last:
            yield _with_edges([*held, table.slice(0, last)])
            held = []
        held.append(table.slice(last))
    if held:
        yield _with_edges(held)


def _with_edges(tables: list[pa.Table]) -> tuple[pa.Table, np.ndarray]:
    table = pa.concat_tables(tables).combine_chunks()
    return table, np.concatenate([[0], np.flatnonzero(np.diff(table["block"].to_numpy())) + 1, [table.num_rows]])


def spanning_links(rows: np.ndarray, alike: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """As few pairs of ``rows`` as join all that ``alike`` links, directly or not.

    ``alike`` takes two arrays of rows and returns a matrix of which are linked.
    """
    first, second = [rows[:0]], [rows[:0]]
    while len(rows) > 1:
        reached, rows = [rows[:1]], rows[1:]
        while reached and len(rows):
            some = reached.pop()
            if len(some) > 256:
                reached.append(some[256:])
                some = some[:256]
            linked = alike(some, rows)
            new = linked.any(axis=0)
            if new.any():
                first.append(some[linked[:, new].argmax(axis=0)])
                second.append(rows[new])
                reached.append(rows[new])
                rows = rows[~new]
    return np.concatenate(first), np.concatenate(second)
