"""A uniform shuffle of rows into shards of exact sizes.

Each input partition is told how many of its rows go to each shard. These
numbers form a matrix drawn from the multivariate hypergeometric distribution,
as a true shuffle of all rows would give them. The partition deals its rows out
by a random permutation, the rows are exchanged, and each shard permutes what it
got. Every arrangement is equally likely and shard sizes differ by one at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from fintally.session import reliable_checkpoint

#: Rows of a shard that one task puts in order, on average.
ROWS_PER_SLICE = 1 << 17


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good.

    Inverts the distribution over a window of 12 standard deviations and more
    around its mode, so populations of any size work.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    deviation = math.sqrt(max(mean * (bad / total) * ((total - draws) / max(total - 1, 1)), 0.0))
    reach = int(12 * deviation) + 40
    start, stop = max(low, int(mean) - reach), min(high, int(mean) + reach)
    k = np.arange(start, stop, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    cumulative = np.cumsum(np.exp(logs - logs.max()))
    return start + int(np.searchsorted(cumulative, rng.random() * cumulative[-1], "right"))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows to send from each partition to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for p, rows in enumerate(partition_rows):
        rest = sum(room)
        for s in range(shards):
            rest -= room[s]
            sent = draw_hypergeometric(rng, room[s], rest, rows)
            matrix[p, s] = sent
            room[s] -= sent
            rows -= sent
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """All rows and columns of ``df`` plus ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Rows are told apart by place, not value, so repeated rows and nulls are dealt
    like any others, and the copies of one text spread over all shards. Columns of
    ``df`` named ``shard`` or ``slot`` are replaced. The driver holds one number
    per partition and shard. The same input files and seed give the same shards.
    """
    df = reliable_checkpoint(df.drop("shard", "slot"))
    counts = {p: n for p, n in df.groupBy(F.spark_partition_id()).count().collect()}
    places = sorted(counts)
    matrix = communication_matrix([counts[p] for p in places], shards, seed)
    to_send = dict(zip(places, matrix, strict=True))
    names = ("_shard", "_key", "_row")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()
        if place not in to_send:
            return
        rng = np.random.default_rng([seed, place])
        targets = rng.permutation(np.repeat(np.arange(shards, dtype=np.int64), to_send[place]))
        done = 0
        for batch in batches:
            rows = np.arange(done, done + batch.num_rows)
            done += batch.num_rows
            added = targets[rows], rng.integers(0, 1 << 62, len(rows)), (place << 40) + rows
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added)], names=[*batch.schema.names, *names])

    schema = StructType(list(df.schema.fields))
    for name in names:
        schema = schema.add(name, LongType())
    # The key's leading bits cut a shard into slices that tasks order by themselves.
    bits = max(0, math.ceil(math.log2(max(1, sum(counts.values()) / shards / ROWS_PER_SLICE))))
    dealt = df.mapInArrow(deal, schema).withColumn("_slice", F.shiftright("_key", 62 - bits))
    before = Window.partitionBy("_shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("_shard", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_shard", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    order = Window.partitionBy("_shard", "_slice").orderBy("_key", "_row")
    return (dealt.withColumn("_place", F.row_number().over(order)).join(offsets, ["_shard", "_slice"])
            .select(*[F.col(f"`{c}`") for c in df.columns], F.col("_shard").cast("int").alias("shard"),
                    (F.col("_before") + F.col("_place") - 1).alias("slot")))
