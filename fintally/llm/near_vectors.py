"""Near-duplicate embeddings: vectors with one label whose cosine is at least a given one.

Random planes through the origin give each vector one bit each: the side it lies on. Two vectors at an
angle differ in a share of the bits that grows with it. In each of several tables, vectors that agree in a row of bits
share a bucket; the number of tables follows from the chance that a pair at the threshold may be missed. In a bucket,
pairs that differ in few of a further 128 bits are likely links and join families. Members of a family are then
compared with each other in full, so a pair counts once however many buckets it shares, and pairs that no bucket
brought together count too. Equal vectors are one node however often they occur.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.llm.components import connected_components
from fintally.llm.row_blocks import in_blocks, spanning_links, whole_blocks
from fintally.llm.storage import stored
from fintally.llm.text_arrays import mix

LEAST_COSINE = 0.98
#: Chance that no table brings a pair at the threshold together.
MISSED = 1e-4
#: Vectors for each bucket of a table, if they were spread evenly.
BUCKET_VECTORS = 128
#: Bits that tell likely links from others in a bucket.
SKETCH_BITS = 128
#: Rows that are compared with each other in one block; larger groups are cut into parts that meet two by two.
BLOCK_ROWS = 10_000
#: Buckets up to this size are searched side by side, larger ones one by one.
SMALL_BUCKET = 256


def hash_tables(vectors: int, least_cosine: float) -> tuple[int, int, int]:
    """Bits of a bucket, number of tables, and the bits of a sketch in which likely links may differ."""
    differs = math.acos(least_cosine) / math.pi
    bits = max(1, round(math.log2(max(vectors, 1) / BUCKET_VECTORS)))
    tables = math.ceil(math.log(MISSED) / math.log1p(-(1 - differs) ** bits)) if differs else 1
    spread = math.sqrt(SKETCH_BITS * differs * (1 - differs))
    return bits, tables, math.ceil(SKETCH_BITS * differs + 6 * spread)


def matrices(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and values of the usable vectors of each length: no nulls, all components finite, not all zero."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows][:, None] + np.arange(length)]
        usable = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        yield rows[usable], matrix[usable]


def vector_hashes(matrix: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each row."""
    places = mix(np.arange(matrix.shape[1], dtype=np.uint64) + np.uint64(seed << 32))
    return mix(mix(matrix.view(np.uint64) + places).sum(axis=1, dtype=np.uint64) + np.uint64(matrix.shape[1]))


def _sketch(planes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to each usable vector the hashes ``copy_a`` and ``copy_b`` and its side of each plane; the others get nulls."""
    normals: dict[int, np.ndarray] = {}

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, usable = np.zeros((2, batch.num_rows), np.uint64), np.zeros(batch.num_rows, bool)
            bits = np.full(batch.num_rows, None, object)
            for rows, matrix in matrices(batch["vector"]):
                length = matrix.shape[1]
                if length not in normals:
                    normals[length] = np.random.default_rng(length).standard_normal((length, planes))
                usable[rows] = True
                for k in range(2):
                    hashes[k, rows] = vector_hashes(matrix, k)
                sides = np.packbits((matrix / np.abs(matrix).max(axis=1, keepdims=True)) @ normals[length] > 0, axis=1)
                bits[rows] = [side.tobytes() for side in sides]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], *(pa.array(h.view(np.int64), mask=~usable) for h in hashes), pa.array(bits, pa.binary())],
                names=["vec_id", "label", "copy_a", "copy_b", "bits"])

    return sketch


def _buckets(bits: int, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's bucket in every table, with its sketch."""
    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sides = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            sketch = np.ascontiguousarray(sides[:, :SKETCH_BITS // 8]).view(np.int64)
            sides = np.unpackbits(sides[:, SKETCH_BITS // 8:], axis=1)
            label = mix(batch["label"].to_numpy().view(np.uint64))
            for table in range(tables):
                weights = np.uint64(1) << np.arange(bits, dtype=np.uint64)
                key = mix(label + (sides[:, table * bits:(table + 1) * bits] * weights).sum(axis=1, dtype=np.uint64) + np.uint64(table << 40))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["node"], pa.array(sketch[:, 0]), pa.array(sketch[:, 1])],
                                                 names=["key", "node", "sketch_a", "sketch_b"])

    return buckets


def _likely_links(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs that join all vectors of a block whose sketches differ in at most ``most`` bits."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_blocks(batches):
            sketch = np.stack([table[name].to_numpy() for name in ("sketch_a", "sketch_b")], axis=1).view(np.uint64)

            def alike(a: np.ndarray, b: np.ndarray, sketch: np.ndarray = sketch) -> np.ndarray:
                return np.bitwise_count(sketch[a][:, None] ^ sketch[b]).sum(axis=2, dtype=np.int16) <= most

            sizes = np.diff(edges)
            end = np.repeat(edges[1:], sizes)
            linked = np.repeat(sizes > SMALL_BUCKET, sizes)
            a, step = np.flatnonzero(~linked), 1
            while len(a := a[a + step < end[a]]):
                near = a[np.bitwise_count(sketch[a] ^ sketch[a + step]).sum(axis=1, dtype=np.int16) <= most]
                linked[near] = linked[near + step] = True
                step += 1
            rows = np.flatnonzero(linked)
            groups = np.split(rows, np.searchsorted(rows, edges[1:-1]))
            pairs = [spanning_links(group, alike) for group in groups if len(group) > 1]
            nodes = table["node"].to_numpy()
            for first, second in pairs:
                yield pa.RecordBatch.from_arrays([pa.array(nodes[first]), pa.array(nodes[second])], names=["a", "b"])

    return links


def _compare(least_cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links among all vectors of a block: how many each has (``a, links``) and as few as join them all (``a, b``)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in whole_blocks(batches):
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                block = table.slice(start, end - start)
                (rows, matrix), = matrices(block["vector"].combine_chunks())
                # Rows with one id may hold different vectors: each node takes its own, once.
                node = block["node"].to_numpy()[rows]
                own = np.flatnonzero(vector_hashes(matrix, 0).view(np.int64) == block["copy_a"].to_numpy()[rows])
                own = own[np.unique(node[own], return_index=True)[1]]
                node, matrix, rows = node[own], matrix[own], rows[own]
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                matrix /= np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
                copies, part = block["copies"].to_numpy()[rows], block["part"].to_numpy()[rows]
                at_home = block["at_home"].to_numpy(zero_copy_only=False)[rows]

                def alike(a: np.ndarray, b: np.ndarray, matrix: np.ndarray = matrix) -> np.ndarray:
                    return matrix[a] @ matrix[b].T >= least_cosine

                everyone, links = np.arange(len(node)), np.zeros(len(node), np.int64)
                for k in range(0, len(node), 512):
                    some = everyone[k:k + 512]
                    counts = alike(some, everyone) & (at_home[some][:, None] | (part[some][:, None] != part))
                    counts[np.arange(len(some)), some] = False
                    links[some] = counts @ copies
                first, second = spanning_links(everyone, alike)
                nothing = pa.nulls(len(first), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.nulls(len(node), pa.int64()), pa.array(links)], names=["a", "b", "links"])
                yield pa.RecordBatch.from_arrays([pa.array(node[first]), pa.array(node[second]), nothing], names=["a", "b", "links"])

    return compare


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors with one label and length are linked when their cosine, in double precision, is ``least_cosine`` or more.
    ``n_links`` counts the other rows linked to a vector and ``component_id`` is the smallest id that links lead to. Vectors
    that are null, empty or zero or hold null or non-finite components, and rows without a label or an id, are linked with nothing and
    stay. Repeated rows are vectors of their own, linked with each other. A pair at the threshold that belongs to
    no larger family is missed once in 10,000 times.
    """
    bits, tables, most = hash_tables(vectors.count(), least_cosine)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)).alias("label"),
                          F.col(vector_col).alias("vector"))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    sketches = stored(rows.mapInArrow(_sketch(SKETCH_BITS + bits * tables),
                                      f"vec_id {id_type}, label long, copy_a long, copy_b long, bits binary"), "vectors")
    same = ["label", "copy_a", "copy_b"]
    nodes = (sketches.filter("vec_id IS NOT NULL AND label IS NOT NULL AND bits IS NOT NULL").groupBy(*same, "bits")
             .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")

    buckets = nodes.select("node", "label", "bits").mapInArrow(
        _buckets(bits, tables), "key long, node long, sketch_a long, sketch_b long")
    likely = in_blocks(buckets, BLOCK_ROWS).mapInArrow(_likely_links(most), "a long, b long")
    families = connected_components(stored(likely.distinct(), "likely-links"))
    members = stored(families.join(nodes.drop("label", "bits"), "node").withColumnRenamed("component", "key"), "families")
    found = rows.select(F.col("vec_id").alias("first_id"), "vector").join(members.drop("copy_b"), "first_id")
    found = stored(in_blocks(found.drop("first_id"), BLOCK_ROWS).mapInArrow(_compare(least_cosine), "a long, b long, links long"), "links")

    links = found.filter("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.filter("b IS NOT NULL").select("a", "b")).join(members.select("node", "first_id"), "node")
    named = joined.join(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("node", "component_id")
    # Only vectors with links or copies; all others stand for themselves.
    linked = (nodes.join(links, "node", "left").filter("links > 0 OR copies > 1").join(named, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "first_id").alias("component_id")))
    usable = F.col("vec_id").isNotNull()
    result = sketches.withColumn("copy_a", F.when(usable, F.col("copy_a"))).drop("bits").join(stored(linked, "linked-vectors"), same, "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component).alias("kept"))
