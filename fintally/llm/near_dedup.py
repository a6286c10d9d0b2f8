"""Near-duplicate documents by an LSH forest of MinHash signatures.

Documents are compared by their sets of five-word shingles. Each set gets a MinHash
signature, and the signatures are sorted several times, each time from another of
their values on. In each order a document's candidates are its neighbours, those that share
the longest prefixes with it, so dense regions are told apart by longer prefixes than
sparse ones. Each region also proposes its most typical document to all the others,
which finds the original of many copies that are less alike among themselves.

Where a region holds more documents than the neighbours looked at, its documents are
searched again: all that share three signature values in a row are compared. Likely pairs
form families. A family that its typical documents do not join is compared in full, each
document with every other, in blocks of bounded size. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.llm.components import connected_components
from fintally.llm.storage import stored
from fintally.llm.text_arrays import NOT_SPACE, blocks, mix, split_words

SHINGLE_WORDS = 5
#: Percentage of two documents' shingles that they must share to be linked.
LEAST_SHARED = 75
VALUES = 80
ORDERS = 10
NEIGHBOURS = 8
#: Share of equal signature values from which a pair is confirmed: 3.5 deviations below the threshold.
LEAST_EQUAL = 0.58
#: Values in a row that bring documents of crowded regions together. Of the 26 rows, two documents at the threshold miss all once in 1.5 million.
ROW_VALUES = 3
#: Rows of one key that are compared in one block; a larger key is cut into parts that meet two by two.
BLOCK_ROWS = 1000
#: Shingles that count as much as another row when families are cut.
ROW_SHINGLES = 4000
_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, VALUES + 1001, dtype=np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin.

    A text of fewer than five words, but not none, is one shingle.
    """
    words = split_words(data, offsets, NOT_SPACE)
    grams = np.full(max(0, len(words.hashes) - SHINGLE_WORDS + 1), SHINGLE_WORDS, np.uint64)
    for n in range(SHINGLE_WORDS if len(grams) else 0):
        grams = mix(grams * np.uint64(3) + words.hashes[n:n + len(grams)])
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            values = np.sort(grams[a:b - SHINGLE_WORDS + 1])
            sets.append(values[np.concatenate([[True], values[1:] != values[:-1]])])
        else:
            gram = np.full(min(b - a, 1), b - a, np.uint64)
            for n in range(a, b):
                gram = mix(gram * np.uint64(3) + words.hashes[n])
            sets.append(gram)
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of non-empty sets, a row for each."""
    rows = np.empty((len(first) - 1, VALUES), np.uint32)
    for k in range(VALUES):
        rows[:, k] = np.minimum.reduceat((values * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32), first[:-1])
    return rows


def sketch_documents(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_shingles``, two hashes of the whole set and its signature (null for an empty set)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                values, first = shingle_sets(data, offsets)
                sizes = np.diff(first)
                some = np.flatnonzero(sizes)
                sums = [np.zeros(len(sizes), np.uint64) for _ in range(2)]
                found = [None] * len(sizes)
                if len(some):
                    starts = first[np.append(some, len(sizes))]
                    sums[0][some] = np.add.reduceat(values, starts[:-1])
                    sums[1][some] = np.add.reduceat(mix(values), starts[:-1])
                    for k, signature in zip(some.tolist(), signatures(values, starts), strict=True):
                        found[k] = signature.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(sizes)), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums),
                     pa.array(found, pa.binary())], names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sketch, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_shingles long, "
                                   "set_a long, set_b long, signature binary")


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature once for each order, turned to start at that order's first value."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)
        for order in range(ORDERS if len(rows) else 0):
            turned = np.roll(rows, -order * VALUES // ORDERS, axis=1)
            short = np.ascontiguousarray(turned.astype(np.uint16)).astype(">u2").tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), order, np.int32)), pa.array(turned[:, 0].astype(np.int64)),
                 pa.array([short[k:k + 2 * VALUES] for k in range(0, len(short), 2 * VALUES)], pa.binary()), batch["doc_id"]],
                names=["forest_order", "value", "turned", "doc_id"])


def _typical(rows: np.ndarray) -> int:
    """The row that agrees best with the most common value of each column."""
    ordered = np.sort(rows, axis=0)
    # A value that holds half of a column also stands in the middle of it.
    return int((rows == ordered[len(rows) // 2]).sum(axis=1).argmax())


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely pairs among rows that come in signature order."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        carried = kept.num_rows if kept is not None else 0
        if carried:
            table = pa.concat_tables([kept, table])
        rows = np.frombuffer(b"".join(table["turned"].to_pylist()), np.uint16).reshape(-1, VALUES)
        region = table["forest_order"].to_numpy().astype(np.int64) << 32 | table["value"].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(region)) + 1, [len(region)]])
        centre = np.repeat(edges[:-1], np.diff(edges))
        for k in np.flatnonzero(np.diff(edges) > NEIGHBOURS).tolist():
            centre[edges[k]:edges[k + 1]] = edges[k] + _typical(rows[edges[k]:edges[k + 1]])
        pairs = [(centre, np.arange(len(rows)))]
        for step in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
            a = np.flatnonzero(region[step:] == region[:-step])
            a = a[a + step >= carried]
            pairs.append((a, a + step))
        central = np.arange(sum(len(a) for a, _ in pairs)) < len(rows)
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        likely = np.flatnonzero(a != b)
        likely = likely[np.concatenate([(rows[a[k]] == rows[b[k]]).mean(axis=1) >= LEAST_EQUAL
                                        for k in np.split(likely, range(50_000, len(likely), 50_000))])]
        ids = table["doc_id"].combine_chunks()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(a[likely])), ids.take(pa.array(b[likely])),
                                          pa.array(central[likely])], names=["a", "b", "central"])
        kept = table.slice(max(0, len(rows) - NEIGHBOURS))


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The region of each document in each order, as one number."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)
        for order in range(ORDERS if len(rows) else 0):
            region = rows[:, order * VALUES // ORDERS].astype(np.int64) | order << 32
            yield pa.RecordBatch.from_arrays([pa.array(region), batch["doc_id"]], names=["region", "doc_id"])


def _value_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document once for every ``ROW_VALUES`` values of its signature, with the lowest byte of all values."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, VALUES)
        short = rows.astype(np.uint8).tobytes()
        short = pa.array([short[k:k + VALUES] for k in range(0, len(short), VALUES)], pa.binary())
        for start in range(0, VALUES - ROW_VALUES + 1 if len(rows) else 0, ROW_VALUES):
            key = np.full(len(rows), start, np.uint64)
            for k in range(start, start + ROW_VALUES):
                key = mix(key * np.uint64(3) + rows[:, k])
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch["doc_id"], batch["family"], short],
                                             names=["key", "doc_id", "family", "short"])


def in_blocks(rows: DataFrame, weight: Column, family: str) -> DataFrame:
    """``rows`` (``key, doc_id``, ...) with a ``block``: any two rows of a key share one, and none grows with its key.

    A large key whose rows are all of one ``family`` has nothing left to join and is left out.
    """
    parts = F.ceil(F.sum(weight) / BLOCK_ROWS).cast("int")
    large = rows.groupBy("key").agg(parts.alias("parts"), (F.min(family) != F.max(family)).alias("apart")).filter("parts > 1")
    # Written first, so that Spark knows its size and broadcasts it only if it is small.
    dealt = rows.join(stored(large, "large-keys"), "key", "left").filter("parts IS NULL OR apart").withColumn("part", F.expr("int(pmod(xxhash64(doc_id), coalesce(parts, 1)))"))
    others = F.expr("if(parts > 1, filter(sequence(0, parts - 1), p -> p != part), array(0))")
    return (dealt.withColumn("other", F.explode(others))
            .withColumn("block", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
            .drop("key", "parts", "apart", "part", "other"))


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely pairs of different families among all rows of each block, one for each two families. Rows come in block order."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        carried = kept.num_rows if kept is not None else 0
        if carried:
            table = pa.concat_tables([kept, table])
        if not table.num_rows:
            continue
        rows = np.frombuffer(b"".join(table["short"].to_pylist()), np.uint8).reshape(-1, VALUES)
        block, family = table["block"].to_numpy(), table["family"].to_numpy()
        firsts, seconds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        a, step = np.arange(len(rows)), 1
        while len(a := a[a + step < len(rows)]) and len(a := a[block[a] == block[a + step]]):
            new = a[(a + step >= carried) & (family[a] != family[a + step])]
            new = new[(rows[new] == rows[new + step]).mean(axis=1) >= LEAST_EQUAL]
            firsts.append(new)
            seconds.append(new + step)
            step += 1
        a, b = np.concatenate(firsts), np.concatenate(seconds)
        once = np.unique(np.sort(np.stack([family[a], family[b]], axis=1), axis=1), axis=0, return_index=True)[1]
        ids = table["doc_id"].combine_chunks()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(a[once])), ids.take(pa.array(b[once]))], names=["a", "b"])
        kept = table.slice(int(np.flatnonzero(block != block[-1])[-1]) + 1 if block[0] != block[-1] else 0)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets share enough."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            sets = []
            for name in ("text_a", "text_b"):
                sets.append([values[first[k]:first[k + 1]] for _, data, offsets in blocks(part[name])
                             for values, first in [shingle_sets(data, offsets)] for k in range(len(offsets) - 1)])
            linked = []
            for a, b in zip(*sets, strict=True):
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= LEAST_SHARED * (len(both) - shared))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def shared_values(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets have in common."""
    n = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    sizes = np.diff(np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])))
    shared = np.zeros((n, n), np.float32)
    # Values of many sets are counted by matrix products, the others pair by pair.
    often = np.repeat(sizes > 32, sizes)
    column = np.repeat(np.cumsum(sizes > 32) - 1, sizes)[often]
    owners = owner[often]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        x, y = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((n, int(column[y - 1]) + 1 - start), np.float32)
        held[owners[x:y], column[x:y] - start] = 1
        shared += held @ held.T
    values, owner = values[~often], owner[~often]
    a, step = np.arange(len(values)), 1
    while len(a := a[a + step < len(values)]) and len(a := a[values[a] == values[a + step]]):
        both = np.bincount(owner[a] * n + owner[a + step], minlength=n * n).reshape(n, n)
        shared += both + both.T
        step += 1
    return shared


def _compare_all(table: pa.Table) -> pa.Table:
    """Links among the documents of a block whose full shingle sets share enough: as few as join them all."""
    sets = [values[first[k]:first[k + 1]] for _, data, offsets in blocks(table["text"].combine_chunks())
            for values, first in [shingle_sets(data, offsets)] for k in range(len(offsets) - 1)]
    sizes, joined = np.array([len(s) for s in sets]), table["joined"].to_numpy()
    shared = shared_values(sets).astype(np.int64)
    linked = 100 * shared >= LEAST_SHARED * (sizes[:, None] + sizes - shared)
    linked |= joined[:, None] == joined
    apart, a, b = np.ones(len(sets), bool), [], []
    for root in range(len(sets)):
        reached = [root] if apart[root] else []
        apart[root] = False
        for row in reached:
            new = np.flatnonzero(linked[row] & apart)
            apart[new] = False
            reached.extend(new.tolist())
            a.extend([row] * len(new))
            b.extend(new.tolist())
    a, b = np.array(a, np.int64), np.array(b, np.int64)
    fresh = joined[a] != joined[b]
    ids = table["doc_id"].combine_chunks()
    return pa.table({"a": ids.take(pa.array(a[fresh])), "b": ids.take(pa.array(b[fresh]))})


def _crowded_pairs(nodes: DataFrame, families: DataFrame, id_type: str) -> DataFrame:
    """Likely pairs that join two families, among documents in regions with more rows than the neighbours looked at."""
    regions = nodes.select("doc_id", "signature").mapInArrow(_regions, f"region long, doc_id {id_type}")
    crowded = regions.groupBy("region").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > NEIGHBOURS + 1).select("region")
    some = regions.join(stored(crowded, "crowded-regions"), "region", "left_semi").select("doc_id").distinct()
    rows = (nodes.select("doc_id", "signature").join(some, "doc_id", "left_semi")
            .join(families.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
            .select("doc_id", "signature", F.xxhash64(F.coalesce("component", "doc_id")).alias("family"))
            .mapInArrow(_value_rows, f"key long, doc_id {id_type}, family long, short binary"))
    return in_blocks(rows, F.lit(1), "family").repartition("block").sortWithinPartitions("block").mapInArrow(_alike, f"a {id_type}, b {id_type}")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs without ASCII white space, with A-Z lowered. Documents are linked when they
    share 75% of their shingles or more, and ``component_id`` is the smallest id
    that links lead to. Null, empty and blank texts, and rows without an id, are linked with nothing
    and stay. Equal sets are one node of the forest however often they occur.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    sketches = stored(sketch_documents(documents, id_col, text_col), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    nodes = stored(sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                   .agg(F.min_by(F.struct("doc_id", "signature"), "doc_id").alias("first")).select(*same, "first.*"), "nodes")
    forest = nodes.select("doc_id", "signature").mapInArrow(
        _orders, f"forest_order int, value long, turned binary, doc_id {id_type}")
    ordered = forest.repartitionByRange("forest_order", "value", "turned").sortWithinPartitions("forest_order", "value", "turned")
    pairs = ordered.mapInArrow(_neighbours, f"a {id_type}, b {id_type}, central boolean")
    pairs = stored(pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .agg(F.max("central").alias("central")), "pairs")
    families = connected_components(pairs)
    more = stored(_crowded_pairs(nodes, families, id_type).distinct(), "pairs")
    if not more.isEmpty():
        families = connected_components(more.unionByName(families.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    # The list of candidates grows with the corpus, so it isn't broadcast.
    texts = stored(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(families.select(F.col("node").alias("id")).hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "candidates")

    # Typical documents first: they join most families, which then need no further look.
    central = pairs.filter("central").select("a", "b")
    links = stored(central.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                   .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                   .mapInArrow(_confirm, f"a {id_type}, b {id_type}"), "links")
    joined = connected_components(links)
    looked_at = central.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("pairs"))
    members = (families.withColumnRenamed("component", "key").join(looked_at, "node", "left")
               .join(joined.withColumnRenamed("component", "joined"), "node", "left")
               .select("key", F.col("node").alias("doc_id"), F.xxhash64(F.coalesce("joined", "node")).alias("joined"), "pairs"))
    n = F.count(F.lit(1))
    apart = (members.groupBy("key").agg((F.min("joined") != F.max("joined")).alias("apart"),
                                        (F.coalesce(F.sum("pairs"), F.lit(0)) < n * (n - 1) / 2).alias("pairs_left"))
             .filter("apart AND pairs_left").select("key"))
    rows = (members.drop("pairs").join(apart, "key", "left_semi")
            .join(sketches.select("doc_id", "n_shingles").dropDuplicates(["doc_id"]), "doc_id"))
    dealt = in_blocks(rows, 1 + F.col("n_shingles") / ROW_SHINGLES, "joined").select("block", "doc_id", "joined")
    more = stored(dealt.join(texts.withColumnRenamed("id", "doc_id"), "doc_id")
                  .groupBy("block").applyInArrow(_compare_all, f"a {id_type}, b {id_type}"), "links")
    if not more.isEmpty():
        joined = connected_components(more.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    components = joined.withColumnRenamed("node", "first_id")
    named = (nodes.select(*same, F.col("doc_id").alias("first_id")).join(components, "first_id", "left")
             .select(*same, F.coalesce("component", "first_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.drop("signature").join(named, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))
