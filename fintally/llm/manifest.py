"""A Merkle tree over a corpus: one digest that vouches for every document, and a short proof for each.

Documents are the leaves of one tree per source, ordered by id; the trees' roots are the leaves
of a last tree, ordered by source. Three nodes in a row have one parent.

Every node is labelled with the ranks of the leaves below it, ``[first, past)``. The labels nest, so they say
all about kinship. Going up, the nodes of a level are grouped by the interval of their parent. Going down, each level
is joined to the nodes of the level above whose intervals contain its own, which hands down the ancestors' part of the
proof; what is left of a parent's interval without a node's own are its siblings. Levels shrink to a third
each time, so both ways cost little more than the leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.llm.storage import stored
from fintally.operators.windows import row_numbers

FAN_OUT = 3
#: The fields of a document that its leaf vouches for, in order.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
IS_ROOT = "past - first = leaves"
IS_INNER = "past - first < leaves"


def interval_bucket(width: int) -> Column:
    """Which of the level's intervals of ``width`` leaves a node lies in."""
    return F.floor(F.col("first") / width)


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated parts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """Digest of a document's fields: each as ``-`` if null, else its length in bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of a proof's siblings, level by level and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels of the trees above ``leaves`` (``tree, rank, digest``, ...), leaves first.

    Ranks count from 0 without gaps in each tree. Nodes have the columns ``tree, leaves`` (how many the tree has)
    and ``first, past, digest``; those above the leaves also have their ``children``.
    """
    trees = leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves"))
    levels = [stored(leaves.join(trees, "tree").withColumn("past", F.col("rank") + 1).withColumnRenamed("rank", "first"), "manifest")]
    most, width = levels[0].agg(F.max("leaves")).first()[0] or 0, 1
    while width < most:
        width *= FAN_OUT
        children = F.array_sort(F.collect_list(F.struct("first", "past", "digest")))
        level = (levels[-1].filter(IS_INNER).groupBy("tree", "leaves", interval_bucket(width).alias("bucket"))
                 .agg(F.min("first").alias("first"), F.max("past").alias("past"), children.alias("children"))
                 .withColumn("digest", digest(F.array_join("children.digest", ""))).drop("bucket"))
        levels.append(stored(level, "manifest"))
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of the root of each tree."""
    found = [level.filter(IS_ROOT).select("tree", "digest") for level in levels]
    for level in found[1:]:
        found[0] = found[0].unionByName(level)
    return found[0]


def hand_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``proof`` and the columns of ``above``, which has a row for each ``tree`` with the proof of its root."""
    parents = None
    for depth in reversed(range(len(levels))):
        proved = levels[depth].filter(IS_ROOT).join(above, "tree")
        if parents is not None:
            bucket = interval_bucket(FAN_OUT ** (depth + 1))
            ancestors = parents.select(
                *[F.col(c).alias(f"_{c}") for c in ("tree", "first", "past", "children", "proof")], bucket.alias("_bucket"),
                *[c for c in above.columns if c not in ("tree", "proof")])
            within = ((F.col("tree") == F.col("_tree")) & (bucket == F.col("_bucket"))
                      & (F.col("first") >= F.col("_first")) & (F.col("past") <= F.col("_past")))
            siblings = F.struct(
                F.array_join(F.filter("_children", lambda c: c["past"] <= F.col("first"))["digest"], "").alias("before"),
                F.array_join(F.filter("_children", lambda c: c["first"] >= F.col("past"))["digest"], "").alias("after"))
            inner = levels[depth].filter(IS_INNER).join(ancestors, within)
            proved = proved.unionByName(inner.withColumn("proof", F.concat(F.array(siblings), "_proof")).select(proved.columns))
        parents = proved
    return parents


def build_manifest(documents: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """One row per document: ``doc_id, source, leaf, subroot, root, proof`` and the ``carried`` columns.

    ``subroot`` is the root of the source's tree and ``root`` that of the whole corpus. ``proof`` holds, from the leaf up to
    the root, the digests ``before`` and ``after`` the node among its parent's children; ``folded_root`` turns it
    and a leaf into a root. Null fields, sources and ids have places of their own, before all others. Rows with
    one id are ordered by their leaves, so equal rows are interchangeable. An empty table gives no rows.
    """
    # Written first, as numbering reads its input twice.
    rows = stored(documents.select(
        "doc_id", "source", leaf_digest(*[F.col(c) for c in LEAF_FIELDS]).alias("digest"), *(carried or []),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree")), "manifest")
    ranked = row_numbers(rows, ["tree"], [F.col("doc_id"), F.col("digest")], "rank").withColumn("rank", F.col("rank") - 1)
    levels = grow(ranked)
    sources = row_numbers(roots(levels).withColumnRenamed("tree", "source_tree"), [], [F.col("source_tree")], "rank")
    top = grow(stored(sources.withColumn("rank", F.col("rank") - 1).withColumn("tree", F.lit("")), "manifest"))
    no_proof = F.array().cast("array<struct<before: string, after: string>>")
    above = hand_down(top, roots(top).select("tree", F.col("digest").alias("root"), no_proof.alias("proof")))
    above = stored(above.select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "manifest")
    return hand_down(levels, above).select(
        "doc_id", "source", F.col("digest").alias("leaf"), "subroot", "root", "proof", *(carried or []))
