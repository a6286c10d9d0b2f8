"""The corpus manifest against a tree that is built in plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from fintally.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """The root above ``nodes`` and for each node its siblings, from itself up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k:k + 3] for k in range(0, len(nodes), 3)]
    root, above = tree([digest(*run) for run in runs])
    return root, [[("".join(run[:k]), "".join(run[k + 1:])), *above[n]] for n, run in enumerate(runs) for k in range(len(run))]


def made_up_rows():
    """Made-up documents: one source holds a third of them, others one or none at all; fields are null or empty."""
    rng = random.Random(2)
    rows = []
    for k in range(300):
        source = "hot" if k % 3 == 0 else rng.choice([None, "", "é", "z", f"s{k % 40}"])
        rows.append((k * 7 % 300, source, rng.choice([None, "en"]), rng.choice([None, k]), rng.choice([None, "", f"line {k}\nü"]), "clash", 0))
    return [*rows, rows[5], rows[5], (None, "hot", None, None, None, None, None), (4, None, "en", 1, "other text", None, None)]


def test_manifest_matches_a_plain_tree(spark):
    rows = made_up_rows()
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    ordered = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in ordered[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    want = [(r[0], s, leaf(r), trees[s][0], root, [*proof, *top])
            for s, top in zip(sources, above, strict=True) for r, proof in zip(ordered[s], trees[s][1], strict=True)]
    built = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = [(*tuple(r)[:5], [tuple(level) for level in r.proof]) for r in built.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_proofs_tell_changed_documents(spark):
    documents = spark.createDataFrame(made_up_rows(), SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    received = manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), changed)
    built = manifest.build_manifest(documents.withColumn("received", received).withColumn("was", ~changed.eqNullSafe(F.col("text"))),
                                    ["received", "was"])
    fits = manifest.folded_root(F.col("received"), F.col("proof")) == F.col("root")
    assert built.filter(fits == F.col("was")).count() == 0 and built.filter("was").count() > 50


def test_small_manifests(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "x", None, None)], SCHEMA)
    row = manifest.build_manifest(one).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert manifest.build_manifest(one.limit(0)).count() == 0
