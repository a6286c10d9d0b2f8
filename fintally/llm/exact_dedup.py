"""Exact duplicates, with frequent texts split off before the shuffle.

A text copied very often would send all of its rows to one reducer. Its
digest is found first with Misra-Gries counters (``freqItems``), which keep at
most ``1 / frequent_share`` digests and miss none above that share. Exact
counts and winners of those few are broadcast, so their rows are settled where
they are read; only the other digests are shuffled. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.session import reliable_checkpoint

#: Digests above this share of all rows are settled by broadcast, so at most 1,000 are.
FREQUENT_SHARE = 0.001


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after each run of ASCII white space is
    replaced by one space; a null text is empty. ``text_sha256`` is the digest
    of that form and ``keep_id`` the smallest id of the group. Rows that repeat
    an id stay or go together. A null id is kept only if its whole group has
    none. Other columns, whatever their names, are not looked at.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    digests = reliable_checkpoint(
        documents.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256")))
    winner = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    counters = digests.stat.freqItems(["text_sha256"], support=frequent_share)
    candidates = counters.select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    frequent = reliable_checkpoint(
        digests.join(F.broadcast(candidates), "text_sha256").groupBy("text_sha256").agg(*winner))
    settled = digests.join(F.broadcast(frequent), "text_sha256")
    others = digests.join(F.broadcast(frequent), "text_sha256", "left_anti")
    shuffled = others.join(others.groupBy("text_sha256").agg(*winner), "text_sha256")
    return settled.unionByName(shuffled).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


#: The same result for a ``documents`` table, for DuckDB.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""
