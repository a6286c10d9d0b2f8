"""Training corpus preparation: from raw documents to packed token sequences.

``run`` sends the ``documents`` table of a folder through ``STAGES`` in order. Each
stage takes what the one before kept, as ``documents`` rows, and its result is
written to the shared checkpoint folder before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm import corpus_queries, decontamination, exact_dedup, near_dedup, packing, quality
from fintally.llm.storage import stored
from fintally.sources.tables import read_table


def first_of_groups(documents: DataFrame, group: Callable[..., DataFrame]) -> DataFrame:
    """``documents`` without the rows that ``group`` does not keep.

    Rows get numbers of their own first: ids may be null or repeated, and each row counts for itself.
    """
    rows = stored(documents.withColumn("_row", F.monotonically_increasing_id()), "rows")
    # Written before the join, so that Spark knows its size and broadcasts it only if it is small.
    dropped = stored(group(rows, id_col="_row").filter("NOT kept").select(F.col("doc_id").alias("_row")), "dropped")
    return rows.join(dropped, "_row", "left_anti").select(documents.columns)


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted to the folder's labels, does not reject."""
    model = corpus_queries.quality_model(documents, read_table(spark, folder, "labels"))
    return documents.filter(quality.quality_score(spark, model)(F.col("text")) >= corpus_queries.GOOD_SCORE)


def keep_distinct(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return first_of_groups(documents, exact_dedup.exact_duplicates)


def keep_unlike(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return first_of_groups(documents, near_dedup.near_duplicates)


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    found = decontamination.benchmark_matches(read_table(spark, folder, "benchmark"))(F.col("text"))
    return documents.filter(~decontamination.is_contaminated(found["n_hit"], found["n_words"]))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 4,096."""
    return packing.pack_documents(documents, corpus_queries.default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_unlike),
    ("benchmark passages", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the result is the packed pieces."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
