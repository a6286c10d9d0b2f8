"""The corpus operators applied to a folder of tables, with one result row per document, page or piece.

Each function takes ``(spark, folder)``, reads whole tables and returns digests of
the operator's output, small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.llm import decontamination, exact_dedup, main_text, manifest, near_dedup, packing, periodic_runs, quality
from fintally.llm import near_vectors, repeated_passages, sharding, suffix_tree_lm, token_counts
from fintally.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 40
GOOD_SCORE = 0.7


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def id_remainder(divisor: int) -> Column:
    """A stable random class of each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 40 uniformly shuffled shards of equal row counts."""
    shards = sharding.shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS)
    return shards.select(
        "doc_id", (F.octet_length(text_bytes()) + 16).cast("long").alias("size"), F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier, fitted to labelled documents outside the held-out quarter."""
    return quality.fit_quality(quality.labelled_sample(documents, labels.filter(id_remainder(4) != 2), "quality"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model fitted to three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = quality_model(documents, read_table(spark, folder, "labels"))
    return quality.score_quality(documents, model).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.main_texts(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), default_tokenizer())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document, by a model that learns from six sevenths of them."""
    scored = suffix_tree_lm.score_texts(read_table(spark, folder, "documents"), id_remainder(7) != 2)
    return scored.select("doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    removed = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return removed.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repetition_digests(documents: DataFrame) -> DataFrame:
    """The runs of repeated words in every document: their number, the longest one, and digests of all and of the rest."""
    found = periodic_runs.collapse_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def manifest_report(documents: DataFrame, received_text: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether the text in column ``received_text`` still fits it."""
    received = [F.col(received_text if c == "text" else c) for c in manifest.LEAF_FIELDS]
    built = manifest.build_manifest(documents.withColumn("received_leaf", manifest.leaf_digest(*received)), ["received_leaf"])
    folded = built.withColumn("folded_root", manifest.folded_root(F.col("received_leaf"), F.col("proof")))
    return folded.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate embeddings that each vector belongs to."""
    return near_vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
