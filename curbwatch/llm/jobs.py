"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.llm import (
    boilerplate,
    decontamination,
    language_model,
    near_duplicates,
    packing,
    pseudonyms,
    repeats,
    repetition,
    token_counts,
    token_files,
    whitening,
)
from curbwatch.llm.tokens import tokenizer_path
from curbwatch.session import new_work_dir, read_table

# Stands in for the secret that a deployment passes to ``pseudonymise``.
DEMONSTRATION_KEY = "replace-me"
# Embeddings are whitened in steps of 1/64, moved up so that no usual entry is negative.
EMBEDDING_STEPS, EMBEDDING_OFFSET = 64, 1_000_000


def pack_by_retrieval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences, with a checksum of their token ids."""
    pieces = packing.pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json")
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition.repetition_measures(read_table(spark, tables_dir, "documents"))


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier, as counts and a digest."""
    cleaned = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in every document, and whether they condemn it."""
    hits = decontamination.find_hits(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return hits.select(
        "doc_id",
        F.col("benchmark_words").alias("n_words"),
        decontamination.hit_words().alias("n_hit"),
        F.size("benchmark_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document."""
    folder = new_work_dir(spark, "token-files")
    manifest = token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), folder
    )
    return token_files.read_token_files(manifest, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it represents the group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def cached_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, through a cache that starts empty."""
    return token_counts.count_tokens(
        read_table(spark, tables_dir, "documents"),
        tokenizer_path("piece_bpe_32k.model"),
        new_work_dir(spark, "token-counts"),
    )


def personal_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data under format-preserving pseudonyms."""
    changed = pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), DEMONSTRATION_KEY)
    return changed.select("doc_id", "text", "n_replaced")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document under a model of the trusted ones."""
    return language_model.quality_verdicts(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def boilerplate_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of lines that many sites share."""
    cleaned = boilerplate.remove_boilerplate(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading components of all embeddings, whitened."""
    vector = whitening.quantised(F.col("embedding"), EMBEDDING_STEPS, EMBEDDING_OFFSET)
    return whitening.whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", vector.alias("vector")))
