"""Token counts of texts through a stored cache.

A text's count depends on its content and the tokenizer alone, so counts are
stored under the digests of both. A run joins its texts with the stored digests,
encodes each distinct missing text once, appends the new counts, and takes all
counts from the cache.

The only normalisation before the digest is that a missing text becomes the
empty one: any other could change the count under some tokenizer.

Defined results: repeated rows and equal texts get equal counts, an empty or
missing text has none; columns beside ``doc_id`` and ``text`` are ignored. Two
runs that append at the same time may store a digest twice, which readers merge.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"
TOKEN_LIMIT = 4096


def file_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


@lru_cache(maxsize=2)
def counter(path: str):
    """A function from a text to its number of tokens, for a .model or .json file."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text, num_threads=1))
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Counts stored for one tokenizer version, one row per content digest."""
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache)
        .where(F.col("tokenizer_digest") == version)
        .groupBy("content_digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )


def append_counts(counts: DataFrame, cache: str) -> None:
    counts.write.mode("append").partitionBy("tokenizer_digest").parquet(cache)


def count_tokens(docs: DataFrame, model_path: str, cache: str, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row of ``docs``.

    ``cache`` is a Parquet folder that all machines reach; it is created when new.
    """
    spark = docs.sparkSession
    version = file_digest(model_path)
    content = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", content.alias("text")).withColumn(
        "content_digest", F.unhex(F.sha2(F.col("text"), 256))
    )
    # An append of nothing makes a new cache readable.
    append_counts(spark.createDataFrame([], CACHE_SCHEMA), cache)
    misses = (
        keyed.select("content_digest", "text")
        .dropDuplicates(["content_digest"])
        .join(stored_counts(spark, cache, version), "content_digest", "left_anti")
    )

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(model_path)
        for batch in batches:
            yield pd.DataFrame(
                {"content_digest": batch["content_digest"], "n_tokens": [count(text) for text in batch["text"]]}
            )

    new = misses.mapInPandas(encoded, "content_digest binary, n_tokens bigint")
    append_counts(new.withColumn("tokenizer_digest", F.lit(version)), cache)
    sizes = keyed.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "content_digest")
    # The whole digest as a new expression gives the counts a shuffle of their own after the
    # merge. Only then can Spark split a join partition in which one text has very many copies.
    digest = F.substring("content_digest", 1, 32).alias("content_digest")
    counts = stored_counts(spark, cache, version).select(digest, "n_tokens")
    return sizes.join(counts, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > token_limit).alias("over_limit")
    )
