"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables_dir). Its result is written as Parquet
and read again as the next stage's ``docs``, so a lost machine costs one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.llm import boilerplate, decontamination, language_model, near_duplicates, packing
from curbwatch.llm.tokens import tokenizer_path
from curbwatch.session import new_work_dir, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising."""
    verdicts = language_model.quality_verdicts(docs, read_table(spark, tables_dir, "labels"))
    return without(docs, verdicts.where("not kept"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later copies of lines that many sites share; documents left blank go."""
    cleaned = boilerplate.remove_boilerplate(docs)
    blank = (F.col("n_removed_lines") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    return counted(cleaned.where(~F.coalesce(blank, F.lit(False)))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without(docs, near_duplicates.near_duplicate_groups(docs).where("not kept"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents contaminated by benchmark items and cut long passages of them."""
    return counted(decontamination.remove_benchmark(docs, read_table(spark, tables_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences with related neighbours."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


def counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with texts that were cut."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id``, which may be missing, is in ``dropped``."""
    ids = dropped.select(F.col("doc_id").alias("dropped_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["dropped_id"]), "left_anti")


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
