"""The stages on made-up documents, and the whole pipeline over the smallest tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from curbwatch.session import read_table


@pytest.fixture
def tables(docs, benchmark, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    labels = docs.sparkSession.createDataFrame([(i, 1, 0) for i, _ in texts[::2]], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_keep_the_columns_and_only_remove(spark, docs, tables):
    docs = docs.drop("benchmark_words")
    before = {row.doc_id for row in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.schema.names == docs.schema.names, name
        assert {row.doc_id for row in kept.select("doc_id").collect()} <= before
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    pieces = corpus_pipeline.run(spark, tables)
    packed = pieces.select("doc_id").distinct().count()
    assert 0.3 * read_table(spark, tables, "documents").count() < packed
    assert pieces.groupBy("doc_id", "start").count().where("count > 1").isEmpty()
