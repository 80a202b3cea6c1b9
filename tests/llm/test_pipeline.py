"""The corpus pipeline keeps what it does not decide on."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_columns_of_the_documents_pass_through_the_mix(spark):
    rows = [(i, f"word {i} " * 20, "ab"[i % 2], f"big{i}", f"t{i}", i, "x") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string, target string, copies int, words string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert set(map(tuple, mixed.collect())) <= set(rows) and mixed.count() >= 40
    placed = corpus_pipeline.assign_shards(spark, mixed, "")
    assert placed.columns == [*docs.columns, "shard"] and placed.where("shard not between 0 and 39").count() == 0
    with pytest.raises(ValueError, match="shard"):
        corpus_pipeline.assign_shards(spark, placed, "")
