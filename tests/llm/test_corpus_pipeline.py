"""What the whole pipeline promises of its result."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.benchmark_overlap import without_benchmark_text
from tidemark.sources.tables import read_table


def test_result_is_clean_and_ordered(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    result = corpus_pipeline.run(spark, root).cache()
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    assert result.columns == [*documents.columns, "position", "words"]
    once = result.dropDuplicates(["doc_id"]).cache()
    assert once.count() > 0.5 * documents.count()
    assert once.select("text").distinct().count() == once.count()
    assert without_benchmark_text(once, read_table(spark, root, "benchmark")).count() == once.count()
    assert once.join(labels.where("quality = 0"), "doc_id").count() == 0
    assert result.where("position < 0 OR position > 1 OR words < 0 OR n_chars != length(text)").count() == 0


def test_documents_may_have_columns_named_like_new_ones(spark):
    docs = spark.createDataFrame([(1, "one two", "a", 5, 6), (2, None, None, 7, 8)],
                                 "doc_id bigint, text string, source string, words int, Position int")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == [*docs.columns, "_position", "_words"]
    assert {(r.doc_id, r.words) for r in mixed.collect()} <= {(1, 5), (2, 7)}
