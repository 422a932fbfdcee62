"""From raw documents to an ordered training corpus, stage by stage.

Each stage takes the documents that the one before it kept and is written out
before the next begins, so losing an executor repeats work of one stage at most. A
new run starts over, in a folder of its own. ``labels`` and
``benchmark`` are read from the folder that holds the documents.

1. quality: documents that don't read like those labelled good and clean go.
2. lines: lines that ten or more documents share stay in the first one only.
3. near_duplicates: one document of each group of near-copies stays.
4. decontamination: documents with benchmark passages go.
5. mix: sources get their shares of training, and documents their positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import benchmark_overlap, line_dedup, near_duplicates, quality_filter, source_mix
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_filter.good_documents(docs, read_table(spark, sf_dir, "labels")).select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts lose their shared lines; ``n_chars`` follows where it exists."""
    kept = line_dedup.drop_shared_lines(docs, first_by="doc_id")
    new = {"text": F.col("kept.text"), "n_chars": F.length("kept.text").cast("bigint")}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return benchmark_overlap.without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, with their position (0 to 1) and the words taken at it.

    A source's last text may be cut; ``n_chars`` follows where it exists. The new
    columns are ``position`` and ``words``, with underscores in front if the
    documents have such columns.
    """
    names = {}
    for name in ("position", "words"):
        names[name] = name
        while names[name] in map(str.lower, docs.columns):
            names[name] = "_" + names[name]
    mixed = source_mix.training_order(docs).select("row.*", *[F.col(old).alias(new) for old, new in names.items()])
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else mixed


STAGES = [("quality", keep_good), ("lines", drop_lines), ("near_duplicates", drop_near_duplicates),
          ("decontamination", drop_contaminated), ("mix", mix_sources)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is a Parquet table in the work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
