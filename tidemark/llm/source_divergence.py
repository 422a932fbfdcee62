"""Audit how far the vocabulary of each source departs from the rest of its language.

For every source of a language, the audit says how much its word frequencies
differ from those of each other source, and which words it uses far more than
the language as a whole. That shows sources that are machine-made, mislabelled
or about one topic before they skew a training mix.

Words are cut, folded and counted by Arrow compute functions on whole columns.
The partial counts of all tasks are added up, and the frequent words are dealt to
shards of bounded size, in which a matrix of words by sources gives exact sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
_NO_LETTERS = r"[\x00-\x60\x7B-\x7F]+"  # between words, once A-Z are folded
_PARTS = 1_000_000_000  # a frequency of 1
_ROWS = 1000  # documents whose words a task holds at once
_CELLS = 1 << 16  # words by sources in a shard
_FOUND = "lang string, source string, part string, item string, value bigint"


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of lang, source, term, its occurrences and the documents that have it, for a few documents at a time."""
    for batch in batches:
        for part in (batch.slice(k, _ROWS) for k in range(0, batch.num_rows, _ROWS)):
            split = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), _NO_LETTERS)
            terms = pc.list_flatten(split).dictionary_encode()
            held = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices})
            held = held.group_by(["row", "term"]).aggregate([([], "count_all")])
            held = held.append_column("lang", part.column("lang").take(held.column("row")))
            held = held.append_column("source", part.column("source").take(held.column("row")))
            found = held.group_by(["lang", "source", "term"]).aggregate([("count_all", "sum"), ([], "count_all")])
            found = found.set_column(found.schema.get_field_index("term"), "term",
                                     pc.take(terms.dictionary, found.column("term")))
            yield from (found.filter(pc.not_equal(found.column("term"), ""))
                        .select(["lang", "source", "term", "count_all_sum", "count_all"])
                        .rename_columns(["lang", "source", "term", "occurrences", "documents"])
                        .combine_chunks().to_batches())


def frequencies(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), three digits at a time, so that no step exceeds 64 bits."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compare(counted: pa.Table, sources: pa.Table) -> pa.Table:
    """A shard's part of every pair's divergence, and each source's most telling terms in the shard."""
    names = sources.column("source").combine_chunks()
    terms = counted.column("term").combine_chunks()
    distinct = pc.unique(terms)
    distinct = distinct.take(pc.array_sort_indices(distinct))  # bytes in ascending order
    counts = np.zeros((len(distinct), len(names)), np.int64)
    counts[pc.index_in(terms, distinct).to_numpy(zero_copy_only=False),
           pc.index_in(counted.column("source").combine_chunks(), names).to_numpy(zero_copy_only=False)] = \
        counted.column("occurrences").to_numpy()

    totals, (whole,), (size,) = sources.column("total").to_numpy(), sources.column("lang_total").to_numpy()[:1], \
        sources.column("terms").to_numpy()[:1]
    shares = frequencies(counts + 2, np.maximum(totals + 2 * size, 1))
    of_all = frequencies(counts.sum(1) + 2, np.maximum(whole + 2 * size, 1))
    rows = []
    for k, name in enumerate(names.to_pylist()):
        own = shares[:, k]
        sums = divergence(own[:, None], shares).sum(0).tolist()
        rows += [(name, "pair", other, value) for j, (other, value) in enumerate(zip(names.to_pylist(), sums)) if j != k]
        telling = np.flatnonzero((counts[:, k] > 0) & (own > of_all))
        values = divergence(own[telling], of_all[telling])
        best = np.argsort(-values, kind="stable")[:TOP_TERMS]
        rows += [(name, "term", term, value) for term, value in
                 zip(distinct.take(pa.array(telling[best])).to_pylist(), values[best].tolist())]
    columns = list(zip(*rows)) or [()] * 4
    lang = sources.column("lang")[0].as_py()
    return pa.table([pa.array([lang] * len(rows), pa.string()), *(pa.array(c, pa.string()) for c in columns[:3]),
                     pa.array(columns[3], pa.int64())], ["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Rows of lang, source, part, item, value and rank; a null in any of the three columns counts as ''.

    Terms are runs of letters with A-Z folded; every non-ASCII character counts
    as a letter. A language keeps those that at least ``min_documents`` of its
    documents have; repeated rows all count. A term's frequency is in parts of a
    thousand million, smoothed by 2, and two frequencies p and q differ by
    floor((p - q)^2 / (p + q)).

    * ``pair``: the difference from each other source (``item``), summed over all
      terms. It is 0 if the language keeps no term.
    * ``term``: up to ten terms (``item``) that the source uses more than its
      language does, by difference.

    Ranks start at 1 for the greatest value; ties go by the bytes of the item. A
    language with one source has no pairs. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = (named.mapInArrow(_word_counts, "lang string, source string, term string, occurrences bigint, documents bigint")
              .groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"),
                                                     F.sum("documents").alias("documents")))
    # All sources of a term meet in one task, which sees each of them once.
    of_term = Window.partitionBy("lang", "term")
    kept = (counts.withColumn("in_lang", F.sum("documents").over(of_term)).where(F.col("in_lang") >= min_documents)
            .withColumn("first", F.row_number().over(of_term.orderBy("source")) == 1)
            .select("lang", "source", "term", "occurrences", "first").checkpoint())
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"), F.count_if("first").alias("terms"))
    in_lang = Window.partitionBy("lang")
    sources = (named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
               .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                       F.coalesce(F.sum("total").over(in_lang), F.lit(0)).alias("lang_total"),
                       F.coalesce(F.sum("terms").over(in_lang), F.lit(0)).alias("terms"),
                       F.count("*").over(in_lang).alias("sources"))
               .withColumn("shards", F.ceil((F.col("terms") * F.col("sources") + 1) / _CELLS)).checkpoint())
    of_lang = sources.groupBy("lang").agg(F.max("shards").alias("of"))
    dealt = kept.join(of_lang, "lang").select("lang", F.pmod(F.xxhash64("term"), F.col("of")).alias("shard"), "source",
                                              "term", "occurrences")
    everywhere = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1)).alias("shard"),
                                "source", "total", "lang_total", "terms")
    found = (dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(_compare, _FOUND)
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How every source of the stored documents differs from the others of its language, and by which words."""
    return audit_sources(read_table(spark, root, "documents").select("text", "lang", "source"))
