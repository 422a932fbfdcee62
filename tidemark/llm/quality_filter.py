"""Keep documents that read like labelled good text, by importance resampling.

Two generative models of hashed n-grams are fitted: one on a sample of target
documents, one on the whole raw corpus. A document's log importance weight is
the sum of its n-grams' log ratios between the models. Documents are then
sampled without replacement by the Gumbel top-k trick: the k largest sums of
log weight and Gumbel noise win.

The n-grams are words, pairs of neighbouring words, runs of punctuation, and one more
for a word that repeats the word before it. Pairs tell text in good order from the
same words scrambled. An n-gram counts only if its numbers in the two models differ
by more than chance explains, which leaves out most pairs of a small corpus.

k defaults to the number of documents whose log weight is at least
``LEAST_LOG_WEIGHT``, that is, those the target model explains about as well as
the raw one does. So the share that goes follows the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bucket_counts import bucket_counts
from tidemark.llm.text import FOLD, mixed, texts, word_hashes
from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

TARGET_ROWS = 50_000
TEMPERATURE = 0.05
LEAST_LOG_WEIGHT = -2.0
_SINGLES, _PAIRS = 1 << 20, 1 << 18  # buckets of single words and marks, and of pairs behind them
_BUCKETS = _SINGLES + _PAIRS
_MARKS = bytes(b if 0x20 < b < 0x7F and FOLD[b] == 0x20 else 0x20 for b in range(256))
_MARK, _REPEAT = np.uint64(1 << 40), np.uint64(1 << 41)
_SMOOTHING = 0.5  # added to each n-gram's count in the target, seen and expected
# How far an n-gram's numbers must be apart to count. Copies of a text bring all their pairs at once, many times over,
# so pairs need more than chance alone explains.
_STANDARD_ERRORS, _PAIR_STANDARD_ERRORS = 4.0, 50.0


def ngram_buckets(text: bytes) -> np.ndarray:
    """The bucket of each of a text's n-grams, in no particular order."""
    codes = word_hashes(text.translate(FOLD).split()).astype(np.uint64)
    marks = word_hashes(text.translate(_MARKS).split()).astype(np.uint64) + _MARK
    repeats = np.full(np.count_nonzero(codes[1:] == codes[:-1]), _REPEAT)
    with np.errstate(over="ignore"):
        pairs = mixed(mixed(codes[:-1]) + codes[1:])
    singles = mixed(np.concatenate([codes, marks, repeats]))
    return np.concatenate([singles & np.uint64(_SINGLES - 1), (pairs & np.uint64(_PAIRS - 1)) + np.uint64(_SINGLES)]).astype(np.int64)


def _count(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add a batch's n-grams to the raw counts, and those of target texts to the target counts behind them."""
    for text, wanted in zip(texts(batch.column(0)), batch.column(1).to_pylist()):
        buckets, found = np.unique(ngram_buckets(text), return_counts=True)
        counts[buckets] += found
        if wanted:
            counts[buckets + _BUCKETS] += found


def log_weight(text: bytes, in_target: bool, raw: np.ndarray, target: np.ndarray, shares: np.ndarray) -> float:
    """Log ratio of the text's probabilities under the target and the raw model.

    The text's own n-grams are taken out of the counts first; else a word that
    only this text has would speak against it, or for it if it is a target.
    ``shares`` is the target's part of all n-grams, of single ones and of pairs.
    """
    buckets, counts = np.unique(ngram_buckets(text), return_counts=True)
    seen = target[buckets] - counts * in_target
    is_pair = (buckets >= _SINGLES).astype(int)
    expected = (raw[buckets] - counts) * shares[is_pair]
    errors = np.array([_STANDARD_ERRORS, _PAIR_STANDARD_ERRORS])[is_pair]
    telling = (seen - expected) ** 2 > errors ** 2 * (expected + 1)
    return float((counts * telling) @ np.log((seen + _SMOOTHING) / (expected + _SMOOTHING)))


def _scorer(models: Broadcast):
    def scored(column: pa.Array, is_target: pa.Array) -> pa.Array:
        return pa.array([log_weight(text, bool(wanted), *models.value)
                         for text, wanted in zip(texts(column), is_target.to_pylist())], pa.float64())
    return scored


def resample(docs: DataFrame, is_target: Column, text_col: str = "text", rows: int | None = None,
             temperature: float = TEMPERATURE, seed: int = 7) -> DataFrame:
    """The sampled documents as column ``row`` (a struct of all columns) with their ``log_weight``.

    ``is_target`` marks the documents to imitate. ``temperature`` scales the
    Gumbel noise: 1 samples in proportion to the importance weights, and values
    near 0 take the k best almost without chance. The noise depends on the text
    and the seed alone, so reruns agree and equal texts share their fate: a
    tie at the threshold stays whole. The sample holds ``rows`` documents to
    within a millionth of the corpus. A null or empty text has weight 1 and
    counts as target-like.
    """
    raw, target = bucket_counts(docs.select(text_col, is_target), _count, 2 * _BUCKETS).reshape(2, -1)
    totals = [np.add.reduceat(counts, [0, _SINGLES]) for counts in (target, raw)]
    shares = totals[0] / np.maximum(totals[1], 1)
    models = docs.sparkSession.sparkContext.broadcast((raw.astype(np.float32), target.astype(np.float32), shares))
    score = F.arrow_udf(_scorer(models), "double").asNondeterministic()  # else the filter on it runs it twice
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("row")[text_col], F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    scored = (docs.select(F.struct("*").alias("row"), is_target.alias("is_target"))
              .select("row", score(F.col("row")[text_col], "is_target").alias("log_weight"))
              .withColumn("key", F.col("log_weight") - F.lit(temperature) * F.log(-F.log(uniform))))
    # Only keys are stored and texts are scored twice, since storing the texts beside them would take more disk than the input.
    checkpoint_root(docs.sparkSession)
    keys = scored.select("key", "log_weight").checkpoint()
    total, alike = keys.agg(F.count("*"), F.count_if(F.col("log_weight") >= LEAST_LOG_WEIGHT)).first()
    wanted = alike if rows is None else min(rows, total)
    if not wanted:
        return scored.where(F.lit(False)).drop("key")
    if wanted == total:
        return scored.drop("key")
    lowest = keys.agg(F.percentile_approx("key", F.lit(1 - wanted / total), F.lit(1_000_000))).first()[0]
    return scored.where(F.col("key") > lowest).drop("key")


def target_ids(labels: DataFrame, rows: int = TARGET_ROWS) -> DataFrame:
    """Ids of at most about ``rows`` documents labelled good and not toxic, picked by hash of the id."""
    good = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id").distinct()
    share = F.lit(min(1.0, rows / max(1, good.count())) * 2.0 ** 32)
    return good.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 32) < share)


def good_documents(docs: DataFrame, labels: DataFrame, target_rows: int = TARGET_ROWS, **options) -> DataFrame:
    """Resample ``docs`` towards those labelled good; ``labels`` has doc_id, quality and toxic.

    The target model is fitted on a bounded sample of the labelled documents,
    whose ids (8 bytes each) are sent to every task. Documents without a label
    or an id are judged by their text like all others.
    """
    wanted = [row.doc_id for row in target_ids(labels, target_rows).where("doc_id IS NOT NULL").collect()]
    ids = docs.sparkSession.createDataFrame([(i,) for i in wanted], "target_id bigint")
    marked = (docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "text")
              .join(F.broadcast(ids), F.col("id") == F.col("target_id"), "left")
              .select("row", "text", F.col("target_id").isNotNull().alias("is_target")))
    return resample(marked, F.col("is_target"), **options).select(
        F.col("row.row").alias("row"), "log_weight")


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """The documents that pass the quality filter, with their log importance weight."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return good_documents(docs, read_table(spark, root, "labels")).select("row.doc_id", "log_weight")
