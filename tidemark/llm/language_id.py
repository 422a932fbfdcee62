"""Tell a document's language by the nearest centroid of its character n-grams.

A text becomes a vector of its hashed byte trigrams, weighted by TF-IDF and
scaled to length one. Each language has several centroids, found by clustering
its labelled documents, so that a language with distinct registers isn't
averaged into one that fits none. The language of the centroid with the highest
cosine wins; a text further from it than almost all of the centroid's own
documents is marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bucket_counts import bucket_counts
from tidemark.llm.text import FOLD, texts
from tidemark.sources.tables import read_table

ROWS_PER_LANGUAGE = 500
CENTROIDS = 4
UNKNOWN = "und"
_BUCKETS = 1 << 12
_BLANK_DIGITS = bytes.maketrans(b"0123456789", b" " * 10)
_FOUND = "struct<lang:string,score:double,rejected:boolean>"
_FOUND_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="ignore")))


def trigram_counts(text: bytes) -> np.ndarray:
    """How often each bucket of byte trigrams occurs; anything but letters counts as one kind of space."""
    data = np.frombuffer(b" " + text.translate(FOLD).translate(_BLANK_DIGITS) + b" ", np.uint8).astype(np.uint32)
    code = data[:-2] * np.uint32(0x01000193) + data[1:-1] * np.uint32(0x0001003F) + data[2:]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
    return np.bincount(code, minlength=_BUCKETS)


def vector(text: bytes, idf: np.ndarray) -> np.ndarray:
    """The text's TF-IDF vector of length one."""
    values = np.log1p(trigram_counts(text)) * idf
    return (values / max(np.linalg.norm(values), 1e-12)).astype(np.float32)


def _count(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add for each bucket how many texts have it, and behind them how many texts there are."""
    for text in texts(batch.column(0)):
        counts[:_BUCKETS] += trigram_counts(text) > 0
        counts[_BUCKETS] += 1


def _fit_idf(labelled: DataFrame) -> np.ndarray:
    """Inverse document frequency of each trigram bucket over all labelled rows."""
    counts = bucket_counts(labelled.select("text"), _count, 2 * _BUCKETS)
    return np.log((1 + counts[_BUCKETS]) / (1 + counts[:_BUCKETS])) + 0.1


def clustered(vectors: np.ndarray, count: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length one and, for each, a low percentile of its members' cosines."""
    chosen = [0]
    for _ in range(min(count, len(vectors)) - 1):  # next comes the row furthest from those chosen
        chosen.append(int((vectors @ vectors[chosen].T).max(1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.array([vectors[nearest == k].sum(0) if (nearest == k).any() else centroids[k]
                         for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    cosines = vectors @ centroids.T
    nearest, best = cosines.argmax(1), cosines.max(1)
    return centroids, np.array([np.percentile(best[nearest == k], 1) / 2 if (nearest == k).any() else 1.0
                                for k in range(len(centroids))])


def _clusterer(idf: Broadcast, count: int):
    def cluster(table: pa.Table) -> pa.Table:
        vectors = np.array([vector(text, idf.value) for text in texts(table.column("text").combine_chunks())])
        centroids, floors = clustered(vectors, count)
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(centroids), pa.string()),
                         "centroid": pa.array([c.astype(np.float32).tobytes() for c in centroids], pa.binary()),
                         "floor": pa.array(floors, pa.float64())})
    return cluster


def _predictor(model: Broadcast):
    def predict(column: pa.Array) -> pa.Array:
        idf, langs, centroids, floors = model.value
        rows = []
        for text in texts(column):
            if not langs or not has_letter(text):
                rows.append({"lang": UNKNOWN, "score": 0.0, "rejected": True})
                continue
            cosines = centroids @ vector(text, idf)
            best = int(cosines.argmax())
            score = float(np.clip(cosines[best], 0, 1))
            rows.append({"lang": langs[best], "score": score, "rejected": bool(score < floors[best])})
        return pa.array(rows, _FOUND_ARROW)
    return predict


def identify_language(docs: DataFrame, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                      rows_per_language: int = ROWS_PER_LANGUAGE, centroids: int = CENTROIDS) -> DataFrame:
    """``docs`` as column ``row`` and ``found``: language, cosine with the nearest centroid, rejected or not.

    Trigram weights come from all labelled rows; centroids from about
    ``rows_per_language`` distinct texts of each language, picked by hash, which
    bounds what one task clusters. A text that is null or has no letter, and any
    text when nothing is labelled, is ``und`` with score 0. Ties go to the
    language first in alphabetical order.
    """
    sc = docs.sparkSession.sparkContext
    labelled = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
                .where("text IS NOT NULL AND lang IS NOT NULL"))
    idf = sc.broadcast(_fit_idf(labelled))
    digest = F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest")
    sizes = labelled.select("lang", digest).distinct().groupBy("lang").agg(F.count("*").alias("rows"))
    spot = F.shiftrightunsigned(F.xxhash64("text", F.lit(1)), 32) / F.lit(2.0 ** 32)
    sample = (labelled.join(F.broadcast(sizes), "lang").where(spot < F.lit(rows_per_language) / F.col("rows"))
              .select("lang", "text", digest).dropDuplicates(["lang", "digest"]).select("lang", "text"))
    model = sorted(sample.groupBy("lang").applyInArrow(_clusterer(idf, centroids),
                                                       "lang string, centroid binary, floor double").collect())
    known = sc.broadcast((idf.value, [row.lang for row in model],
                          np.array([np.frombuffer(row.centroid, np.float32) for row in model]),
                          [row.floor for row in model]))
    predict = F.arrow_udf(_predictor(known), _FOUND)
    return docs.select(F.struct("*").alias("row")).select("row", predict(F.col("row")[text_col]).alias("found"))


def held_out(doc_id: Column) -> Column:
    """True for the fixed quarter of documents that never train a model; a null id trains."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out(F.col("doc_id"))))
    return found.select(F.col("row.doc_id").alias("doc_id"), held_out(F.col("row.doc_id")).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                        F.col("found.rejected").alias("rejected"))
