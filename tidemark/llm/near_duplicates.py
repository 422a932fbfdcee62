"""Group documents that are near-copies of each other.

A text is the set of its five-word shingles, each weighted by how often the text
has it and how few other documents do (TF-IDF). Two texts are near-copies if
their weighted Jaccard similarity is at least 0.8.

* Improved consistent weighted sampling draws 56 shingles from each text so that
  two texts agree in a draw with exactly that probability.
* Draws are banded by fours. Texts that share a band are candidates.
* Candidates are verified by their real similarity. First, each band's text with
  most candidates is compared with the rest of the band, which joins most copies.
  Where a band still has several groups, every two of its texts from different
  groups are compared, block by block.
* Verified links are contracted to groups by star operations, in a number of
  rounds that grows with the logarithm of the longest chain.

Exact copies are one node throughout, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bucket_counts import bucket_counts
from tidemark.llm.text import mixed, shingle_hashes, texts, words
from tidemark.session import checkpoint_root
from tidemark.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
_BANDS, _DRAWS = 14, 4  # bands, and draws in each
_BUCKETS = 1 << 20
_BLOCK = 128  # texts of one band that are compared at once with as many others

_rng = np.random.default_rng(20)
_TABLE = 1 << 14
_R = _rng.gamma(2, 1, _TABLE).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, _TABLE)).astype(np.float32)
_BETA = _rng.random(_TABLE, np.float32)
_FACTORS = _rng.integers(0, 1 << 63, _BANDS * _DRAWS, np.uint64) | np.uint64(1)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _count(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add for each bucket how many texts have its shingles, and behind them how many texts there are."""
    for text in texts(batch.column(0)):
        counts[np.unique(_bucket(shingle_hashes(words(text), SHINGLE)))] += 1
        counts[_BUCKETS] += 1


def shingle_idf(docs: DataFrame, text_col: str) -> np.ndarray:
    """Inverse document frequency per bucket of shingles, counted over all documents.

    Rare shingles share buckets, which puts a ceiling on their weight at any
    corpus size; those of boilerplate stand out and weigh less.
    """
    counts = bucket_counts(docs.select(text_col), _count, _BUCKETS + 64)
    return np.log1p(counts[_BUCKETS] / np.maximum(counts[:_BUCKETS], 1)).astype(np.float32)


def weighted_shingles(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct shingles in order of their hash, and their TF-IDF weights."""
    shingles, counts = np.unique(shingle_hashes(words(text), SHINGLE), return_counts=True)
    return shingles, counts.astype(np.float32) * idf[_bucket(shingles)]


def similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: shared weight by total weight; 1 for two texts without words."""
    _, a, b = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(left[1][a], right[1][b]).sum(dtype=np.float64))
    total = float(left[1].sum(dtype=np.float64) + right[1].sum(dtype=np.float64)) - shared
    return shared / total if total else 1.0


def draws(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The text's consistent weighted samples, one 64-bit value each."""
    log_weights, found = np.log(weights), []
    step = max(1, (1 << 18) // len(shingles))
    with np.errstate(over="ignore"):
        for k in range(0, len(_FACTORS), step):
            spot = ((shingles * _FACTORS[k:k + step, None]) >> np.uint64(50)).astype(np.int32)
            r, beta = _R[spot], _BETA[spot]
            t = np.floor(log_weights / r + beta)
            best = (_LOG_C[spot] - r * (t - beta) - r).argmin(1)
            level = t[np.arange(len(best)), best].astype(np.int64).astype(np.uint64)
            found.append(mixed(shingles[best] + mixed(level)))
    return np.concatenate(found)


def bands(text: bytes, idf: np.ndarray) -> list[int]:
    """One key for each band of draws; a text without words has none."""
    shingles, weights = weighted_shingles(text, idf)
    if not len(shingles):
        return []
    keys = np.arange(_BANDS, dtype=np.uint64)
    for column in draws(shingles, weights).reshape(_BANDS, _DRAWS).T:
        keys = mixed(keys + column)
    return keys.astype(np.int64).tolist()


def _bander(idf: Broadcast):
    def banded(column: pa.Array) -> pa.Array:
        return pa.array([bands(text, idf.value) for text in texts(column)], pa.list_(pa.int64()))
    return banded


def _comparer(idf: Broadcast):
    def compared(left: pa.Array, right: pa.Array) -> pa.Array:
        last, known, found = None, None, []
        for a, b in zip(texts(left), texts(right)):
            if b != last:  # rows with the same right text follow one another
                last, known = b, weighted_shingles(b, idf.value)
            found.append(similarity(weighted_shingles(a, idf.value), known))
        return pa.array(found, pa.float64())
    return compared


def _band_members(nodes: DataFrame) -> DataFrame:
    """Every text in each band that it shares, with its number of candidates (``near``)."""
    keyed = nodes.select("node", F.explode(F.array_distinct("bands")).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    members = keyed.join(shared, "key").checkpoint()
    return members.join(members.groupBy("node").agg(F.sum("texts").alias("near")), "node").select("key", "node", "near")


def new_links(bodies: list[bytes], labels: np.ndarray, sides: np.ndarray, idf: np.ndarray,
              least: float) -> list[tuple[int, int]]:
    """Near-copies among the texts that join different groups (``labels``), by position.

    Texts of the two ``sides`` are compared with each other; if there is one side
    only, all are. Two texts that are in one group by then are not compared.
    """
    found, labels = [], labels.copy()
    shingles, weights = zip(*(weighted_shingles(text, idf) for text in bodies))
    starts = np.cumsum([0, *map(len, shingles[:-1])])
    distinct, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    totals, flat = np.array([w.sum(dtype=np.float64) for w in weights]), np.concatenate(weights)
    one_side, own = (sides == sides[0]).all(), np.zeros(len(distinct), np.float32)
    for k, start in enumerate(starts):
        wanted = labels != labels[k]
        wanted[:k + 1] = False
        if not one_side:
            wanted &= sides != sides[k]
        if not wanted.any():
            continue
        mine = codes[start:start + len(weights[k])]
        own[mine] = weights[k]
        shared = np.add.reduceat(np.minimum(own[codes], flat), starts, dtype=np.float64)
        own[mine] = 0
        for other in np.flatnonzero(wanted & (shared >= least * (totals + totals[k] - shared))).tolist():
            if labels[other] != labels[k]:
                found.append((k, other))
                labels[labels == labels[other]] = labels[k]
    return found


def _linker(idf: Broadcast, least: float):
    def link(table: pa.Table) -> pa.Table:
        nodes, side = table.column("node").combine_chunks(), table.column("block").to_numpy()
        labels = table.column("group").combine_chunks().dictionary_encode().indices.to_numpy()
        found = new_links(list(texts(table.column("text").combine_chunks())), labels, side, idf.value, least)
        return pa.table({name: nodes.take(pa.array([pair[k] for pair in found], pa.int64()))
                         for k, name in enumerate("ab")})
    return link


def _links_between_groups(members: DataFrame, placed: DataFrame, held: DataFrame, idf: Broadcast,
                          least: float) -> DataFrame:
    """Links (a, b) that join groups within a band, after all its texts from different groups are compared."""
    members = (members.select("key", "node").join(placed, "node", "left")
               .withColumn("group", F.coalesce("group", "node")).checkpoint())
    several = (members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                          F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
               .where("low != high").select("key", "blocks"))
    # A large band is cut into blocks by hash; each pair of blocks is a task of its own.
    blocks = (members.join(several, "key").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .select("key", "node", "group", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")))
    return (blocks.join(held, "node")
            .select("key", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"),
                    "node", "group", "block", "text")
            .groupBy("key", "one", "two").applyInArrow(_linker(idf, least), "a binary, b binary"))


def groups(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): each linked node with the lowest node of its component.

    Every node hands its lowest neighbour to the larger ones (large star), then
    to the smaller ones (small star), until only stars around the lowest remain.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        edges = (small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("group"))
        before = state


def _text_id(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def near_duplicate_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                          least: float = SIMILARITY) -> DataFrame:
    """One row per distinct text: its digest (``node``), lowest ``id``, and its group's lowest id and digest.

    The group is named by ``first_id`` and ``first_node``; ``links`` counts the
    verified links that the text has. Null and empty texts are copies of one
    another. Null ids come after all others; a group has one only if it has no
    other.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    idf = spark.sparkContext.broadcast(shingle_idf(docs, text_col))
    banded, compared = F.arrow_udf(_bander(idf), "array<bigint>"), F.arrow_udf(_comparer(idf), "double")
    keyed = docs.select(_text_id(F.col(text_col)).alias("node"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    nodes = (keyed.select("node", "id", banded("text").alias("bands"))
             .groupBy("node").agg(F.min("id").alias("id"), F.first("bands").alias("bands")).checkpoint())
    members = _band_members(nodes).checkpoint()
    # Only texts with candidates are needed again, each once: its row with the lowest id.
    wanted = members.select("node").distinct().join(nodes, "node").select(
        F.col("node").alias("own"), F.col("id").alias("own_id"))
    held = (keyed.join(wanted, (F.col("node") == F.col("own")) & F.col("id").eqNullSafe(F.col("own_id")))
            .select("node", "text").dropDuplicates(["node"]).checkpoint())
    first = members.groupBy("key").agg(F.max(F.struct("near", "node")).alias("first")).select(
        "key", F.col("first.node").alias("first"))
    pairs = members.join(first, "key").where("node != first").select(
        F.greatest("node", "first").alias("node"), F.least("node", "first").alias("first")).distinct()
    left = held.select("node", F.col("text").alias("left"))
    right = held.select(F.col("node").alias("first"), F.col("text").alias("right"))
    links = (pairs.join(left, "node").join(right, "first")
             .select(F.col("node").alias("a"), F.col("first").alias("b"), compared("left", "right").alias("similarity"))
             .where(F.col("similarity") >= least).select("a", "b").checkpoint())
    more = _links_between_groups(members, groups(links), held, idf, least)
    links = links.union(more).distinct().checkpoint()
    ends = links.select(F.col("a").alias("node")).union(links.select(F.col("b").alias("node")))
    placed = (nodes.select("node", "id").join(groups(links), "node", "left")
              .join(ends.groupBy("node").agg(F.count("*").alias("links")), "node", "left")
              .withColumn("group", F.coalesce("group", "node")).checkpoint())
    named = placed.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first"))
    return placed.join(named, "group").select(
        "node", "id", F.col("first.id").alias("first_id"), F.col("first.node").alias("first_node"),
        F.coalesce("links", F.lit(0)).alias("links"))


def one_of_each(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the lowest id."""
    first = near_duplicate_groups(docs, text_col, id_col, least).where("node = first_node").select(
        F.col("node").alias("kept"), F.col("id").alias("kept_id"))
    rows = docs.select(F.struct("*").alias("row"), _text_id(F.col(text_col)).alias("node"), F.col(id_col).alias("id"))
    # Joined by digest and id, so that copies of one text spread over all tasks.
    return (rows.join(first, (F.col("node") == F.col("kept")) & F.col("id").eqNullSafe(F.col("kept_id")))
            .dropDuplicates(["node", "id"]).select("row.*"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, named by its lowest doc_id, and the text's number of links."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = near_duplicate_groups(docs).select("node", "first_id", "links")
    return (docs.select("doc_id", _text_id(F.col("text")).alias("node")).join(found, "node")
            .select("doc_id", F.col("first_id").alias("class_id"), "links"))
