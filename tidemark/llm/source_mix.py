"""Mix the documents of several sources to target weights, on a curriculum.

Each source gets a share of the words to train on and a schedule of how its
weight changes between the start and the end of training. A source's documents
form a stream, repeated as often as its target needs. The integral of the
schedule says how much of that stream training has used up at any time; its
inverse puts every document at the time when its turn comes. Sorting by that
position gives the training order.

Positions need each document's running word count within its source. A source
may hold a third of the corpus, so its documents are dealt to slots by hash:
word counts run over the slots first and within a slot after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
SLOTS = 1024
# Weight of a source at the end of training, relative to its weight at the start.
END_TO_START = (0.5, 1.0, 3.0)
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def _cycled(values: tuple, rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int")).cast("double")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """Target words per source, from columns ``source`` and ``source_size`` (one row per source).

    Sources take the weights in turn, ordered by code point with null last, and
    share all words by weight. A target stops at ``most_passes`` times the
    source's size; what is above is shared again by weight among the others,
    until none is above. That settles on one level: every source gets
    ``level * weight`` or its limit. Sources reach their limits in the order of
    limit per weight, so running sums in that order give the level. The table
    has one row per source, so these windows run over names, not documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(most_passes))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("rank", F.row_number().over(by_name) - 1)
            .withColumn("weight", _cycled(weights, F.col("rank")))
            .withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            # The first source that the level doesn't fill sets the level for itself and all after it.
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", "rank", "target"))


def position(used: Column, end_to_start: Column) -> Column:
    """When training has used up the part ``used`` (0 to 1) of a source's stream, as a time from 0 to 1.

    The weight runs linearly from 1 to ``end_to_start``, so the part used at
    time t is (t + (e - 1) t^2 / 2) / ((1 + e) / 2), here solved for t.
    """
    slope, total = end_to_start - 1, (end_to_start + 1) / 2
    return used * total * 2 / (1 + F.sqrt(F.greatest(F.lit(0.0), 1 + 2 * slope * total * used)))


def mix(docs: DataFrame, size: Column, order: Column, source_col: str = "source",
        weights: tuple[float, ...] = SOURCE_WEIGHTS, most_passes: int = MOST_PASSES,
        end_to_start: tuple[float, ...] = END_TO_START) -> DataFrame:
    """``docs`` as column ``row`` with ``size``, ``source_size``, ``target``, ``taken`` and ``passes``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included, and ``passes`` lists each time it is used: the ``position`` in
    training and the ``words`` taken then. Only a source's last document is cut,
    so every source meets its target to the word. Documents without words and
    those beyond their source's target have no passes. The order within a
    source follows ``order``, a hash of what tells documents apart, so reruns
    agree; documents that share a hash and a size may trade places.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                        size.alias("size"), order.alias("key"))
    slots = (sized.withColumn("slot", F.pmod(F.col("key"), F.lit(SLOTS)))
             .groupBy("source", "slot").agg(F.sum("size").alias("slot_size")))
    by_slot = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(by_slot), F.lit(0)))
    targets = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), weights, most_passes)
    plan = (starts.join(targets, starts["source"].eqNullSafe(targets["source"]))
            .select(starts["source"].alias("plan_source"), F.col("slot").alias("plan_slot"), "slot_start",
                    "source_size", "rank", "target"))
    within = Window.partitionBy("source", "slot").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("slot", F.pmod(F.col("key"), F.lit(SLOTS)))
              .withColumn("in_slot", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("slot") == F.col("plan_slot"))))
    start = F.col("slot_start") + F.col("in_slot")
    wanted = F.round("target").cast("bigint")

    def one_pass(k: Column) -> Column:
        begin = start + k * F.col("source_size")
        return F.struct(
            position(begin / F.greatest(wanted, F.lit(1)), _cycled(end_to_start, F.col("rank"))).alias("position"),
            F.greatest(F.lit(0), F.least(F.col("size"), wanted - begin)).cast("bigint").alias("words"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_passes - 1)), one_pass), lambda p: p["words"] > 0)
    return placed.withColumn("passes", passes).select(
        "row", "size", "source_size", "target",
        F.aggregate("passes", F.lit(0).cast("bigint"), lambda n, p: n + p["words"]).alias("taken"), "passes")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), count.cast("int")), "")


def training_order(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents as training reads them: repeated, cut and range-sorted by ``position``."""
    used = mix(docs, word_count(F.col(text_col)), F.xxhash64(text_col), **options).select("row", "size", F.explode("passes").alias("pass"))
    text = F.when(F.col("pass.words") < F.col("size"), first_words(F.col("row")[text_col], F.col("pass.words")))
    return (used.withColumn("row", F.col("row").withField(text_col, F.coalesce(text, F.col("row")[text_col])))
            .withColumn("position", F.col("pass.position")).withColumn("words", F.col("pass.words"))
            .select("row", "position", "words").orderBy("position"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document to mix the sources 5 : 2 : 1, in order of first use."""
    sizes = read_table(spark, root, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words"), F.xxhash64("doc_id").alias("spot"))
    return (mix(sizes, F.col("words"), F.col("spot"))
            .select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken",
                    F.get("passes", F.lit(0))["position"].alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
