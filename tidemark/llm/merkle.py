"""Fingerprint documents as Merkle trees, to test equality and locate edits.

A text's paragraphs are its lines. A section ends with a paragraph whose hash is a
multiple of sixteen, and a paragraph is cut into pieces before words that start with
certain letters. Both limits depend on the content next to them alone, so an
inserted word or line changes its own piece and section and no others. Every
paragraph and section has a hash, and the root is the hash of all sections:

* equal roots mean equal texts;
* where roots differ, comparing sections and then the paragraphs of those that
  differ leads to the edits;
* the pieces that two texts share say how alike they are.

The trees are built by SQL expressions, row by row. To compare each document
with the next one by id, rows are dealt to ranges of ids, and the first row of
each range also goes to the range before it, so no task sees the whole order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

SECTION = 16  # paragraphs, on average
# A piece ends before a word that starts with one of these letters (about every fifth word of European
# languages does), after a full stop of scripts without spaces, or at 200 characters.
_PIECES = r"(?s).{1,200}?(?:\s(?=[cdfmpCDFMP])|[\u3002\uFF01\uFF1F]|\z)|.{1,200}"
_RANGES_PER_PARTITION = 4
_BLOCK = 64  # range limits looked at together
_FIRST = -(1 << 63)


def merkle_tree(text: Column) -> Column:
    """The tree of a text (null: empty): root, sections (hash, first paragraph, size), paragraph and piece hashes."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    paragraphs = F.transform(lines, lambda line: F.xxhash64(line))
    pieces = F.flatten(F.transform(lines, lambda line: F.transform(
        F.regexp_extract_all(line, F.lit(_PIECES), F.lit(0)), lambda piece: F.hash(piece))))

    def with_ends(tree: Column) -> Column:
        size = F.size(tree["paragraphs"])
        ends = F.array_compact(F.transform(tree["paragraphs"], lambda h, k: F.when(
            (F.pmod(h, F.lit(SECTION)) == 0) | (k == size - 1), k + 1)))
        return F.struct(ends.alias("ends"), tree["paragraphs"].alias("paragraphs"), tree["pieces"].alias("pieces"))

    def with_sections(tree: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.slice(tree["ends"], F.lit(1), F.size(tree["ends"]) - 1))
        sections = F.zip_with(starts, tree["ends"], lambda a, b: F.struct(
            F.xxhash64(F.slice(tree["paragraphs"], a + 1, b - a)).alias("hash"), a.alias("start"), (b - a).alias("size")))
        return F.struct(sections.alias("sections"), tree["paragraphs"].alias("paragraphs"),
                        tree["pieces"].alias("pieces"))

    # One-element arrays let SQL name a value and use it twice without computing it again.
    tree = F.transform(F.array(F.struct(paragraphs.alias("paragraphs"), pieces.alias("pieces"))), with_ends)
    tree = F.transform(tree, with_sections)
    return F.transform(tree, lambda t: F.struct(
        F.md5(F.array_join(t["sections"]["hash"].cast("array<string>"), ",").cast("binary")).alias("root"),
        t["sections"].alias("sections"), t["paragraphs"].alias("paragraphs"), t["pieces"].alias("pieces")))[0]


def fingerprint(tree: Column) -> Column:
    """The tree as text: its root, then the hashes of its pieces."""
    return F.concat(tree["root"], F.lit(":"), F.array_join(F.transform(
        tree["pieces"], lambda p: F.lpad(F.hex(p.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """1 for equal trees, else the share of distinct pieces of the richer tree that both have."""
    most = F.greatest(F.size(F.array_distinct(left["pieces"])), F.size(F.array_distinct(right["pieces"])))
    shared = F.size(F.array_intersect(left["pieces"], right["pieces"]))
    return F.when(left["root"] == right["root"], F.lit(1.0)).otherwise(shared / F.greatest(most, F.lit(1)))


def first_change(left: Column, right: Column) -> Column:
    """Number of the first paragraph (from 0) in which two trees differ; null if they are equal."""
    def first_difference(a: Column, b: Column) -> Column:
        same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
        return F.array_position(same, False).cast("int") - 1

    section = first_difference(left["sections"]["hash"], right["sections"]["hash"])
    # Up to there the trees agree, so the section starts at the same paragraph in both.
    start = F.coalesce(F.get(left["sections"]["start"], section), F.get(right["sections"]["start"], section))
    most = F.greatest(*[F.coalesce(F.get(tree["sections"]["size"], section), F.lit(0)) for tree in (left, right)])
    inside = [F.slice(tree["paragraphs"], start + 1, most + 1) for tree in (left, right)]
    return F.when(left["root"] != right["root"], start + first_difference(*inside))


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Numbers (from 0) of the first tree's paragraphs that the second lacks, found in the sections that differ."""
    changed = F.array_except(left["sections"]["hash"], right["sections"]["hash"])
    sections = F.filter(left["sections"], lambda s: F.array_contains(changed, s["hash"]))
    return F.flatten(F.transform(sections, lambda s: F.filter(
        F.sequence(s["start"], s["start"] + s["size"] - 1),
        lambda k: ~F.array_contains(right["paragraphs"], F.get(left["paragraphs"], k)))))


def _range_of(place: Column, limits: list[int]) -> Column:
    """How many of the sorted limits are at most ``place``, by looking at one block of them."""
    def constant(values: list[int]) -> Column:
        return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")

    if not limits:
        return F.lit(0)
    block = F.size(F.filter(constant(limits[::_BLOCK]), lambda x: x <= place))
    start = F.greatest(block - 1, F.lit(0)) * _BLOCK
    return start + F.size(F.filter(F.slice(constant(limits), start + 1, F.lit(_BLOCK)), lambda x: x <= place))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``docs`` as column ``row`` with ``next``: ``columns`` of the row that follows by id; after the last, the first.

    Null ids come first. Rows with the same id follow one another by their hash.
    """
    place = F.coalesce(F.col(id_col).cast("bigint"), F.lit(_FIRST))
    ranges = _RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(k / ranges) for k in range(1, ranges)])
    least, limits = docs.select(place.alias("place")).agg(
        F.min("place"), F.percentile_approx("place", shares, F.lit(max(10_000, 20 * ranges)))).first()
    limits = sorted(set(limits or ()) - {least})  # each one is the lowest id of its range
    at = _range_of(F.col("place"), limits)
    spots = F.array(
        F.struct(F.col("range"), F.lit(0).alias("guest")),
        F.when((F.col("range") > 0) & F.array_contains(
            F.split(F.lit(",".join(map(str, limits))), ",").cast("array<bigint>") if limits
            else F.array().cast("array<bigint>"), F.col("place")),
            F.struct((F.col("range") - 1).alias("range"), F.lit(1).alias("guest"))),
        F.when(F.col("place") == F.lit(least), F.struct(F.lit(len(limits)).alias("range"), F.lit(2).alias("guest"))))
    dealt = (docs.select(F.struct("*").alias("row"), place.alias("place"))
             .withColumn("range", at)
             .select("row", "place", F.explode(F.array_compact(spots)).alias("spot"))
             .select("row", "place", F.col("spot.range").alias("range"), F.col("spot.guest").alias("guest"),
                     F.xxhash64(*[F.col("row")[c] for c in docs.columns]).alias("tie")))
    order = Window.partitionBy("range").orderBy("guest", "place", "tie")
    following = F.lead(F.struct(*[F.col("row")[c].alias(c) for c in columns])).over(order)
    return dealt.withColumn("next", following).where("guest = 0").select("row", "next")


def spliced(text: Column, following: Column) -> Column:
    """The text with its last half replaced by as many first characters of the next one."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint and how like it is to an edited version and to the next document."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("tree", merkle_tree(F.col("text"))), "doc_id", ["text", "tree"])
    pairs = pairs.select(F.col("row.doc_id").alias("doc_id"), F.length("row.text").cast("bigint").alias("n_chars"),
                         F.col("row.tree").alias("tree"), F.col("next.tree").alias("next_tree"),
                         spliced(F.col("row.text"), F.col("next.text")).alias("edited"))
    pairs = pairs.withColumn("edited_tree", merkle_tree(F.col("edited")))
    return pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("tree")).alias("fingerprint"), fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
        first_change(F.col("tree"), F.col("edited_tree")).alias("first_edited_paragraph"))
