"""An edit changes its own branch of a document's tree only."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.llm import merkle

WORDS = "the committee described plans for many small parks and promised more money before winter came".split()


def _compared(spark, left, right):
    trees = [merkle.merkle_tree(F.col(c)) for c in "ab"]
    return spark.createDataFrame([(left, right)], "a string, b string").select(
        merkle.likeness(*trees).alias("near"), merkle.first_change(*trees).alias("first"),
        merkle.changed_paragraphs(*trees).alias("changed"), F.size(F.array_except(
            trees[0]["sections"]["hash"], trees[1]["sections"]["hash"])).alias("sections"),
        F.size(trees[0]["sections"]).alias("all_sections")).first()


def test_a_word_inserted_early_in_a_long_line(spark):
    line = " ".join(f"{WORDS[k * 7 % 15]}{k}" for k in range(400))
    row = _compared(spark, line, "Now " + line)
    assert row.near > 0.9 and row.first == 0 and row.changed == [0]


def test_inserted_and_changed_lines_are_all_located(spark):
    lines = [f"{WORDS[k % 15]} line {k}" for k in range(600)]
    edited = [*lines[:3], "inserted", *lines[3:200], "changed", *lines[201:500], *lines[502:]]
    row = _compared(spark, "\n".join(lines), "\n".join(edited))
    assert row.first == 3 and row.changed == [200, 500, 501]
    assert row.sections <= 4 < 20 < row.all_sections
    same = _compared(spark, "\n".join(lines), "\n".join(lines))
    assert (same.near, same.first, same.changed, same.sections) == (1.0, None, [], 0)


def test_pieces_lose_no_text(spark):
    texts = ["", "x", " ", "a\r", "a cat  dog", "é" * 450, "一二。三四！五", "no break" * 60 + " mat", "tab\tpart x"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.array_join(F.regexp_extract_all("t", F.lit(merkle._PIECES), F.lit(0)), "").alias("joined"))
    assert all(r.t == r.joined for r in found.collect())
