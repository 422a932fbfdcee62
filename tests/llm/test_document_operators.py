"""The language-model operators on small tables with nulls, repeated rows, ties and clashing column names."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (benchmark_overlap, credential_spans, html_text, language_id, line_dedup, merkle,
                          near_duplicates, quality_filter, repeated_passages, source_mix)

# All texts here are made up for the tests; so are the credentials in them.
SCHEMA = "doc_id bigint, text string, source string, node string, row int"
PASSAGE = " ".join(f"shared{k}" for k in range(60))
LONG = " ".join(f"word{k}" for k in range(30_000))


def table(spark, rows):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, text, source, "x", 1) for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    return table(spark, [(1, None, "a"), (2, "", None), (3, "one line", "b"), (3, "one line", "b"), (None, "no id", "b"),
                         (5, f"start {PASSAGE} end of five", "a"), (6, f"six has {PASSAGE} too", None), (7, LONG, "c")])


@pytest.fixture(scope="module")
def no_docs(spark):
    return table(spark, [])


def test_shared_lines_go_from_every_document(spark):
    texts = ["Menu \nalone", " menu\nother\n\n", "MENU\nmenu\nlast", None]
    docs = table(spark, [(k, t, "s") for k, t in enumerate(texts)])
    rows = {r["row"].doc_id: r.kept for r in line_dedup.drop_shared_lines(docs, min_documents=3).collect()}
    assert [(rows[k].text, rows[k].n_lines, rows[k].n_dropped) for k in range(4)] == [
        ("alone", 2, 1), ("other\n\n", 4, 1), ("last", 3, 2), ("", 1, 0)]
    first = line_dedup.drop_shared_lines(docs, min_documents=3, first_by="doc_id")
    assert {r["row"].doc_id: r.kept.text for r in first.collect()}[0] == "Menu \nalone"


def test_near_copies_form_one_group(spark):
    base = [f"w{k}" for k in range(300)]
    near = base[:100] + ["changed"] + base[101:]
    docs = table(spark, [(4, " ".join(base), "a"), (2, " ".join(near), "a"), (9, " ".join(base), "b"), (9, " ".join(base), "b"),
                         (7, "something else entirely", "a"), (None, None, "a"), (1, "", "a")])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter(r.first_id for r in rows) == {2: 2, 7: 1, 1: 1}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 7]


def test_copies_edited_apart_join_their_original(spark):
    base = [f"w{k}" for k in range(300)]
    # Each copy is near the original, which has the highest id, but not near the other copies.
    copies = [[f"c{n}" if k % 150 == 7 * n else w for k, w in enumerate(base)] for n in range(20)]
    docs = table(spark, [(n, " ".join(t), "a") for n, t in enumerate([*copies, base])])
    assert {r.first_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {0}


def test_blocks_link_all_groups():
    base = [f"w{k}" for k in range(300)]
    chain = [" ".join([f"new{k}" for k in range(15 * n)] + base[15 * n:]).encode() for n in range(6)]
    idf = np.ones(1 << 20, np.float32)
    for sides in ([0] * 6, [0, 1] * 3):
        assert near_duplicates.new_links(chain, np.arange(6), np.array(sides), idf, 0.85) == [(k, k + 1) for k in range(5)]
    assert near_duplicates.new_links(chain, np.array([0, 0, 0, 1, 1, 1]), np.zeros(6), idf, 0.85) == [(2, 3)]


def test_passages_are_found_in_all_and_kept_in_the_first(spark, odd_docs):
    found = {r["row"].doc_id: r.found for r in repeated_passages.find_repeated_passages(odd_docs).collect()}
    assert [len(found[k].passages) for k in (1, 2, 3, 5, 6, 7)] == [0, 0, 0, 1, 1, 0]
    assert found[6].passages[0].first_in == "5" and "shared30" in found[5].text and "shared30" not in found[6].text


def test_text_after_a_shared_passage_stays_in_its_own_first_document(spark):
    longer = " ".join(f"further{k}" for k in range(90))
    docs = table(spark, [(3, PASSAGE, "a"), (5, f"{PASSAGE} {longer}", "a"), (12, f"{PASSAGE} {longer}", "a")])
    found = {r["row"].doc_id: r.found for r in repeated_passages.find_repeated_passages(docs).collect()}
    assert found[3].text == PASSAGE and "further50" in found[5].text and "shared30" not in found[5].text
    assert [p.first_in for p in found[12].passages] == ["3", "5"] and "further50" not in found[12].text


def test_benchmark_passages(spark, odd_docs):
    items = spark.createDataFrame([("8", PASSAGE), ("10", "no id"), ("11", None), (None, "one")], "item_id string, text string")
    for limit in (1_000_000, 5):  # in one pass, and in several
        found = {r["row"].doc_id: r.found for r in
                 benchmark_overlap.find_benchmark_text(odd_docs, items, words_per_pass=limit).collect()}
        assert found[5]["items"] == ["8"] and [tuple(r) for r in found[5].runs] == [(1, 60)]
        assert found[None]["items"] == ["10"] and found[3]["items"] == [] and len(found[3].runs) == 1
        assert found[1].n_words == 0 and found[7].n_words == 30_000
    assert sorted(r.doc_id for r in benchmark_overlap.without_benchmark_text(odd_docs, items).collect()) == [1, 2, 7]


def test_credentials_match_a_plain_search(spark):
    made_up = ["é token = 'abcdefghijkl' AKIA" + "A1" * 8, "password: short secret=0123456789abcdef0", None, "",
               "token=secret: abcdefghijklmnop", "Api_Key:" + "f" * 20 + "=", "x" + "9af" * 9]
    docs = table(spark, [(k, t, f"s{k}") for k, t in enumerate(made_up)])
    found = {r["row"].doc_id: r.found for r in credential_spans.find_credentials(docs, "doc_id", "source").collect()}
    patterns = [(r"""(?a)((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
                (r"AKIA[A-Z0-9]+", 0, 18), (r"[0-9a-f]+", 0, 16)]
    for k, text in enumerate(made_up):
        want = sorted((m.start(), kind, m.end()) for kind, (p, group, least) in enumerate(patterns)
                      for m in re.finditer(p, text or "") if len(m[group]) >= least)
        assert [(s.start, s.kind, s.end) for s in found[k] if s.kind < 3] == want


def test_copied_examples_differ_from_live_tokens(spark):
    docs = table(spark, [(1, "use Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9 here", "a"), (2, "use Zx9Zx9Zx9Zx9Zx9Zx9Zx9Zx9 here", "b"),
                         (3, "key Qw7Qw7Qw7Qw7Qw7Qw7Qw7Qw7", "a")])
    found = {r["row"].doc_id: len(r.found) for r in credential_spans.find_credentials(docs, "doc_id", "source").collect()}
    assert found == {1: 0, 2: 0, 3: 1}


def test_mix_meets_its_targets(spark, odd_docs):
    docs = table(spark, [(k, " ".join(["w"] * (k % 7)), "abc"[k % 3] if k % 4 else None) for k in range(200)])
    rows = source_mix.mix(docs, source_mix.word_count(F.col("text")), F.xxhash64("doc_id")).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r["row"].source] += r.size
        taken[r["row"].source] += r.taken
        target[r["row"].source] = r.target
        assert r.taken <= 3 * r.size and all(0 <= p.position <= 1 for p in r.passes)
    want, weights, total = {}, dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), sum(sizes.values())
    while True:  # share, stop at the limits, share the rest again
        free = {s: w for s, w in weights.items() if s not in want}
        rest = total - sum(want.values())
        over = {s: 3 * sizes[s] for s, w in free.items() if rest * w / sum(free.values()) > 3 * sizes[s]}
        if not over:
            want |= {s: rest * w / sum(free.values()) for s, w in free.items()}
            break
        want |= over
    assert target == pytest.approx(want) and all(abs(taken[s] - want[s]) <= 1 for s in want)
    order = source_mix.training_order(odd_docs)
    assert all(len((r["row"].text or "").split()) == r.words for r in order.collect())


def test_fingerprints_of_neighbours(spark):
    texts = {3: "a\nb" * 40, 5: None, 8: "ünï" * 50, 9: "x", 12: "x"}
    docs = table(spark, [(k, t, "s") for k, t in texts.items()])
    pairs = merkle.with_next(docs, "doc_id", ["doc_id"])
    assert {r["row"].doc_id: r.next.doc_id for r in pairs.collect()} == {3: 5, 5: 8, 8: 9, 9: 12, 12: 3}
    trees = docs.withColumn("tree", merkle.merkle_tree(F.col("text")))
    roots = {r.doc_id: r.tree.root for r in trees.collect()}
    assert roots[9] == roots[12] and len(set(roots.values())) == 4
    lines = [f"line {k}" for k in range(40)]
    edited = lines[:21] + ["new"] + lines[22:]
    row = spark.createDataFrame([("\n".join(lines), "\n".join(edited))], "a string, b string").select(
        merkle.first_change(merkle.merkle_tree(F.col("a")), merkle.merkle_tree(F.col("b"))).alias("at"),
        merkle.likeness(merkle.merkle_tree(F.col("a")), merkle.merkle_tree(F.col("b"))).alias("near")).first()
    assert (row.at, row.near) == (21, 39 / 40)


def test_held_out_languages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = language_id.document_languages(spark, root).where("held_out")
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    assert found.join(known, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_a_language_with_many_copies_of_one_text_is_learned(spark):
    rows = [(k, f"{a} {b} {a}", lang) for lang, ws in (("x", "olu mira tesk"), ("y", "wug zhen qip"))
            for k, (a, b) in enumerate((a, b) for a in ws.split() for b in ws.split())]
    labelled = table(spark, rows + [(k, "olu olu mira", "x") for k in range(2000)])
    found = language_id.identify_language(table(spark, rows), labelled, lang_col="source", rows_per_language=20)
    assert all(r["row"].source == r.found.lang for r in found.collect())


def test_quality_filter_drops_what_labels_reject(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    kept = quality_filter.quality_sample(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    shares = labels.join(kept, "doc_id", "left").groupBy("quality").agg(F.avg(F.col("log_weight").isNotNull().cast("int")))
    shares = dict(shares.collect())
    assert shares[0] < 0.05 and shares[1] > 0.8


def test_empty_and_odd_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1, 0), (7, 0, 0), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id int, text string")
    for docs, rows in ((odd_docs, 8), (no_docs, 0)):
        assert benchmark_overlap.find_benchmark_text(docs, items).count() == rows
        assert line_dedup.drop_shared_lines(docs).count() == rows
        assert len(repeated_passages.find_repeated_passages(docs).collect()) == rows
        assert len(credential_spans.find_credentials(docs, "doc_id", "source").collect()) == rows
        assert len(merkle.with_next(docs, "doc_id", ["text"]).collect()) == rows
        assert len(language_id.identify_language(docs, docs, lang_col="source").collect()) == rows
        assert len(quality_filter.good_documents(docs, labels).collect()) <= rows
        assert len(near_duplicates.one_of_each(docs).collect()) == (5 if rows else 0)
        assert len(source_mix.mix(docs, source_mix.word_count(F.col("text")), F.xxhash64("doc_id")).collect()) == rows
        assert len(docs.select(html_text.extract_text(F.col("text"))).collect()) == rows


def test_edited_texts_match_a_plain_splice(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{root}/documents.parquet").collect())
    want = {}
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        want[doc] = hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
    assert {r.doc_id: r.edited_sha256 for r in merkle.edit_fingerprints(spark, root).collect()} == want
