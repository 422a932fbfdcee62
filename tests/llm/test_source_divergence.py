"""The source audit against a plain Python version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests.row_compare import assert_same_rows
from tidemark.llm import source_divergence
from tidemark.sources.tables import read_table

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}


def plain_audit(rows, min_documents=10):
    """Rows of lang, source, part, item, value and rank from (text, lang, source)."""
    counts, documents, found = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = Counter(TERM.findall(text.translate(FOLD)))
        counts[lang, source].update(terms)
        documents[lang].update(terms.keys())
    for lang, seen in documents.items():
        kept = [term for term, n in seen.items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {source: shares(count) for (other, source), count in counts.items() if other == lang}
        whole = shares(sum((count for (other, _), count in counts.items() if other == lang), Counter()))
        for source, p in own.items():
            parts = {"pair": [(-sum(apart(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items()
                              if other != source],
                     "term": sorted((-apart(p[t], whole[t]), t.encode()) for t in kept
                                    if counts[lang, source][t] and p[t] > whole[t])[:10]}
            found += [(lang, source, part, item.decode(), -value, k) for part, items in parts.items()
                      for k, (value, item) in enumerate(sorted(items), 1)]
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents_are_audited_as_by_a_plain_version(spark, data_dir, folder):
    rows = read_table(spark, f"{data_dir}/{folder}", "documents").select("text", "lang", "source").collect()
    assert_same_rows(source_divergence.source_divergence(spark, f"{data_dir}/{folder}"), plain_audit(rows))


ODD_ROWS = [("Ab ab é", "en", "x"), ("AB, ab; É", "en", "y"), ("ab", None, "x"), (None, "en", "z"), ("", "", None),
            ("zz " * 5000 + "ab", "en", "x"), ("zz b", "en", "y"), ("1 2 3", "fr", "x"), ("12", "fr", "y"),
            ("ab", "de", "x"), ("ab", "de", "x")]


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "_CELLS", 4)  # so that a language has several shards
    docs = spark.createDataFrame([(*row, 1) for row in ODD_ROWS], "text string, lang string, source string, term int")
    found = source_divergence.audit_sources(docs, min_documents=2)
    assert_same_rows(found, plain_audit(ODD_ROWS, 2))
    assert source_divergence.audit_sources(docs.where("false")).count() == 0


def test_frequencies_are_exact_beyond_64_bit_products():
    import numpy as np
    counts, total = np.array([1, 10 ** 12 + 7, 3 * 10 ** 12]), 3 * 10 ** 12 + 1
    assert source_divergence.frequencies(counts, np.int64(total)).tolist() == [
        1 + 10 ** 9 * int(c) // total for c in counts]
