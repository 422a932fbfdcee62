"""The credential query against plain regular expressions, over all stored documents."""

from __future__ import annotations

import hashlib
import re

from tests.row_compare import assert_same_rows
from tidemark.llm import credential_spans
from tidemark.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PATTERNS = {"assign": (ASSIGN, 2, 12), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}


def test_base_spans_and_counts(spark, data_dir):
    for root in (f"{data_dir}/sf0.01", f"{data_dir}/odd"):
        expected = []
        for doc_id, text in read_table(spark, root, "documents").select("doc_id", "text").collect():
            found = sorted((m.start(), k, m.end(), kind) for k, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
                           for m in pattern.finditer(text or "") if len(m[group]) >= least)
            listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in found)
            expected.append((doc_id, *(sum(s[1] == k for s in found) for k in range(3)),
                             hashlib.sha256(listed.encode()).hexdigest()))
        assert_same_rows(credential_spans.credential_spans(spark, root).select(
            "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"), expected)
