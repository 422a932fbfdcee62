"""Repeated files and documents agree with a plain-Python search."""

from __future__ import annotations

import collections

import duckdb
import pytest

from row_compare import assert_same_rows
from tidemark.plans import employees, purchases


@pytest.mark.parametrize("where", ["small", "odd"])
def test_repeated_files_match_python(spark, request, where):
    root = request.getfixturevalue(where)
    files = collections.defaultdict(list)
    for name, landed, line_no, line in duckdb.sql(
            f"SELECT file_name, landed_at, line_no, line FROM read_parquet('{root}/staff_lines.parquet')").fetchall():
        files[(name, landed)].append((line_no, line))
    first_of, expected = {}, []
    for (name, landed) in sorted(files, key=lambda k: (k[1], k[0])):
        content = tuple(sorted(files[(name, landed)]))
        if content in first_of:
            first = first_of[content]
            expected.append((name, landed, len(content), first[0], first[1]))
        else:
            first_of[content] = (name, landed)
    assert_same_rows(employees.staff_repeated_files(spark, root), expected)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_repeated_documents_match_python(spark, request, where):
    root = request.getfixturevalue(where)
    rows = duckdb.sql(f"SELECT doc_id, file_name, landed_at, body FROM read_parquet('{root}/purchase_docs.parquet')").fetchall()
    first_of, expected = {}, []
    for doc_id, name, landed, body in sorted(rows, key=lambda r: (r[2], r[0])):
        if body in first_of:
            expected.append((doc_id, name, landed, first_of[body]))
        else:
            first_of[body] = doc_id
    assert_same_rows(purchases.purchase_repeated_documents(spark, root), expected)
