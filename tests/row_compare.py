"""Compare a query's rows with expected ones, and open the stored tables in DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ["staff_lines", "purchase_docs", "company_reports", "product_feed", "roster_log"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return ("f", None) if math.isnan(value) else ("f", round(value, 6))
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(actual_df, expected_rows, rel: float = 1e-9):
    """Multiset equality, comparing floats to a relative tolerance."""
    actual = sorted((tuple(r) for r in actual_df.collect()), key=lambda r: repr(tuple(_norm(v) for v in r)))
    expected = sorted((tuple(r) for r in expected_rows), key=lambda r: repr(tuple(_norm(v) for v in r)))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, e)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (a, e)
            elif hasattr(y, "tzinfo") and getattr(y, "tzinfo", None) is not None:
                assert x == y.replace(tzinfo=None), (a, e)
            else:
                assert x == y, (a, e)
