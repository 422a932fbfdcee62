"""JSON document loads agree with a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

import json_rules as rules
from row_compare import assert_same_rows
from tidemark.plans import company_sales, purchases


def _expected(root, table, id_col, reader):
    rows, errors = [], []
    for doc_id, file_name, body in duckdb.sql(
            f"SELECT {id_col}, file_name, body FROM read_parquet('{root}/{table}.parquet')").fetchall():
        got, reason = reader(doc_id, body)
        rows += [tuple(r.values()) for r in got]
        if reason:
            errors.append((doc_id, file_name, reason))
    return rows, errors


@pytest.mark.parametrize("where", ["small", "odd"])
def test_purchases_match_python_rules(spark, request, where):
    root = request.getfixturevalue(where)
    rows, errors = _expected(root, "purchase_docs", "doc_id", rules.purchase_rows)
    assert_same_rows(purchases.flat_purchases(spark, root), rows)
    assert_same_rows(purchases.purchase_doc_errors(spark, root), errors)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_company_sales_match_python_rules(spark, request, where):
    root = request.getfixturevalue(where)
    rows, errors = _expected(root, "company_reports", "report_id", rules.company_rows)
    assert_same_rows(company_sales.flat_sales(spark, root), rows)
    assert_same_rows(company_sales.company_report_errors(spark, root), errors)


def _docs(spark, bodies):
    return spark.createDataFrame(
        [(i, f"f{i}.json", dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
        "doc_id bigint, file_name string, landed_at timestamp, body string")


# Made-up purchase documents, several deliberately defective.
PURCHASE_CASES = [
    ('[{"customerid": 1, "name": "Ana", "quantity": 2.5, "priceperunit": "19.99", "totalsales": 50}]', None),
    ('[{"customerid": "4", "quantity": -2.5, "purchasedate": "2024-02-29"}]', None),
    ('[]', None),
    ('[{"customerid": 1}] [{"customerid": 2}]', "parse"),
    ('[{"customerid": 1}, {"customerid": 2}', "parse"),
    ('', "parse"),
    ('[{"customerid": 1, "name": "A", "name": "B"}]', "duplicate_key"),
    ('[{"a": {"b": 1, "b": 2}}, ]', "parse"),
    ('{"customerid": 1}', "not_array"),
    ('[{"customerid": 1}, 7]', "not_array"),
    ('[{"purchasedate": "31/03/2024"}]', "bad_value"),
    ('[{"purchasedate": "2023-02-29"}]', "bad_value"),
    ('[{"name": 12}]', "bad_value"),
    ('[{"quantity": true}]', "bad_value"),
    ('[{"priceperunit": "12k"}]', "bad_value"),
    ('[{"customerid": 1e30}]', "bad_value"),
    ('[{"customerid": 1}]] trailing', "parse"),
    ('[{"customerid": 1}], 5] trailing', "parse"),
    ('[{"customerid": 1}], 5', "parse"),
    ('[{"priceperunit": "12f"}]', "bad_value"),
    ('[{"priceperunit": "NaN"}]', "bad_value"),
    ('[{"totalsales": "12\\n"}]', "bad_value"),
    ('[{"purchasedate": "2024-02-29\\n"}]', "bad_value"),
    ('[{"quantity": 2.4999999999, "customerid": "9223372036854775807"}]', None),
]


def test_purchase_rules_on_edge_documents(spark):
    docs = _docs(spark, [b for b, _ in PURCHASE_CASES])
    checked = purchases.check_purchase_docs(docs)
    reasons = {r.doc_id: r.reason for r in purchases.rejected_documents(checked).collect()}
    assert reasons == {i: reason for i, (_, reason) in enumerate(PURCHASE_CASES) if reason}
    flat = {(r.doc_id, r.pos): r for r in purchases.explode_purchases(checked).collect()}
    last = len(PURCHASE_CASES) - 1
    assert set(flat) == {(0, 0), (1, 0), (last, 0)}
    assert flat[(last, 0)].quantity == 2 and flat[(last, 0)].customerid == 2 ** 63 - 1
    assert flat[(0, 0)].quantity == 3 and flat[(0, 0)].priceperunit == 19.99
    assert flat[(0, 0)].totalsales == 50.0 and flat[(0, 0)].email is None
    assert flat[(1, 0)].customerid == 4 and flat[(1, 0)].quantity == -3
    assert flat[(1, 0)].purchasedate == dt.date(2024, 2, 29)


def test_company_rules_on_edge_documents(spark):
    # Made-up company sales documents; the last three are defective on purpose.
    bodies = [
        '{"companies": {"Acme": {"sales_period": "2024-Q1", "total_revenue": 1000, "regions": {'
        '"north": {"total_sales": 700, "products": {"laptop": {"units_sold": 2, "revenue": "500"},'
        ' "phone": {"revenue": -20}}}, "west": {"total_sales": 0, "products": {}},'
        ' "east": {"products": null}}}, "Bolt ": {"regions": {"south": {"products": {"x": 5}}}}}}',
        '{"companies": []}',
        '[{"companies": {}}]',
        '{"companies": {"A": {"regions": {"r": {"products": {"p": {"revenue": "lots"}}}}}}}',
        '{"companies": {"A": {"total_revenue": 1, "total_revenue": 2}}}',
    ]
    docs = _docs(spark, bodies).withColumnRenamed("doc_id", "report_id")
    checked = company_sales.check_company_reports(docs)
    reasons = {r.report_id: r.reason for r in company_sales.rejected_reports(checked).collect()}
    assert reasons == {2: "not_object", 3: "bad_value", 4: "duplicate_key"}
    leaves = sorted((r.companies, r.regions, r.products, r.units_sold, r.revenue)
                    for r in company_sales.explode_leaves(checked).collect())
    assert leaves == [("Acme", "north", "laptop", 2.0, 500.0), ("Acme", "north", "phone", None, -20.0),
                      ("Bolt ", "south", "x", None, None)]


def test_flatten_runs_without_python(spark, small):
    plan = purchases.flat_purchases(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    sales_plan = company_sales.flat_sales(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in sales_plan
    assert "Generate" in sales_plan
