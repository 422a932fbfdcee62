"""Purchase and company sales analyses agree with SQL over flat rows built by the plain-Python rules."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

import json_rules as rules
from row_compare import assert_same_rows
from tidemark.plans import company_sales, purchases

PURCHASE_SQL = {
    "sales_by_region": "SELECT region, sum(totalsales) FROM p GROUP BY region",
    "top_region": """SELECT region, t FROM (SELECT region, sum(totalsales) AS t FROM p GROUP BY region)
                     WHERE t = (SELECT max(t) FROM (SELECT sum(totalsales) AS t FROM p GROUP BY region))""",
    "quantity_by_brand": "SELECT productbrand, CAST(sum(quantity) AS BIGINT) FROM p GROUP BY productbrand",
    "least_sold_brand": """SELECT productbrand, q FROM (SELECT productbrand, CAST(sum(quantity) AS BIGINT) AS q
                           FROM p GROUP BY productbrand) WHERE q = (SELECT min(q) FROM (SELECT sum(quantity) AS q
                           FROM p GROUP BY productbrand))""",
    "least_sold_product": """SELECT productname, productbrand, q FROM (SELECT productname, productbrand,
                             CAST(sum(quantity) AS BIGINT) AS q FROM p GROUP BY ALL)
                             WHERE q = (SELECT min(q) FROM (SELECT sum(quantity) AS q FROM p GROUP BY productname, productbrand))""",
    "largest_purchase": """SELECT customerid, name, productbrand, totalsales FROM p ORDER BY totalsales DESC NULLS FIRST,
                           customerid ASC NULLS LAST, name ASC NULLS LAST, productbrand ASC NULLS LAST LIMIT 1""",
    "top_customer_by_sales": """SELECT customerid, t FROM (SELECT customerid, sum(totalsales) AS t FROM p
                                WHERE customerid IS NOT NULL GROUP BY customerid)
                                WHERE t = (SELECT max(t) FROM (SELECT sum(totalsales) AS t FROM p
                                WHERE customerid IS NOT NULL GROUP BY customerid))""",
    "cheapest_products": """SELECT productname, productbrand, priceperunit FROM p
                            WHERE priceperunit = (SELECT min(priceperunit) FROM p)""",
    "best_selling_products": """SELECT productname, productbrand, sum(totalsales) AS s FROM p GROUP BY ALL
                                ORDER BY s DESC NULLS FIRST, productname ASC NULLS LAST, productbrand ASC NULLS LAST LIMIT 5""",
    "lowest_sales_countries": """SELECT country, sum(totalsales) AS s FROM p GROUP BY country
                                 ORDER BY s ASC NULLS LAST, country ASC NULLS LAST LIMIT 5""",
    "brand_sales_by_region": """SELECT region, productbrand, sum(totalsales), CAST(sum(quantity) AS BIGINT)
                                FROM p GROUP BY ALL""",
}

SALES_SQL = {
    "revenue_by_company": "SELECT companies, sum(revenue) FROM s GROUP BY companies",
    "top_companies": """SELECT companies, sum(revenue) AS r FROM s GROUP BY companies
                        ORDER BY r DESC NULLS FIRST, companies LIMIT 3""",
    "lowest_unit_regions": """SELECT regions, sum(units_sold) AS u FROM s GROUP BY regions
                              ORDER BY u ASC NULLS LAST, regions LIMIT 2""",
    "top_revenue_product": """SELECT products, sum(revenue) AS r FROM s GROUP BY products
                              ORDER BY r DESC NULLS FIRST, products LIMIT 1""",
    "fewest_units_product": """SELECT products, sum(units_sold) AS u FROM s GROUP BY products
                               ORDER BY u ASC NULLS LAST, products LIMIT 1""",
    "top_region_for_product": """SELECT regions, sum(units_sold) AS u FROM s WHERE products = 'laptop' GROUP BY regions
                                 ORDER BY u DESC NULLS FIRST, regions LIMIT 1""",
    "weakest_markets_for_product": """SELECT companies, regions, sum(revenue) AS r FROM s WHERE products = 'smartphone'
                                      GROUP BY ALL ORDER BY r ASC NULLS LAST, companies, regions LIMIT 3""",
    "company_revenue_by_period": """SELECT companies, sales_period, sum(revenue), sum(units_sold),
                                    count(DISTINCT report_id) FROM s GROUP BY ALL""",
    "company_total_check": """SELECT report_id, companies, max(total_revenue) AS rep, sum(revenue) AS leaf,
                              CASE WHEN max(total_revenue) IS NULL OR sum(revenue) IS NULL THEN NULL
                                   ELSE abs(max(total_revenue) - sum(revenue)) <= 0.01 END
                              FROM s GROUP BY ALL""",
}


def _flat(root, table, id_col, reader):
    rows = []
    for doc_id, body in duckdb.sql(f"SELECT {id_col}, body FROM read_parquet('{root}/{table}.parquet')").fetchall():
        rows += reader(doc_id, body)[0]
    return pd.DataFrame(rows)


@pytest.mark.parametrize("where", ["small", "odd"])
def test_purchase_analyses(spark, request, where):
    root = request.getfixturevalue(where)
    con = duckdb.connect()
    con.register("p", _flat(root, "purchase_docs", "doc_id", rules.purchase_rows))
    for name, sql in PURCHASE_SQL.items():
        assert_same_rows(getattr(purchases, name)(spark, root), con.execute(sql).fetchall())


@pytest.mark.parametrize("where", ["small", "odd"])
def test_company_analyses(spark, request, where):
    root = request.getfixturevalue(where)
    con = duckdb.connect()
    con.register("s", _flat(root, "company_reports", "report_id", rules.company_rows))
    for name, sql in SALES_SQL.items():
        assert_same_rows(getattr(company_sales, name)(spark, root), con.execute(sql).fetchall())


def test_views_publish_every_analysis(spark, small, tmp_path):
    from tidemark.plans import views
    listing = {r.view_name: (r.reads, r.n_rows) for r in views.analysis_views(spark, small, str(tmp_path)).collect()}
    assert listing["top_region"][0] == "sales_by_region"
    assert listing["top_companies"][0] == "revenue_by_company"
    assert listing["sales_by_region"][1] == purchases.sales_by_region(spark, small).count()
    assert spark.table("top_companies").count() == listing["top_companies"][1] <= 3
