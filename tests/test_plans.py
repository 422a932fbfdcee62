"""Physical plans have the shape the design relies on."""

from __future__ import annotations

import re

import pytest

from tidemark.plans import company_sales, employees, products, purchases, roster


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [company_sales.top_companies, company_sales.lowest_unit_regions,
                                   purchases.best_selling_products, purchases.lowest_sales_countries,
                                   employees.top_earners])
def test_top_k_without_full_sort(spark, small, query):
    plan = _plan(query(spark, small))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("query", [purchases.sales_by_region, company_sales.revenue_by_company,
                                   employees.headcount_by_department, employees.salary_expense_by_year,
                                   roster.roster_current, products.product_scd1_final])
def test_analyses_run_without_python(spark, small, query):
    plan = _plan(query(spark, small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_time_windows_reach_the_scan(spark, small):
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(committed_at", _plan(roster.roster_as_of_time(spark, small)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(loaded_at", _plan(products.product_change_feed(spark, small)))


def test_scans_read_only_needed_columns(spark, small):
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(employees.headcount_by_department(spark, small)))
    assert schemas and all("landed_at" not in s and "line_id" not in s for s in schemas)
    scans = re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", _plan(products.product_change_feed(spark, small)))
    assert scans and all("extract_date" not in s and "file_name" not in s for s in scans)


def test_aggregates_are_partial_before_the_shuffle(spark, small):
    plan = _plan(purchases.sales_by_region(spark, small))
    assert "partial_sum" in plan
