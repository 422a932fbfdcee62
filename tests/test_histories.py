"""Queries over whole histories agree with row-by-row Python over the same tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from row_compare import assert_same_rows
from tidemark.plans import company_sales, employees, products, purchases, roster, views
from tidemark.plans.products import ATTRIBUTES


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_customer_retention(spark, root):
    months, expected = defaultdict(set), []
    for r in purchases.flat_purchases(spark, root).collect():
        if r.customerid is not None and r.purchasedate is not None and r.customerid != 1:
            months[r.customerid].add(r.purchasedate.year * 12 + r.purchasedate.month - 1)
    size = Counter(min(m) for m in months.values())
    active = Counter((min(ms), m - min(ms)) for ms in months.values() for m in ms)
    for (cohort, n), count in active.items():
        expected.append((dt.date(cohort // 12, cohort % 12 + 1, 1), n, size[cohort], count, count / size[cohort]))
    assert_same_rows(purchases.customer_retention(spark, root), expected)


def test_deduplicated_purchases_add_up_to_all(spark, root):
    kept = purchases.purchase_customer_dedup(spark, root).collect()
    assert sum(r.n_copies for r in kept) == purchases.flat_purchases(spark, root).count()
    assert {r.account for r in kept if r.customerid == 1} <= {"guest"}
    assert {r.account for r in kept if r.customerid is None} <= {"unknown"}


def test_product_versions_and_reconciliation(spark, root):
    feed = sorted((r for r in products.product_feed(spark, root).collect() if r.productid is not None),
                  key=lambda r: (r.loaded_at, r.row_id))
    per_load = {}
    for r in feed:
        per_load[(r.productid, r.loaded_at)] = tuple(r[a] for a in ATTRIBUTES)
    versions = defaultdict(list)
    for (product, at), row in per_load.items():
        if not versions[product] or versions[product][-1][0] != row:
            versions[product].append((row, at))
    expected = [(p, n + 1, *row, at, vs[n + 1][1] if n + 1 < len(vs) else None)
                for p, vs in versions.items() for n, (row, at) in enumerate(vs)]
    got = products.product_history_scd2(spark, root)
    assert_same_rows(got, expected)
    merged = {r.productid: r for r in products.product_scd1_final(spark, root).collect()}
    extracted = {r.productid: r for r in products.product_scd1_by_extract_date(spark, root).collect()}
    wrong = []
    for p, vs in versions.items():
        t, last, x = [tuple(r[a] for a in ATTRIBUTES) for r in (merged[p],)][0], vs[-1][0], extracted[p]
        x = tuple(x[a] for a in ATTRIBUTES)
        if t != last or last != x:
            wrong.append((p, t != last, last != x, ",".join(a for a, b, c in zip(ATTRIBUTES, t, x) if b != c)))
    assert_same_rows(products.product_target_reconcile(spark, root), wrong)


def test_payroll_by_month(spark, root):
    log = spark.read.parquet(f"{root}/roster_log.parquet").collect()
    months = sorted({r.committed_at.year * 12 + r.committed_at.month - 1 for r in log})
    expected = []
    for m in range(months[0], months[-1] + 1):
        table = Counter()
        for r in log:
            if r.committed_at.year * 12 + r.committed_at.month - 1 <= m:
                table[tuple(r[c] for c in roster.ROW_COLUMNS)] += {"INSERT": 1, "DELETE": -1}.get(r.change, 0)
        heads, pay = Counter(), {}
        for row, n in table.items():
            if n > 0:
                heads[row[3]] += n
                if row[4] is not None:
                    pay[row[3]] = pay.get(row[3], 0.0) + n * row[4]
        expected += [(dt.date(m // 12, m % 12 + 1, 1), d, n, pay.get(d)) for d, n in heads.items()]
    assert_same_rows(roster.department_payroll_by_month(spark, root), expected)


def test_undoing_the_last_statement_gives_the_table_before_it(spark, small):
    log = roster.RosterLog.open(spark, small)
    last = roster.statement_history(log).orderBy("seq").collect()[-1].stmt_id
    before = log.before(last).collect()
    roster.undo_statement(log, last)
    assert_same_rows(log.state(), before)
    with pytest.raises(roster.UnknownStatement):
        roster.undo_statement(log, "no such statement")
    assert roster.roster_statement_undo(spark, small).count() > 0


def test_saved_views_show_the_named_analyses_over_all_documents(spark, small):
    saved = {r.view_name: r for r in views.saved_analysis_views(spark, small).collect()}
    assert len(saved) == 15
    for name, view in saved.items():
        query = getattr(purchases, name, None) or getattr(company_sales, name)
        rows = query(spark, small).collect()
        values = [r[-1] for r in rows if r[-1] is not None]
        assert view.n_rows == len(rows), name
        assert view.total == (pytest.approx(sum(values)) if values else None), name
