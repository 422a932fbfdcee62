"""Employee CSV parsing and curation on small made-up files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.plans import employees
from tidemark.sources.staff_csv import check_staff_lines

HEADER = "employee_id,first_name,last_name,department,salary,hire_date,location"
# Made-up employee lines; some are deliberately malformed.
LINES = [
    HEADER,
    "E1,Ana,Ruiz,IT,10000.00,2024-01-01,TX-USA",
    "E2,Bo,Li,IT,9999.99,2023-01-01,Baden-Wurttemberg-DE\r",
    "E3,Cy,,HR,7300.00,2022-01-01,Singapore",
    "E4,Di,Roy,HR,7300.00,2022-01-02,ON-CA",
    "E5,Ed,Oye,Ops,12000.00,2019-12-31,NY-USA",
    "E6,Fa,Ito,Ops,3650.00,2018-07-02,Osaka-JP",
    "E7,Gu,Paz,Ops,,,",
    "",
    "E8,Ha,Jo,Ops,8333333.34,2020-01-01,TX-USA",
    "E9,Ib,Ka,Ops,12k,2020-01-01,TX-USA",
    "E10,Jo,Lu, Jr.,Ops,100.00,2020-01-01,TX-USA",
    "E11,Ke,Mo,Ops,100.00,2021-02-30,TX-USA",
    "E12,Li,No,Ops,100.5,03/15/2021,TX-USA",
    "E13,Mu,Op,Ops,-0.5,2030-01-01,TX-USA,",
]


@pytest.fixture()
def lines(spark):
    rows = [(i + 1, "employees_20240101_a.csv", dt.datetime(2024, 1, 1), i + 1, text)
            for i, text in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, landed_at timestamp, "
                                       "line_no int, line string")


def test_rejections(lines):
    rejected = {r.line_no: r.reason for r in check_staff_lines(lines).where("reason IS NOT NULL").collect()}
    assert rejected == {10: "bad_salary", 11: "bad_salary", 12: "field_count", 13: "bad_date",
                        14: "bad_date", 15: "field_count"}


def test_curated_rows_match_worked_example(lines):
    raw = check_staff_lines(lines).where("reason IS NULL")
    curated = {r.employee_id: r for r in employees.curate(raw, dt.date(2024, 12, 31)).collect()}
    expected = {
        "E1": ("Ana Ruiz", Decimal("120000.00"), "New Hire", "365", "TX", "USA", "YES", "NO"),
        "E2": ("Bo Li", Decimal("119999.88"), "New Hire", "730", "Baden", "DE", "NO", "NO"),
        "E3": (None, Decimal("87600.00"), "Mid-level", "1095", "Singapore", "Singapore", "NO", "YES"),
        "E4": ("Di Roy", Decimal("87600.00"), "Mid-level", "1094", "ON", "CA", "NO", "NO"),
        "E5": ("Ed Oye", Decimal("144000.00"), "Mid-level", "1827", "NY", "USA", "YES", "YES"),
        "E6": ("Fa Ito", Decimal("43800.00"), "Senior", "2374", "Osaka", "JP", "NO", "YES"),
        "E7": ("Gu Paz", None, "Senior", None, None, None, "NO", "NO"),
    }
    assert set(curated) == set(expected)
    for key, values in expected.items():
        r = curated[key]
        assert (r.full_name, r.annual_salary, r.experience_level, r.tenure_days, r.state, r.country,
                r.bonus_eligibility, r.high_potential_flag) == values, key


def test_calendar_years_not_whole_years(lines):
    raw = check_staff_lines(lines).where("reason IS NULL AND employee_id = 'E5'")
    assert employees.curate(raw, dt.date(2025, 1, 1)).first().experience_level == "Senior"


def test_strict_load_fails_without_writing(spark, small, tmp_path):
    from tidemark.sources.tables import list_children
    with pytest.raises(ValueError, match="line"):
        employees.staff_strict_load(spark, small, str(tmp_path / "strict"))
    assert list_children(spark, str(tmp_path / "strict")) == []


def test_strict_load_of_clean_lines(spark, lines, tmp_path, monkeypatch):
    clean = lines.where("line_no <= 8")
    monkeypatch.setattr(employees, "staff_lines", lambda spark, root: clean)
    raw = employees.staff_strict_load(spark, "unused", str(tmp_path / "strict"))
    assert sorted(r.employee_id for r in raw.collect()) == ["E1", "E2", "E3", "E4", "E5", "E6", "E7"]


def test_named_file_must_exist(spark, small):
    with pytest.raises(FileNotFoundError):
        employees.staff_load_named_file(spark, small, file="never_landed.csv")


def test_errors_and_rows_partition_the_data_lines(spark, odd):
    lines = employees.staff_lines(spark, odd)
    data = lines.where("line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''").count()
    assert employees.staff_line_errors(spark, odd).count() + employees.raw_staff(spark, odd).count() == data


def test_approximate_top_decile_within_bounds(spark, small):
    rows = employees.curated_staff(spark, small).where("annual_salary IS NOT NULL")
    salaries = sorted((r.annual_salary for r in rows.select("annual_salary").collect()), reverse=True)
    got = employees.top_earners_percent_approx(spark, small).collect()
    threshold = got[0].threshold
    assert all(r.threshold == threshold and r.annual_salary >= threshold for r in got)
    m = len(salaries)
    assert len(got) == sum(1 for s in salaries if s >= threshold)
    assert all(s >= threshold for s in salaries[: int(0.09 * m)])
    assert all(s < threshold for s in salaries[int(0.11 * m) + 1:] if s != salaries[int(0.11 * m)])
