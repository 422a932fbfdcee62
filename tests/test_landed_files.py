"""Loading real files from a stage folder, end to end, on small made-up files."""

from __future__ import annotations

import os

from tidemark.plans import stage_loads
from tidemark.sources.landed_files import landed_lines, list_stage
from tidemark.streaming.product_merge import run_product_pipeline


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode("utf-8"))


def test_csv_stage_lines_and_load(spark, tmp_path):
    stage = tmp_path / "stage"
    # Made-up employee files: one with Windows line ends and a bad salary, one with a trailing newline.
    _write(stage, "employees_20240101_a.csv",
           "employee_id,first_name,last_name,department,salary,hire_date,location\r\n"
           "E1,Ana,Ruiz,IT,100.00,2020-01-01,TX-USA\r\nE2,Bo,Li,IT,N/A,2020-01-01,TX-USA\r\n")
    _write(stage, "employees_20240102_b.csv",
           "EMPLOYEE_ID,FIRST_NAME,LAST_NAME,DEPARTMENT,SALARY,HIRE_DATE,LOCATION\nE3,Cy,Oh,HR,,,\n")
    assert list_stage(spark, str(stage)).count() == 2
    assert list_stage(spark, str(tmp_path / "empty")).count() == 0
    lines = sorted((r.file_name, r.line_no) for r in landed_lines(spark, str(stage)).collect())
    assert lines == [("employees_20240101_a.csv", 1), ("employees_20240101_a.csv", 2),
                     ("employees_20240101_a.csv", 3), ("employees_20240102_b.csv", 1),
                     ("employees_20240102_b.csv", 2)]
    raw = stage_loads.load_staff_files(spark, str(stage), str(tmp_path / "out"))
    assert sorted(r.employee_id for r in raw.collect()) == ["E1", "E3"]


def test_json_stage_loads(spark, tmp_path):
    stage = tmp_path / "purchases"
    # Made-up purchase documents, one per line; the second is truncated on purpose.
    _write(stage, "purchases_1.json",
           '[{"customerid": 1, "region": "West", "totalsales": 5.5}]\n[{"customerid": 2\n\n')
    flat = stage_loads.load_purchase_files(spark, str(stage), str(tmp_path / "p"))
    assert [(r.customerid, r.totalsales) for r in flat.collect()] == [(1, 5.5)]
    sales_stage = tmp_path / "sales"
    _write(sales_stage, "company_sales_2024Q1.json",
           '{\n  "companies": {"Acme": {"sales_period": "2024-Q1", "regions": {\n'
           '    "north": {"products": {"laptop": {"units_sold": 2, "revenue": 10.5}}}}}}\n}\n')
    leaves = stage_loads.load_company_files(spark, str(sales_stage), str(tmp_path / "s"))
    assert [(r.companies, r.products, r.revenue) for r in leaves.collect()] == [("Acme", "laptop", 10.5)]


def test_product_files_full_then_change(spark, tmp_path):
    stage = tmp_path / "products"
    header = "productid,productname,category,price,stockquantity,supplier,rating\n"
    _write(stage, "product_fulldata_20240101.csv", header +
           "P1,Desk,Office,100,5,S1,4.0\nP2,Lamp,Home,20,9,S2,3.5\nP3,Mug,Home,5,50,,4.5\nP4,Pen,Office,1,99,S1,3.0\n")
    _write(stage, "product_changedata_20240102.csv", header +
           "P1,Desk,Office,110,5,,4.0\nP2,Lamp,Home,20,9,S2,3.5\nP3,Mug,Home,5,50,S3,4.5\nP5,Rug,Home,60,2,S2,5.0\n")
    target = run_product_pipeline(spark, str(stage), ["product_fulldata_20240101.csv",
                                                      "product_changedata_20240102.csv"],
                                  str(tmp_path / "source"), str(tmp_path / "target"), str(tmp_path / "cp"))
    rows = {r.productid: r for r in target.collect()}
    assert sorted(rows) == ["P1", "P2", "P3", "P4", "P5"]
    assert rows["P1"].price == 110.0 and rows["P1"].supplier is None
    assert rows["P3"].supplier is None and rows["P5"].price == 60.0
    source = spark.read.parquet(str(tmp_path / "source"))
    assert source.count() == 8 and source.select("row_id").distinct().count() == 8


def test_generic_csv_load_is_strict(spark, tmp_path):
    import pytest

    from tidemark.sources.landed_files import load_csv
    stage = tmp_path / "csv"
    schema = "productid string, price double"
    # Made-up files: one clean, one with a price that is not a number.
    _write(stage, "good.csv", "productid,price\nP1,1.5\nP2,\n")
    rows = sorted(map(tuple, load_csv(spark, str(stage), schema).collect()), key=repr)
    assert rows == [("P1", 1.5), ("P2", None)]
    _write(stage, "bad.csv", "productid,price\nP3,abc\n")
    with pytest.raises(Exception):
        load_csv(spark, str(stage), schema).collect()
    kept = load_csv(spark, str(stage), schema, {"mode": "DROPMALFORMED"}).collect()
    assert sorted(r.productid for r in kept) == ["P1", "P2"]


def test_line_numbers_are_exact_across_many_splits(spark, tmp_path):
    stage = tmp_path / "big"
    # Made-up lines of varying length, some blank and some ending in a carriage return.
    lines = [("" if i % 17 == 0 else f"row {i}," + "x" * (i % 23)) + ("\r" if i % 5 == 0 else "")
             for i in range(1, 400)]
    _write(stage, "data.csv", "\n".join(lines) + "\n")
    _write(stage, "small.csv", "a\nb")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = landed_lines(spark, str(stage))
        assert got.rdd.getNumPartitions() > 10
        rows = sorted((r.file_name, r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = sorted([("data.csv", i + 1, text) for i, text in enumerate(lines)] +
                      [("small.csv", 1, "a"), ("small.csv", 2, "b")])
    assert rows == expected


def test_second_load_of_a_stage_takes_only_new_files(spark, tmp_path):
    stage, out = tmp_path / "stage", str(tmp_path / "loads")
    stage.mkdir()
    # Made-up purchase files.
    (stage / "a.json").write_text('[{"customerid": 1}, {"customerid": 2}]\n')
    assert stage_loads.load_purchase_files(spark, str(stage), out).count() == 2
    assert stage_loads.load_purchase_files(spark, str(stage), out).count() == 2
    (stage / "a.json").write_text("not read again")
    (stage / "b.json").write_text('[{"customerid": 3}]\n')
    os.utime(stage / "b.json", (1, 1))  # however old a new file is, it counts
    loaded = stage_loads.load_purchase_files(spark, str(stage), out)
    assert sorted(r.customerid for r in loaded.collect()) == [1, 2, 3]
    assert {r.file_name: r.load_no for r in stage_loads.taken_files(spark, out).collect()} == {"a.json": 1, "b.json": 3}


def test_first_load_of_an_empty_stage_counts(spark, tmp_path):
    stage, out = tmp_path / "stage", str(tmp_path / "loads")
    stage.mkdir()
    assert stage_loads.load_staff_files(spark, str(stage), out).count() == 0
    # A made-up employee file.
    (stage / "staff.csv").write_text("employee_id,first_name,last_name,department,salary,hire_date,location\n"
                                     "E1,Ann,Vale,IT,100.00,2020-01-01,TX-USA\n")
    assert [r.employee_id for r in stage_loads.load_staff_files(spark, str(stage), out).collect()] == ["E1"]
    assert [(r.file_name, r.load_no) for r in stage_loads.taken_files(spark, out).collect()] == [("staff.csv", 2)]
