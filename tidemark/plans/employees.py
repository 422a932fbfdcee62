"""Employee workload: landed CSV lines -> typed raw rows -> curated table -> analyses.

Every analysis reads the curated rows, which are derived lazily from the
landing table, so Catalyst fuses parsing, derivation and the partial
aggregate into one scan stage; only aggregated groups are shuffled.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import (as_of_date, calendar_years_between, days_between,
                                        first_field, last_field)
from tidemark.operators.joins import missing_rows
from tidemark.operators.ordered_prefix import first_rows_in_order
from tidemark.operators.ranking import rank_order, top_k
from tidemark.session import new_work_dir
from tidemark.sources.staff_csv import (RAW_COLUMNS, RAW_SCHEMA_DDL, accepted_staff_rows,
                                        check_staff_lines, rejected_staff_lines)
from tidemark.sources.tables import path_exists, read_table, remove_path, write_table

DEFAULT_AS_OF = dt.date(2025, 1, 1)
EXPENSE_YEARS = list(range(2024, 2017, -1))

CURATED_COLUMNS = ["file_name", "line_no", "employee_id", "full_name", "department",
                   "annual_salary", "hire_date", "experience_level", "tenure_days", "state",
                   "country", "bonus_eligibility", "high_potential_flag"]


# ---------------------------------------------------------------- building blocks

def staff_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_lines")


def raw_staff(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw rows of every accepted line (no write)."""
    return accepted_staff_rows(check_staff_lines(staff_lines(spark, root)))


def curate(raw: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Derive the curated employee columns from typed raw rows, one row per input row."""
    today = as_of_date(as_of)
    years = calendar_years_between(F.col("hire_date"), today)
    tenure = days_between(F.col("hire_date"), today)
    keep = [c for c in ("landed_at",) if c in raw.columns]
    return raw.select(
        "file_name", "line_no", "employee_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "department",
        (F.lit(12) * F.col("salary")).cast("decimal(10,2)").alias("annual_salary"),
        "hire_date",
        F.when(years <= 1, "New Hire").when(years <= 5, "Mid-level").otherwise("Senior")
         .alias("experience_level"),
        tenure.cast("string").alias("tenure_days"),
        first_field(F.col("location"), "-").alias("state"),
        last_field(F.col("location"), "-").alias("country"),
        F.when(F.col("salary") >= 10000, "YES").otherwise("NO").alias("bonus_eligibility"),
        F.when(tenure >= 1095, "YES").otherwise("NO").alias("high_potential_flag"),
        *keep,
    )


def curated_staff(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return curate(raw_staff(spark, root), as_of)


# ---------------------------------------------------------------- loads

def staff_line_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every data line the raw load rejects, with the first failing check."""
    return rejected_staff_lines(check_staff_lines(staff_lines(spark, root)))


LOADED_LINES_SCHEMA = (RAW_SCHEMA_DDL + ", line string, reason string, outcome string")


def load_checked_lines(checked: DataFrame, table_dir: str, mode: str = "append") -> None:
    """Write checked lines once, split by outcome: ``accepted`` rows form the raw
    table and ``rejected`` lines the quarantine, so the input is parsed a single time."""
    staged = checked.select(*RAW_COLUMNS, "line", "reason",
                            F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"))
    write_table(staged, table_dir, mode, partition_by=["outcome"])


def raw_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed raw employee rows of a loaded-lines table."""
    return (spark.read.schema(LOADED_LINES_SCHEMA).parquet(table_dir)
            .where(F.col("outcome") == "accepted").select(*RAW_COLUMNS))


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rejected lines of a loaded-lines table, with their reasons."""
    return (spark.read.schema(LOADED_LINES_SCHEMA).parquet(table_dir)
            .where(F.col("outcome") == "rejected").select("file_name", "line_no", "line", "reason"))


def staff_raw_load(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load every landed file into the typed raw table; bad lines go to the quarantine.

    No file fails for a bad line: only that line is rejected.
    """
    work_dir = work_dir or new_work_dir(spark, "staff-raw")
    load_checked_lines(check_staff_lines(staff_lines(spark, root)), f"{work_dir}/lines")
    return raw_rows(spark, f"{work_dir}/lines")


def staff_strict_load(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """All-or-nothing load: one malformed line fails the load, and no raw table is written.

    The lines are parsed once, into a staging table split by outcome. Only if
    its rejected half is empty is the raw table written from it; else the load
    fails naming a bad file and line.
    """
    work_dir = work_dir or new_work_dir(spark, "staff-strict")
    staging, raw = f"{work_dir}/staging-{uuid.uuid4().hex[:12]}", f"{work_dir}/raw"
    load_checked_lines(check_staff_lines(staff_lines(spark, root)), staging)
    bad = quarantined_lines(spark, staging).orderBy("file_name", "line_no").limit(1).collect()
    if not bad:
        write_table(raw_rows(spark, staging), raw)
    remove_path(spark, staging)
    if bad:
        row = bad[0]
        raise ValueError(f"load rejected: {row.file_name} line {row.line_no} ({row.reason})")
    return spark.read.parquet(raw)


def first_landed_file(lines: DataFrame) -> str | None:
    first = lines.agg(F.min(F.struct("landed_at", "file_name")).alias("f")).first().f
    return None if first is None else first.file_name


def staff_load_named_file(spark: SparkSession, root: str, file: str | None = None,
                          work_dir: str | None = None) -> DataFrame:
    """Load one named file and ignore every other file in the landing area.

    Without a name, the earliest landed file (by landing time, then name) is
    loaded. A name that never landed is an error.
    """
    lines = staff_lines(spark, root)
    name = file if file is not None else first_landed_file(lines)
    one_file = lines.where(F.col("file_name") == F.lit(name))
    if name is None or not one_file.limit(1).collect():
        raise FileNotFoundError(f"no landed employee file named {name!r}")
    work_dir = work_dir or new_work_dir(spark, "staff-named")
    load_checked_lines(check_staff_lines(one_file), f"{work_dir}/lines")
    return raw_rows(spark, f"{work_dir}/lines")


def staff_curate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                 work_dir: str | None = None) -> DataFrame:
    """Full refresh: replace the whole curated table with rows derived from the raw rows."""
    work_dir = work_dir or new_work_dir(spark, "staff-curated")
    write_table(curated_staff(spark, root, as_of).select(*CURATED_COLUMNS),
                f"{work_dir}/curated", "overwrite")
    return spark.read.parquet(f"{work_dir}/curated")


def rows_for_new_ids(raw: DataFrame, existing_ids: DataFrame | None) -> DataFrame:
    """Rows to append when files are applied one at a time in landing order.

    A row is appended when its employee id is absent from the table before its
    file; rows of one file never block each other and a NULL id always goes in.
    Set-based: each id keeps the rows of the first file (landing time, then
    file name) that had it, among ids not yet in the table. The per-id minimum
    is a partially aggregated group-by, joined back on the id (adaptive
    execution splits a hot id's partition).
    """
    if existing_ids is not None:
        raw = missing_rows(raw, existing_ids, ["employee_id"])
    file_order = F.struct("landed_at", "file_name")
    first_file = (raw.where(F.col("employee_id").isNotNull())
                  .groupBy("employee_id").agg(F.min(file_order).alias("_first")))
    named = raw.join(first_file, "employee_id").where(file_order == F.col("_first")).select(*raw.columns)
    return named.unionByName(raw.where(F.col("employee_id").isNull()))


def append_new_employees(spark: SparkSession, raw: DataFrame, curated_path: str,
                         as_of=DEFAULT_AS_OF) -> None:
    """Append curated rows for ids the table lacks; earlier rows are never rewritten."""
    existing = spark.read.parquet(curated_path) if path_exists(spark, curated_path) else None
    new_rows = curate(rows_for_new_ids(raw, existing), as_of).select(*CURATED_COLUMNS)
    write_table(new_rows, curated_path, "append")


def staff_insert_new(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                     work_dir: str | None = None) -> DataFrame:
    """Append-only curated table: each employee id keeps the rows of the first file that had it."""
    work_dir = work_dir or new_work_dir(spark, "staff-insert-new")
    raw = accepted_staff_rows(check_staff_lines(staff_lines(spark, root)), extra=("landed_at",))
    append_new_employees(spark, raw, f"{work_dir}/curated", as_of)
    return spark.read.parquet(f"{work_dir}/curated")


# ---------------------------------------------------------------- analyses
# Each analysis is a function of curated rows (``*_of``), so it runs as well
# over a stored curated table; the function without the suffix derives the
# curated rows from the landing table first.

EARNER_COLUMNS = ["employee_id", "full_name", "annual_salary"]


def headcount_by_department_of(curated: DataFrame) -> DataFrame:
    return curated.groupBy("department").agg(F.count("*").alias("n"))


def headcount_by_country_of(curated: DataFrame) -> DataFrame:
    return curated.groupBy("country").agg(F.count("*").alias("n")).orderBy(F.col("country").asc_nulls_last())


def new_hires_of(curated: DataFrame) -> DataFrame:
    return (curated.where(F.col("experience_level") == "New Hire")
            .select("employee_id", "full_name", "hire_date").orderBy("hire_date"))


def hired_within_months_of(curated: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    today = as_of_date(as_of)
    return (curated.where((F.col("hire_date") > F.add_months(today, -months)) & (F.col("hire_date") <= today))
            .select("employee_id", "full_name", "hire_date").orderBy("hire_date"))


def top_earners_of(curated: DataFrame, k: int = 10) -> DataFrame:
    return top_k(curated.select(*EARNER_COLUMNS), "annual_salary", k, ["employee_id", "full_name"])


def top_earners_percent_of(curated: DataFrame, fraction: float = 0.1) -> DataFrame:
    rows = curated.select(*EARNER_COLUMNS)
    k = math.ceil(fraction * rows.count())
    return first_rows_in_order(rows, rank_order("annual_salary", True, ["employee_id", "full_name"]), k)


def top_earners_percent_approx_of(curated: DataFrame, fraction: float = 0.1, accuracy: int = 10000) -> DataFrame:
    rows = curated.select(*EARNER_COLUMNS)
    threshold = (rows.agg(F.percentile_approx("annual_salary", 1.0 - fraction, accuracy)
                          .cast("decimal(10,2)")).scalar())
    return rows.where(F.col("annual_salary") >= threshold).withColumn("threshold", threshold)


def salary_expense_of(curated: DataFrame, worked_days: bool = False) -> DataFrame:
    hire, pay = F.col("hire_date"), F.col("annual_salary")
    hire_year = F.year(hire)
    sums = []
    for year in EXPENSE_YEARS:
        if worked_days:
            year_end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
            in_year = pay.cast("double") * (F.datediff(year_end, hire) + 1) / F.dayofyear(year_end)
        else:
            in_year = pay.cast("double") * (F.dayofyear(hire) - 1) / 365.0
        expense = (F.when(hire.isNull() | pay.isNull(), None)
                   .when(hire_year > year, F.lit(0.0))
                   .when(hire_year < year, pay.cast("double"))
                   .otherwise(in_year))
        sums.append(F.sum(expense).alias(f"salary_{year}"))
    return curated.groupBy("department").agg(*sums)


def long_tenure_count_of(curated: DataFrame, as_of=DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    since = calendar_years_between(F.col("hire_date"), as_of_date(as_of))
    return curated.agg(F.count_if(since >= years).cast("bigint").alias("more_than_5_years"))


def staff_level_mix_of(curated: DataFrame) -> DataFrame:
    return (curated.groupBy("department", "experience_level")
            .agg(F.count("*").alias("n"),
                 F.count_if(F.col("bonus_eligibility") == "YES").cast("bigint").alias("bonus_yes"),
                 F.count_if(F.col("high_potential_flag") == "YES").cast("bigint").alias("high_potential_yes")))


def headcount_by_department(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Curated rows per department (exact text; NULL is a group)."""
    return headcount_by_department_of(curated_staff(spark, root, as_of))


def headcount_by_country(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Curated rows per country, sorted by country (code-point order, NULL last)."""
    return headcount_by_country_of(curated_staff(spark, root, as_of))


def new_hires(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows classed ``New Hire`` (hired this calendar year or last, or later), by hire date."""
    return new_hires_of(curated_staff(spark, root, as_of))


def hired_within_months(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Rows hired after ``as_of`` minus ``months`` calendar months and not after ``as_of``."""
    return hired_within_months_of(curated_staff(spark, root, as_of), as_of, months)


def top_earners(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k rows with the highest annual salary (a NULL salary ranks first)."""
    return top_earners_of(curated_staff(spark, root, as_of), k)


def top_earners_percent(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, fraction: float = 0.1) -> DataFrame:
    """The first ceil(fraction x rows) rows by annual salary, exactly."""
    return top_earners_percent_of(curated_staff(spark, root, as_of), fraction)


def top_earners_percent_approx(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                               fraction: float = 0.1, accuracy: int = 10000) -> DataFrame:
    """Rows at or above an estimated (1 - fraction) salary quantile, in one pass.

    The quantile sketch merges per partition, so this costs one aggregate and
    one filter however large the table is; the rank error is about
    1/accuracy of the non-null rows.
    """
    return top_earners_percent_approx_of(curated_staff(spark, root, as_of), fraction, accuracy)


def salary_expense_by_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expense per department and year 2018-2024; the hire year is charged
    annual salary x (day of year - 1) / 365, so a 1 January hire costs 0 that year."""
    return salary_expense_of(curated_staff(spark, root, as_of), worked_days=False)


def salary_expense_worked(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expense per department and year 2018-2024, charging the hire year for days worked."""
    return salary_expense_of(curated_staff(spark, root, as_of), worked_days=True)


def long_tenure_count(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """Number of rows with at least ``years`` calendar years since hire; always one row."""
    return long_tenure_count_of(curated_staff(spark, root, as_of), as_of, years)


def staff_level_mix(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headcount, bonus-eligible and high-potential counts per department and level."""
    return staff_level_mix_of(curated_staff(spark, root, as_of))


def staff_repeated_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed employee files that are exact copies of an earlier file under another name.

    The raw load keeps such copies (each file loads); this report lets a data
    team see which loads doubled rows.
    """
    from tidemark.sources.repeats import repeated_files
    return repeated_files(staff_lines(spark, root).select("file_name", "landed_at", "line_no", "line"))
