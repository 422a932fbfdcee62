"""The employee queries restated as plain SQL (DuckDB dialect) over the landing table.

Written independently of the Spark code, from the rules alone, so the two can
be compared on the same tables. ``as_of`` is fixed at 2025-01-01.
"""

# Lines checked and typed by the raw-load rules, then derived into curated rows.
_BASE = r"""
WITH lines AS (
    SELECT file_name, landed_at, line_no, line,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM staff_lines WHERE line_no <> 1
), fields AS (
    SELECT file_name, landed_at, line_no, line, string_split(text, ',') AS f
    FROM lines WHERE text <> ''
), checked AS (
    SELECT *, NULLIF(f[5], '') AS salary_text, NULLIF(f[6], '') AS date_text,
        CASE
            WHEN len(f) <> 7 THEN 'field_count'
            WHEN NULLIF(f[5], '') IS NOT NULL AND NOT coalesce(
                 regexp_full_match(f[5], '-?[0-9]+(\.[0-9]{1,2})?')
                 AND abs(TRY_CAST(f[5] AS DECIMAL(38,2))) <= 8333333.33, false) THEN 'bad_salary'
            WHEN NULLIF(f[6], '') IS NOT NULL AND NOT coalesce(
                 regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND TRY_CAST(f[6] AS DATE) IS NOT NULL, false) THEN 'bad_date'
        END AS reason
    FROM fields
), raw AS (
    SELECT file_name, landed_at, line_no, NULLIF(f[1], '') AS employee_id,
           NULLIF(f[2], '') AS first_name, NULLIF(f[3], '') AS last_name,
           NULLIF(f[4], '') AS department, CAST(salary_text AS DECIMAL(10,2)) AS salary,
           CAST(date_text AS DATE) AS hire_date, NULLIF(f[7], '') AS location
    FROM checked WHERE reason IS NULL
), curated AS (
    SELECT file_name, landed_at, line_no, employee_id,
           first_name || ' ' || last_name AS full_name, department,
           CAST(12 * salary AS DECIMAL(10,2)) AS annual_salary, hire_date,
           CASE WHEN 2025 - year(hire_date) <= 1 THEN 'New Hire'
                WHEN 2025 - year(hire_date) <= 5 THEN 'Mid-level' ELSE 'Senior' END AS experience_level,
           CAST(date_diff('day', hire_date, DATE '2025-01-01') AS VARCHAR) AS tenure_days,
           split_part(location, '-', 1) AS state, split_part(location, '-', -1) AS country,
           CASE WHEN salary >= 10000 THEN 'YES' ELSE 'NO' END AS bonus_eligibility,
           CASE WHEN date_diff('day', hire_date, DATE '2025-01-01') >= 1095 THEN 'YES' ELSE 'NO' END
               AS high_potential_flag
    FROM raw
)
"""

RAW_COLUMNS = "file_name, line_no, employee_id, first_name, last_name, department, salary, hire_date, location"
CURATED_COLUMNS = ("file_name, line_no, employee_id, full_name, department, annual_salary, hire_date, "
                   "experience_level, tenure_days, state, country, bonus_eligibility, high_potential_flag")

STAFF_LINE_ERRORS = _BASE + "SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"

STAFF_RAW_LOAD = _BASE + f"SELECT {RAW_COLUMNS} FROM raw"

STAFF_LOAD_NAMED_FILE = _BASE + f"""
SELECT {RAW_COLUMNS} FROM raw
WHERE file_name = (SELECT file_name FROM staff_lines ORDER BY landed_at, file_name LIMIT 1)
"""

STAFF_CURATE = _BASE + f"SELECT {CURATED_COLUMNS} FROM curated"

STAFF_INSERT_NEW = _BASE + f""", first_time AS (
    SELECT employee_id, min(landed_at) AS t FROM curated WHERE employee_id IS NOT NULL GROUP BY employee_id
), first_file AS (
    SELECT c.employee_id, f.t, min(c.file_name) AS file_name
    FROM curated c JOIN first_time f ON c.employee_id = f.employee_id AND c.landed_at = f.t
    GROUP BY c.employee_id, f.t
)
SELECT {CURATED_COLUMNS} FROM curated c
WHERE c.employee_id IS NULL
   OR EXISTS (SELECT 1 FROM first_file f WHERE f.employee_id = c.employee_id
              AND f.t = c.landed_at AND f.file_name = c.file_name)
"""

HEADCOUNT_BY_DEPARTMENT = _BASE + "SELECT department, count(*) AS n FROM curated GROUP BY department"

HEADCOUNT_BY_COUNTRY = _BASE + """
SELECT country, count(*) AS n FROM curated GROUP BY country ORDER BY country ASC NULLS LAST
"""

NEW_HIRES = _BASE + """
SELECT employee_id, full_name, hire_date FROM curated WHERE experience_level = 'New Hire' ORDER BY hire_date
"""

HIRED_WITHIN_MONTHS = _BASE + """
SELECT employee_id, full_name, hire_date FROM curated
WHERE hire_date > DATE '2024-01-01' AND hire_date <= DATE '2025-01-01' ORDER BY hire_date
"""

TOP_EARNERS = _BASE + """
SELECT employee_id, full_name, annual_salary FROM curated
ORDER BY annual_salary DESC NULLS FIRST, employee_id ASC NULLS LAST, full_name ASC NULLS LAST LIMIT 10
"""

TOP_EARNERS_PERCENT = _BASE + """, ranked AS (
    SELECT employee_id, full_name, annual_salary,
           row_number() OVER (ORDER BY annual_salary DESC NULLS FIRST, employee_id ASC NULLS LAST,
                              full_name ASC NULLS LAST) AS rn
    FROM curated
)
SELECT employee_id, full_name, annual_salary FROM ranked
WHERE rn <= (SELECT ceil(0.1 * count(*)) FROM curated)
"""


def _expense(worked: bool) -> str:
    columns = []
    for year in range(2024, 2017, -1):
        if worked:
            part = (f"CAST(annual_salary AS DOUBLE) * (date_diff('day', hire_date, DATE '{year}-12-31') + 1) "
                    f"/ dayofyear(DATE '{year}-12-31')")
        else:
            part = "CAST(annual_salary AS DOUBLE) * (dayofyear(hire_date) - 1) / 365.0"
        columns.append(
            f"sum(CASE WHEN hire_date IS NULL OR annual_salary IS NULL THEN NULL "
            f"WHEN year(hire_date) > {year} THEN 0.0 "
            f"WHEN year(hire_date) < {year} THEN CAST(annual_salary AS DOUBLE) ELSE {part} END) AS salary_{year}")
    return _BASE + f"SELECT department, {', '.join(columns)} FROM curated GROUP BY department"


SALARY_EXPENSE_BY_YEAR = _expense(worked=False)
SALARY_EXPENSE_WORKED = _expense(worked=True)

LONG_TENURE_COUNT = _BASE + """
SELECT CAST(count(*) FILTER (WHERE 2025 - year(hire_date) >= 5) AS BIGINT) AS more_than_5_years FROM curated
"""

STAFF_LEVEL_MIX = _BASE + """
SELECT department, experience_level, count(*) AS n,
       CAST(count(*) FILTER (WHERE bonus_eligibility = 'YES') AS BIGINT) AS bonus_yes,
       CAST(count(*) FILTER (WHERE high_potential_flag = 'YES') AS BIGINT) AS high_potential_yes
FROM curated GROUP BY department, experience_level
"""
