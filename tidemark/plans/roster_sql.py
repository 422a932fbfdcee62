"""The roster history queries restated as plain SQL (DuckDB dialect) over the change log.

A state is the inserted rows minus the deleted rows as multisets: a signed
count per distinct row, expanded back with ``range``.
"""

_ROW = "employee_id, first_name, last_name, department, salary, hire_date"
_UNDO = "DELETE FROM employee WHERE employee_id IN (''E2'', ''E7'')"


def _state(log_filter: str = "TRUE") -> str:
    return f"""(
    SELECT {_ROW} FROM (
        SELECT {_ROW}, unnest(range(CAST(n AS BIGINT))) AS copy FROM (
            SELECT {_ROW}, sum(CASE change WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN -1 ELSE 0 END) AS n
            FROM roster_log WHERE {log_filter} GROUP BY ALL
        ) WHERE n > 0
    )
)"""


_TARGET = f"""(
    SELECT committed_at, stmt_id FROM roster_log WHERE stmt_text = '{_UNDO}'
    ORDER BY committed_at, stmt_id LIMIT 1
)"""
_BEFORE_TARGET = (f"(committed_at < (SELECT committed_at FROM {_TARGET}) OR "
                  f"(committed_at = (SELECT committed_at FROM {_TARGET}) AND stmt_id < (SELECT stmt_id FROM {_TARGET})))")

ROSTER_CURRENT = f"SELECT * FROM {_state()}"

ROSTER_AS_OF_TIME = f"SELECT * FROM {_state("committed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'")}"

ROSTER_BEFORE_STATEMENT = f"SELECT * FROM {_state(_BEFORE_TARGET)}"

ROSTER_STATEMENT_HISTORY = """
SELECT stmt_id, row_number() OVER (ORDER BY committed_at, stmt_id) AS seq, committed_at, stmt_text,
       rows_inserted, rows_deleted
FROM (
    SELECT stmt_id, min(committed_at) AS committed_at, min(stmt_text) AS stmt_text,
           CAST(count(*) FILTER (WHERE change = 'INSERT') AS BIGINT) AS rows_inserted,
           CAST(count(*) FILTER (WHERE change = 'DELETE') AS BIGINT) AS rows_deleted
    FROM roster_log GROUP BY stmt_id
)
"""

ROSTER_STATEMENT_CHANGES = f"""
SELECT change, {_ROW}, count(*) AS n FROM roster_log
WHERE stmt_id = (SELECT stmt_id FROM {_TARGET}) GROUP BY ALL
"""

ROSTER_DELETE_WHERE = f"SELECT * FROM {_state()} WHERE department = 'Legal'"

ROSTER_RESTORE_DELETED = f"""
SELECT * FROM {_state(_BEFORE_TARGET)} b
WHERE b.employee_id IS NULL
   OR b.employee_id NOT IN (SELECT employee_id FROM {_state()} WHERE employee_id IS NOT NULL)
"""

ROSTER_DELETE_AND_RECOVER = f"""
WITH s0 AS (SELECT * FROM {_state()}),
     s1 AS (SELECT * FROM s0 WHERE NOT coalesce(department = 'Legal', false))
SELECT * FROM s1
UNION ALL
SELECT * FROM s0
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM s1 WHERE employee_id IS NOT NULL)
"""

ROSTER_INSERT_VALUES = f"""
SELECT * FROM {_state()}
UNION ALL
SELECT * FROM (VALUES ('X1', 'Ann', 'Vale', 'Legal', 50000.5::DOUBLE, DATE '2020-01-15'),
                      ('X2', 'Bo', 'Rin', NULL, NULL::DOUBLE, DATE '2019-02-28'),
                      ('X1', 'Ann', 'Vale', 'Legal', 50000.5::DOUBLE, DATE '2020-01-15'))
"""
