"""The repeat reports restated as plain SQL (DuckDB dialect) over the landing tables."""

STAFF_REPEATED_FILES = """
WITH files AS (
    SELECT file_name, landed_at, count(*) AS n_lines,
           list(struct_pack(n := line_no, l := line) ORDER BY line_no) AS content
    FROM staff_lines GROUP BY file_name, landed_at
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY landed_at, file_name) AS rn,
           first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS first_file_name,
           first_value(landed_at) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS first_landed_at
    FROM files
)
SELECT file_name, landed_at, n_lines, first_file_name, first_landed_at FROM ranked WHERE rn > 1
"""

PURCHASE_REPEATED_DOCUMENTS = """
SELECT d.doc_id, d.file_name, d.landed_at, f.first_doc_id
FROM purchase_docs d
JOIN (SELECT body, first(doc_id ORDER BY landed_at, doc_id) AS first_doc_id
      FROM purchase_docs GROUP BY body) f USING (body)
WHERE d.doc_id <> f.first_doc_id
"""
