"""The stage listing restated as plain SQL (DuckDB dialect) over the landing tables."""

STAGE_FILE_LISTING = """
SELECT 'employees' AS stage, file_name, landed_at, count(*) AS n_records FROM staff_lines GROUP BY ALL
UNION ALL
SELECT 'purchases', file_name, landed_at, count(*) FROM purchase_docs GROUP BY ALL
UNION ALL
SELECT 'company_sales', file_name, landed_at, count(*) FROM company_reports GROUP BY ALL
UNION ALL
SELECT 'products', file_name, loaded_at, count(*) FROM product_feed GROUP BY ALL
"""
