"""The product queries with a closed form, restated as plain SQL (DuckDB dialect)."""

_PRODUCT = "productid, productname, category, price, stockquantity, supplier, rating"

PRODUCT_CHANGE_FEED = f"""
SELECT row_id, loaded_at, 'INSERT' AS action, {_PRODUCT} FROM product_feed
WHERE loaded_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""

PRODUCT_MERGE_SCD1 = f"""
SELECT {_PRODUCT} FROM (
    SELECT *, row_number() OVER (PARTITION BY productid ORDER BY loaded_at DESC, row_id DESC) AS rn
    FROM product_feed WHERE productid IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT {_PRODUCT} FROM product_feed WHERE productid IS NULL
"""

PRODUCT_SCD1_BY_EXTRACT_DATE = f"""
SELECT {_PRODUCT}, extract_date FROM (
    SELECT *, row_number() OVER (PARTITION BY productid
                                 ORDER BY extract_date DESC, loaded_at DESC, row_id DESC) AS rn
    FROM product_feed WHERE productid IS NOT NULL
) WHERE rn = 1
"""

# With the change test that sees NULLs, the load-by-load merge keeps the
# last loaded row of every product id, so it has this closed form.
PRODUCT_SCD1_NULL_SAFE = PRODUCT_MERGE_SCD1
