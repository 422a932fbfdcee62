"""The purchase and company sales analyses as named views that outlive a session.

A view is stored as its SQL text, never as its result. Any later session opens
the stored views and sees the flat tables as they are then. Some views read
others: ``top_region`` reads ``sales_by_region``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_sum
from tidemark.plans import company_sales as sales
from tidemark.plans import purchases
from tidemark.session import new_work_dir
from tidemark.sources.tables import write_table
from tidemark.streaming.file_loads import batch_folder

DEFAULT_CUT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _total(column: str) -> str:
    """``exact_sum`` in SQL."""
    part = f"coalesce(try_cast({column} AS decimal(28,12)), 0)"
    return (f"cast(sum(if({column} IS NULL, NULL, {part})) AS double) "
            f"+ sum({column} - cast({part} AS double))")


def _lowest(value: str, *ties: str) -> str:
    return "ORDER BY " + ", ".join(f"{c} ASC NULLS LAST" for c in (value, *ties))


def _highest(value: str, *ties: str) -> str:
    return f"ORDER BY {value} DESC NULLS FIRST, " + ", ".join(f"{c} ASC NULLS LAST" for c in ties)


# (view name, view it reads, definition)
VIEWS = [
    ("sales_by_region", "purchase_flat",
     f"SELECT region, {_total('totalsales')} AS region_total_sales FROM purchase_flat GROUP BY region"),
    ("top_region", "sales_by_region",
     "SELECT region, region_total_sales AS highest_total_sales FROM sales_by_region "
     "WHERE region_total_sales = (SELECT max(region_total_sales) FROM sales_by_region)"),
    ("quantity_by_brand", "purchase_flat",
     "SELECT productbrand, sum(quantity) AS total_quantity FROM purchase_flat GROUP BY productbrand"),
    ("least_sold_brand", "quantity_by_brand",
     "SELECT productbrand, total_quantity AS least_total_quantity FROM quantity_by_brand "
     "WHERE total_quantity = (SELECT min(total_quantity) FROM quantity_by_brand)"),
    ("largest_purchase", "purchase_flat",
     "SELECT customerid, name, productbrand, totalsales FROM purchase_flat "
     + _highest("totalsales", "customerid", "name", "productbrand") + " LIMIT 1"),
    ("cheapest_products", "purchase_flat",
     "SELECT productname, productbrand, priceperunit FROM purchase_flat "
     "WHERE priceperunit = (SELECT min(priceperunit) FROM purchase_flat)"),
    ("best_selling_products", "purchase_flat",
     f"SELECT productname, productbrand, {_total('totalsales')} AS product_sale FROM purchase_flat "
     "GROUP BY productname, productbrand " + _highest("product_sale", "productname", "productbrand") + " LIMIT 5"),
    ("lowest_sales_countries", "purchase_flat",
     f"SELECT country, {_total('totalsales')} AS country_sale FROM purchase_flat GROUP BY country "
     + _lowest("country_sale", "country") + " LIMIT 5"),
    ("revenue_by_company", "sales_flat",
     f"SELECT companies, {_total('revenue')} AS company_revenue FROM sales_flat GROUP BY companies"),
    ("top_companies", "revenue_by_company",
     "SELECT companies, company_revenue AS highest_revenue FROM revenue_by_company "
     + _highest("highest_revenue", "companies") + " LIMIT 3"),
    ("lowest_unit_regions", "sales_flat",
     f"SELECT regions, {_total('units_sold')} AS regions_units_sold FROM sales_flat GROUP BY regions "
     + _lowest("regions_units_sold", "regions") + " LIMIT 2"),
    ("top_revenue_product", "sales_flat",
     f"SELECT products, {_total('revenue')} AS product_revenue FROM sales_flat GROUP BY products "
     + _highest("product_revenue", "products") + " LIMIT 1"),
    ("fewest_units_product", "sales_flat",
     f"SELECT products, {_total('units_sold')} AS product_units_sold FROM sales_flat GROUP BY products "
     + _lowest("product_units_sold", "products") + " LIMIT 1"),
    ("top_region_for_product", "sales_flat",
     f"SELECT regions, {_total('units_sold')} AS regions_units_sold FROM sales_flat WHERE products = 'laptop' "
     "GROUP BY regions " + _highest("regions_units_sold", "regions") + " LIMIT 1"),
    ("weakest_markets_for_product", "sales_flat",
     f"SELECT companies, regions, {_total('revenue')} AS companies_regions_revenue FROM sales_flat "
     "WHERE products = 'smartphone' GROUP BY companies, regions "
     + _lowest("companies_regions_revenue", "companies", "regions") + " LIMIT 3"),
]


def save_views(spark: SparkSession, views_dir: str, purchase_flat: str, sales_flat: str) -> None:
    """Store the definitions of all views over the flat tables at the two paths."""
    tables = [("purchase_flat", None, f"SELECT * FROM parquet.`{purchase_flat}`"),
              ("sales_flat", None, f"SELECT * FROM parquet.`{sales_flat}`")]
    rows = [(n, *view) for n, view in enumerate(tables + VIEWS)]
    write_table(spark.createDataFrame(rows, "position int, view_name string, reads string, definition string")
                .coalesce(1), views_dir)


def open_views(spark: SparkSession, views_dir: str) -> list[tuple[str, str]]:
    """Make the stored views readable by name in this session; returns (view, view it reads)."""
    stored = spark.read.parquet(views_dir).orderBy("position").collect()
    for view in stored:
        spark.sql(view.definition).createOrReplaceTempView(view.view_name)
    return [(view.view_name, view.reads) for view in stored if view.reads]


def analysis_views(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load both flat tables, save and open the views, and list them with their row counts."""
    work_dir = work_dir or new_work_dir(spark, "analysis-views")
    purchases.purchases_flatten(spark, root, f"{work_dir}/purchases")
    sales.company_sales_flatten(spark, root, f"{work_dir}/company_sales")
    save_views(spark, f"{work_dir}/views", f"{work_dir}/purchases/flat", f"{work_dir}/company_sales/flat")
    counts = [spark.table(view).agg(F.count("*").alias("n_rows"))
              .select(F.lit(view).alias("view_name"), F.lit(reads).alias("reads"), "n_rows")
              for view, reads in open_views(spark, f"{work_dir}/views")]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def saved_analysis_views(spark: SparkSession, root: str, cut: dt.datetime = DEFAULT_CUT,
                         work_dir: str | None = None) -> DataFrame:
    """Save the views over documents landed before ``cut``, append the others, and read every view in a new session.

    Returns each view's number of rows and the sum of its last column.
    """
    work_dir = work_dir or new_work_dir(spark, "saved-views")
    early = F.coalesce(F.col("landed_at") < F.lit(cut).cast("timestamp"), F.lit(False))
    for number, part in enumerate((early, ~early)):
        for name, docs, load in (("purchases", purchases.purchase_docs(spark, root), purchases.load_purchase_docs),
                                 ("sales", sales.company_reports(spark, root), sales.load_company_reports)):
            load(docs.where(part), *[batch_folder(f"{work_dir}/{name}/{t}", number)
                                     for t in ("raw", "flat", "quarantine")])
        if number == 0:
            save_views(spark, f"{work_dir}/views", f"{work_dir}/purchases/flat", f"{work_dir}/sales/flat")
    later = spark.newSession()
    rows = []
    for view, _ in open_views(later, f"{work_dir}/views"):
        table = later.table(view)
        last = F.col(table.columns[-1]).cast("double")
        rows.append((view, *table.agg(F.count("*"), exact_sum(last)).first()))
    return spark.createDataFrame(rows, "view_name string, n_rows bigint, total double")
