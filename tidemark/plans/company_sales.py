"""Company sales workload: nested JSON with names as object keys -> leaf rows -> analyses.

A document is ``{"companies": {C: {..., "regions": {R: {..., "products": {P: {...}}}}}}}``.
Company, region and product names are keys, so the document is read as maps
(never by schema inference, which would turn every company into a column).
The three levels are flattened inside the row with nested ``transform`` over
``map_entries`` and one ``explode``, so no shuffle is involved. Company and
region totals are copied to every leaf row and never summed; the analyses
sum only leaf values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_sum

from tidemark.functions.json_values import as_object, field, json_double, unconverted
from tidemark.operators.ranking import bottom_k, top_k
from tidemark.session import new_work_dir
from tidemark.sources.json_docs import classify_rejected, document_reason, with_parsed_document
from tidemark.sources.tables import read_table, rows_where, write_table

LEAF_COLUMNS = ["companies", "sales_period", "total_revenue", "total_units_sold", "regions",
                "total_sales", "products", "units_sold", "revenue"]
FLAT_COLUMNS = ["report_id"] + LEAF_COLUMNS
DOC_COLUMNS = ["report_id", "file_name", "landed_at", "body"]


def _entries(v: str, key: str) -> str:
    """Entries of the object under ``key`` of ``v``; NULL when missing or not an object."""
    return f"map_entries({as_object(field(v, key))})"


def _extracted_sql(doc: str) -> str:
    """The document's three levels with every field pulled out once.

    ``array<struct<name, sales_period, total_revenue, total_units_sold, regions:
    array<struct<name, total_sales, products: array<struct<name, units_sold,
    revenue>>>>>>`` with the values still as variants; a level that is
    missing or not an object is NULL.
    """
    products = (f"transform({_entries('r.value', 'products')}, p -> named_struct('name', p.key, "
                f"'units_sold', {field('p.value', 'units_sold')}, 'revenue', {field('p.value', 'revenue')}))")
    regions = (f"transform({_entries('c.value', 'regions')}, r -> named_struct('name', r.key, "
               f"'total_sales', {field('r.value', 'total_sales')}, 'products', {products}))")
    return (f"transform({_entries(doc, 'companies')}, c -> named_struct('name', c.key, "
            f"'sales_period', {field('c.value', 'sales_period')}, "
            f"'total_revenue', {field('c.value', 'total_revenue')}, "
            f"'total_units_sold', {field('c.value', 'total_units_sold')}, 'regions', {regions}))")


def _leaves_sql(companies: str) -> str:
    number = {k: json_double(v) for k, v in [("total_revenue", "c.total_revenue"),
                                                ("total_units_sold", "c.total_units_sold"),
                                                ("total_sales", "r.total_sales"),
                                                ("units_sold", "p.units_sold"), ("revenue", "p.revenue")]}
    leaf = (f"named_struct('companies', c.name, "
            f"'sales_period', try_variant_get(c.sales_period, '$', 'string'), "
            f"'total_revenue', {number['total_revenue']}, 'total_units_sold', {number['total_units_sold']}, "
            f"'regions', r.name, 'total_sales', {number['total_sales']}, 'products', p.name, "
            f"'units_sold', {number['units_sold']}, 'revenue', {number['revenue']})")
    regions = f"flatten(filter(transform(c.regions, r -> transform(r.products, p -> {leaf})), x -> x IS NOT NULL))"
    return f"flatten(filter(transform({companies}, c -> {regions}), x -> x IS NOT NULL))"


def _bad_value_sql(companies: str) -> str:
    def bad(v: str) -> str:
        return unconverted(v, json_double(v))
    product_bad = f"exists(r.products, p -> {bad('p.units_sold')} OR {bad('p.revenue')})"
    region_bad = f"exists(c.regions, r -> {bad('r.total_sales')} OR coalesce({product_bad}, false))"
    company_bad = (f"exists({companies}, c -> {bad('c.total_revenue')} OR {bad('c.total_units_sold')} "
                   f"OR coalesce({region_bad}, false))")
    return f"coalesce({company_bad}, false)"


def check_company_reports(reports: DataFrame) -> DataFrame:
    """Each document with ``reason`` (NULL when it loads) and ``leaves``, its typed leaf rows."""
    parsed = with_parsed_document(reports.select(*[c for c in DOC_COLUMNS if c in reports.columns]))
    extracted = parsed.withColumn("_companies", F.expr(_extracted_sql("_doc")))
    not_object = F.expr(f"{as_object('_doc')} IS NULL")
    reason = document_reason((not_object, "not_object"), F.expr(_bad_value_sql("_companies")))
    return (extracted.withColumn("reason", reason)
            .withColumn("leaves", F.expr(_leaves_sql("_companies")))
            .drop("_wrapped", "_doc", "_companies"))


def explode_leaves(checked: DataFrame) -> DataFrame:
    """One row per (company, region, product) leaf of every loaded document."""
    loaded_leaves = F.when(F.col("reason").isNull(), F.col("leaves"))
    return (checked.select("report_id", F.explode(loaded_leaves).alias("leaf"))
            .select("report_id", *[F.col(f"leaf.{c}").alias(c) for c in LEAF_COLUMNS]))


def rejected_reports(checked: DataFrame) -> DataFrame:
    """Rejected documents with their first failing reason."""
    return classify_rejected(rows_where(checked.select("report_id", "file_name", "body", "reason"),
                                        F.col("reason").isNotNull())).drop("body")


def company_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "company_reports")


def flat_sales(spark: SparkSession, root: str) -> DataFrame:
    """The flattened leaf rows (lazy, nothing written)."""
    return explode_leaves(check_company_reports(company_reports(spark, root)))


def load_company_reports(reports: DataFrame, raw_path: str, flat_path: str, quarantine_path: str) -> None:
    """Load one unit of documents: raw table (parsed once), flat table, quarantine.

    Rewriting the same unit gives the same tables, so a replayed load is harmless.
    """
    spark = reports.sparkSession
    write_table(check_company_reports(reports), raw_path, "overwrite")
    raw = spark.read.parquet(raw_path)
    write_table(explode_leaves(raw), flat_path, "overwrite")
    rejected = raw.where(F.col("reason").isNotNull()).select("report_id", "file_name", "body", "reason")
    write_table(classify_rejected(rejected).drop("body"), quarantine_path, "overwrite")


def company_sales_flatten(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load every landed company sales document and return the flat sales table."""
    work_dir = work_dir or new_work_dir(spark, "company-sales")
    load_company_reports(company_reports(spark, root), f"{work_dir}/raw", f"{work_dir}/flat",
                         f"{work_dir}/quarantine")
    return spark.read.parquet(f"{work_dir}/flat")


def company_report_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every company sales document that cannot be loaded, with the first failing reason."""
    return rejected_reports(check_company_reports(company_reports(spark, root)))


# ---------------------------------------------------------------- analyses
# Each analysis is a function of the flat leaf rows (``*_of``), published as a
# query over the landing table by the function without the suffix.

def revenue_by_company_of(flat: DataFrame) -> DataFrame:
    return flat.groupBy("companies").agg(exact_sum("revenue").alias("company_revenue"))


def top_companies_of(company_revenue: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k(company_revenue, "company_revenue", k, ["companies"])
    return ranked.select("companies", F.col("company_revenue").alias("highest_revenue"))


def lowest_unit_regions_of(flat: DataFrame, k: int = 2) -> DataFrame:
    totals = flat.groupBy("regions").agg(exact_sum("units_sold").alias("regions_units_sold"))
    return bottom_k(totals, "regions_units_sold", k, ["regions"])


def top_revenue_product_of(flat: DataFrame) -> DataFrame:
    totals = flat.groupBy("products").agg(exact_sum("revenue").alias("product_revenue"))
    return top_k(totals, "product_revenue", 1, ["products"])


def fewest_units_product_of(flat: DataFrame) -> DataFrame:
    totals = flat.groupBy("products").agg(exact_sum("units_sold").alias("product_units_sold"))
    return bottom_k(totals, "product_units_sold", 1, ["products"])


def top_region_for_product_of(flat: DataFrame, product: str = "laptop") -> DataFrame:
    totals = (flat.where(F.col("products") == product)
              .groupBy("regions").agg(exact_sum("units_sold").alias("regions_units_sold")))
    return top_k(totals, "regions_units_sold", 1, ["regions"])


def weakest_markets_for_product_of(flat: DataFrame, product: str = "smartphone", k: int = 3) -> DataFrame:
    totals = (flat.where(F.col("products") == product)
              .groupBy("companies", "regions").agg(exact_sum("revenue").alias("companies_regions_revenue")))
    return bottom_k(totals, "companies_regions_revenue", k, ["companies", "regions"])


def company_revenue_by_period_of(flat: DataFrame) -> DataFrame:
    return (flat.groupBy("companies", "sales_period")
            .agg(exact_sum("revenue").alias("revenue"), exact_sum("units_sold").alias("units"),
                 F.countDistinct("report_id").alias("n_reports")))


def company_total_check_of(flat: DataFrame, tolerance: float = 0.01) -> DataFrame:
    per_doc = (flat.groupBy("report_id", "companies")
               .agg(F.max("total_revenue").alias("reported_revenue"),
                    exact_sum("revenue").alias("leaf_revenue")))
    both = F.col("reported_revenue").isNotNull() & F.col("leaf_revenue").isNotNull()
    return per_doc.withColumn(
        "matches", F.when(both, F.abs(F.col("reported_revenue") - F.col("leaf_revenue")) <= tolerance))


def revenue_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Leaf revenue per company across all documents and periods."""
    return revenue_by_company_of(flat_sales(spark, root))


def top_companies(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k companies with the highest leaf revenue."""
    return top_companies_of(revenue_by_company(spark, root), k)


def lowest_unit_regions(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The k regions with the fewest units sold."""
    return lowest_unit_regions_of(flat_sales(spark, root), k)


def top_revenue_product(spark: SparkSession, root: str) -> DataFrame:
    """The product with the highest summed revenue."""
    return top_revenue_product_of(flat_sales(spark, root))


def fewest_units_product(spark: SparkSession, root: str) -> DataFrame:
    """The product with the fewest units sold."""
    return fewest_units_product_of(flat_sales(spark, root))


def top_region_for_product(spark: SparkSession, root: str, product: str = "laptop") -> DataFrame:
    """The region selling the most units of one product (exact name)."""
    return top_region_for_product_of(flat_sales(spark, root), product)


def weakest_markets_for_product(spark: SparkSession, root: str, product: str = "smartphone",
                                k: int = 3) -> DataFrame:
    """The k (company, region) pairs with the lowest revenue for one product."""
    return weakest_markets_for_product_of(flat_sales(spark, root), product, k)


def company_revenue_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Leaf revenue, units and contributing documents per company and sales period."""
    return company_revenue_by_period_of(flat_sales(spark, root))


def company_total_check(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Reported company revenue against the sum of its leaves in the same document."""
    return company_total_check_of(flat_sales(spark, root), tolerance)
