"""Purchase workload: landed JSON arrays -> one typed row per purchase -> sales analyses.

Each landed document is a JSON array of purchase objects. A document loads
only if it is one complete JSON value with no repeated key, its root is an
array of objects, and every present non-null field converts to its column
type; otherwise it is rejected whole and quarantined with its first failing
reason. Validation and flattening are row-local higher-order functions over
the parsed document, then one ``posexplode``: no shuffle until an analysis
groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import exact_sum

from tidemark.functions.json_values import (as_array, as_object, field, json_bigint_rounded,
                                            json_double, json_iso_date, json_string, unconverted)
from tidemark.operators.ranking import bottom_k, computed_once, rows_at_extreme, top_k
from tidemark.session import new_work_dir
from tidemark.sources.json_archive import BrokenArchive, array_objects
from tidemark.sources.json_docs import classify_rejected, document_reason, with_parsed_document
from tidemark.sources.repeats import repeated_documents, text_copies
from tidemark.sources.tables import read_table, rows_where, write_table

# Purchase object keys, in column order, with how each converts.
PURCHASE_FIELDS = [
    ("customerid", json_bigint_rounded),
    ("name", json_string),
    ("email", json_string),
    ("region", json_string),
    ("country", json_string),
    ("productname", json_string),
    ("productbrand", json_string),
    ("category", json_string),
    ("quantity", json_bigint_rounded),
    ("priceperunit", json_double),
    ("totalsales", json_double),
    ("purchasemode", json_string),
    ("modeofpayment", json_string),
    ("purchasedate", json_iso_date),
]
PURCHASE_COLUMNS = [name for name, _ in PURCHASE_FIELDS]
FLAT_COLUMNS = ["doc_id", "pos"] + PURCHASE_COLUMNS
DOC_COLUMNS = ["doc_id", "file_name", "landed_at", "body"]


def _typed_items_sql(array_sql: str) -> str:
    # Each field is pulled out of its element once, converted once, then checked.
    raw = ", ".join(f"'{name}', {field('e', name)}" for name, _ in PURCHASE_FIELDS)
    typed = ", ".join(f"'{name}', {convert(f'r.{name}')}" for name, convert in PURCHASE_FIELDS)
    values = ", ".join(f"'{name}', x.typed.{name}" for name, _ in PURCHASE_FIELDS)
    bad = " OR ".join(unconverted(f"x.r.{name}", f"x.typed.{name}") for name, _ in PURCHASE_FIELDS)
    return (f"transform(transform(transform({array_sql}, e -> named_struct({raw})), "
            f"r -> named_struct('r', r, 'typed', named_struct({typed}))), "
            f"x -> named_struct({values}, '_bad', {bad}))")


def check_purchase_docs(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each document with ``reason`` (NULL when it loads) and ``items``, its typed purchases.

    ``keep`` names columns to carry along besides those of a document.
    """
    parsed = with_parsed_document(docs.select(*[c for c in DOC_COLUMNS if c in docs.columns], *keep))
    elements = parsed.withColumn("_elements", F.expr(as_array("_doc")))
    not_array = F.expr(f"_elements IS NULL OR exists(_elements, e -> {as_object('e')} IS NULL)")
    typed = elements.withColumn("items", F.expr(_typed_items_sql("_elements")))
    reason = document_reason((not_array, "not_array"), F.expr("exists(items, x -> x._bad)"))
    return (typed.withColumn("reason", reason)
            .drop("_wrapped", "_doc", "_elements"))


def explode_purchases(checked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per purchase of every loaded document, with its 0-based position.

    ``keep`` names columns of the document to put before them.
    """
    # The reason test sits inside the generator rather than in a filter, which
    # the optimizer would push below the parse and so evaluate it twice.
    loaded_items = F.when(F.col("reason").isNull(), F.col("items"))
    return (checked.select(*keep, "doc_id", F.posexplode(loaded_items).alias("pos", "item"))
            .select(*keep, "doc_id", "pos", *[F.col(f"item.{c}").alias(c) for c in PURCHASE_COLUMNS]))


def rejected_documents(checked: DataFrame) -> DataFrame:
    """Rejected documents with their first failing reason."""
    return classify_rejected(rows_where(checked.select("doc_id", "file_name", "body", "reason"),
                                        F.col("reason").isNotNull())).drop("body")


def purchase_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchase_docs")


def flat_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The flattened purchase rows (lazy, nothing written)."""
    return explode_purchases(check_purchase_docs(purchase_docs(spark, root)))


def load_purchase_docs(docs: DataFrame, raw_path: str, flat_path: str, quarantine_path: str) -> None:
    """Load one unit of documents into three tables, replacing what the paths held.

    The raw table keeps each document whole with its check result; documents
    are parsed once, into it, and the flat table and quarantine are derived
    from the stored result. Rewriting the same unit gives the same tables, so
    a replayed load is harmless.
    """
    spark = docs.sparkSession
    write_table(check_purchase_docs(docs), raw_path, "overwrite")
    raw = spark.read.parquet(raw_path)
    write_table(explode_purchases(raw), flat_path, "overwrite")
    rejected = raw.where(F.col("reason").isNotNull()).select("doc_id", "file_name", "body", "reason")
    write_table(classify_rejected(rejected).drop("body"), quarantine_path, "overwrite")


def purchases_flatten(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Load every landed purchase document and return the flat purchase table."""
    work_dir = work_dir or new_work_dir(spark, "purchases")
    load_purchase_docs(purchase_docs(spark, root), f"{work_dir}/raw", f"{work_dir}/flat",
                       f"{work_dir}/quarantine")
    return spark.read.parquet(f"{work_dir}/flat")


def load_purchase_archive(spark: SparkSession, path: str, flat_path: str) -> None:
    """Append every purchase of a JSON file that is one array, of any size, to a flat table without document columns.

    The archive loads whole or not at all: an element that isn't an object,
    repeats a key or doesn't convert raises ``BrokenArchive``, as does a file that
    breaks off.
    """
    docs = array_objects(spark, path).select(F.col("position").alias("doc_id"), F.concat(F.lit("["), "text", F.lit("]")).alias("body"))
    checked_path = new_work_dir(spark, "purchase-archive") + "/checked"
    write_table(check_purchase_docs(docs).drop("body"), checked_path)
    checked = spark.read.parquet(checked_path)
    wrong = checked.where("reason IS NOT NULL OR size(items) != 1").agg(F.min("doc_id")).first()[0]
    if wrong is not None:
        raise BrokenArchive(f"element {wrong} of {path} is no valid purchase")
    write_table(explode_purchases(checked).select(*PURCHASE_COLUMNS), flat_path, "append")


def purchase_doc_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase document that cannot be loaded, with the first failing reason."""
    return rejected_documents(check_purchase_docs(purchase_docs(spark, root)))


# ---------------------------------------------------------------- analyses
# Each analysis is a function of the flat purchase rows (``*_of``), published
# as a query over the landing table by the function without the suffix.

def sales_by_region_of(flat: DataFrame) -> DataFrame:
    return flat.groupBy("region").agg(exact_sum("totalsales").alias("region_total_sales"))


def top_region_of(region_totals: DataFrame) -> DataFrame:
    return rows_at_extreme(region_totals, "region_total_sales", largest=True).select(
        "region", F.col("region_total_sales").alias("highest_total_sales"))


def quantity_by_brand_of(flat: DataFrame) -> DataFrame:
    return flat.groupBy("productbrand").agg(F.sum("quantity").alias("total_quantity"))


def least_sold_brand_of(brand_quantities: DataFrame) -> DataFrame:
    return rows_at_extreme(brand_quantities, "total_quantity", largest=False).select(
        "productbrand", F.col("total_quantity").alias("least_total_quantity"))


def least_sold_product_of(flat: DataFrame) -> DataFrame:
    totals = (flat.groupBy("productname", "productbrand")
              .agg(F.sum("quantity").alias("least_total_quantity")))
    return rows_at_extreme(computed_once(totals), "least_total_quantity", largest=False)


def largest_purchase_of(flat: DataFrame) -> DataFrame:
    rows = flat.select("customerid", "name", "productbrand", "totalsales")
    return top_k(rows, "totalsales", 1, ["customerid", "name", "productbrand"])


def top_customer_by_sales_of(flat: DataFrame) -> DataFrame:
    totals = (flat.where(F.col("customerid").isNotNull())
              .groupBy("customerid").agg(exact_sum("totalsales").alias("customer_total")))
    return rows_at_extreme(computed_once(totals), "customer_total", largest=True)


def cheapest_products_of(flat: DataFrame) -> DataFrame:
    rows = flat.select("productname", "productbrand", "priceperunit")
    return rows_at_extreme(rows, "priceperunit", largest=False)


def best_selling_products_of(flat: DataFrame, k: int = 5) -> DataFrame:
    totals = (flat.groupBy("productname", "productbrand")
              .agg(exact_sum("totalsales").alias("product_sale")))
    return top_k(totals, "product_sale", k, ["productname", "productbrand"])


def lowest_sales_countries_of(flat: DataFrame, k: int = 5) -> DataFrame:
    totals = flat.groupBy("country").agg(exact_sum("totalsales").alias("country_sale"))
    return bottom_k(totals, "country_sale", k, ["country"])


def brand_sales_by_region_of(flat: DataFrame) -> DataFrame:
    return (flat.groupBy("region", "productbrand")
            .agg(exact_sum("totalsales").alias("total_sales"), F.sum("quantity").alias("total_quantity")))


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Total sales per region (exact text, NULL a group)."""
    return sales_by_region_of(flat_purchases(spark, root))


def top_region(spark: SparkSession, root: str) -> DataFrame:
    """Region(s) with the highest total sales; ties all kept, a NULL total never qualifies."""
    return top_region_of(computed_once(sales_by_region(spark, root)))


def quantity_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Total quantity per product brand."""
    return quantity_by_brand_of(flat_purchases(spark, root))


def least_sold_brand(spark: SparkSession, root: str) -> DataFrame:
    """Brand(s) with the smallest total quantity; ties all kept."""
    return least_sold_brand_of(computed_once(quantity_by_brand(spark, root)))


def least_sold_product(spark: SparkSession, root: str) -> DataFrame:
    """Product(s), by name and brand, with the smallest total quantity; ties kept."""
    return least_sold_product_of(flat_purchases(spark, root))


def largest_purchase(spark: SparkSession, root: str) -> DataFrame:
    """The single purchase row with the largest total sales (a NULL total wins)."""
    return largest_purchase_of(flat_purchases(spark, root))


def top_customer_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """Customer(s) with the largest summed purchases; ties kept."""
    return top_customer_by_sales_of(flat_purchases(spark, root))


def cheapest_products(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase row at the lowest unit price, duplicates kept."""
    return cheapest_products_of(flat_purchases(spark, root))


def best_selling_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k products (name and brand) with the highest summed sales."""
    return best_selling_products_of(flat_purchases(spark, root), k)


def lowest_sales_countries(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k countries with the lowest summed sales."""
    return lowest_sales_countries_of(flat_purchases(spark, root), k)


def brand_sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sales and quantity per (region, brand)."""
    return brand_sales_by_region_of(flat_purchases(spark, root))


def purchase_repeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Purchase documents whose text repeats an earlier document verbatim (counted again by the loads)."""
    return repeated_documents(read_table(spark, root, "purchase_docs"), "doc_id")


GUEST_ACCOUNT = 1


def customer_retention_of(flat: DataFrame, guest: int = GUEST_ACCOUNT) -> DataFrame:
    """Per month of first purchase, how many customers bought again in each later month."""
    bought = flat.where(F.col("purchasedate").isNotNull() & (F.col("customerid") != guest))
    # A customer's months are a set no longer than the calendar, whatever they bought.
    months = (bought.groupBy("customerid").agg(F.collect_set(F.trunc("purchasedate", "month")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    month_no = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = (months.groupBy("cohort_month", month_no.cast("int").alias("month_no"))
              .agg(F.count("*").alias("active_customers")))
    size = F.max(F.when(F.col("month_no") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_month", "month_no", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_retention(spark: SparkSession, root: str, guest: int = GUEST_ACCOUNT) -> DataFrame:
    """The share of each month's new customers who buy in later months, without the guest account."""
    return customer_retention_of(flat_purchases(spark, root), guest)


def purchase_customer_dedup(spark: SparkSession, root: str, guest: int = GUEST_ACCOUNT) -> DataFrame:
    """Purchases with repeated documents counted once, each told as guest, identified or unknown.

    Later copies leave before anything is parsed; ``n_copies`` tells how often the document is there.
    """
    docs = purchase_docs(spark, root)
    marked = (docs.join(text_copies(docs, "doc_id").select("doc_id", "first_doc_id", "n_copies"), "doc_id", "left")
              .where(F.col("first_doc_id").isNull() | (F.col("first_doc_id") == F.col("doc_id")))
              .withColumn("n_copies", F.coalesce("n_copies", F.lit(1).cast("bigint"))))
    rows = explode_purchases(check_purchase_docs(marked, keep=["n_copies"]), keep=["n_copies"])
    account = (F.when(F.col("customerid") == guest, "guest").when(F.col("customerid").isNull(), "unknown")
               .otherwise("identified"))
    return rows.select(*FLAT_COLUMNS, account.alias("account"), "n_copies")
