"""Listings, sale-level tables and lifetime totals, with the totals also exposed as SQL views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import lines, totals
from tillbook.session import new_scratch_path
from tillbook.sources.tables import SALES_TABLES, export_table, read_table, read_tables

LATEST_BATCH_START = date(2024, 12, 1)


def list_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the full customer listing to a new directory."""
    listing = totals.list_customers(read_table(spark, data_dir, "customers"))
    return export_table(
        listing, out_dir or new_scratch_path(spark, "customer-listing"), file_format
    )


def list_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Export the full product listing to a new directory."""
    listing = totals.list_products(read_table(spark, data_dir, "products"))
    return export_table(
        listing, out_dir or new_scratch_path(spark, "product-listing"), file_format
    )


def resolve_sale_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale line enriched with its customer, seller, date and amount."""
    return lines.resolve_sale_parties(*read_tables(spark, data_dir, *SALES_TABLES))


def sale_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, units, amount and top product of each sale."""
    return lines.sale_totals(*read_tables(spark, data_dir, *SALES_TABLES))


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per product and register the ``product_totals`` view."""
    tables = read_tables(spark, data_dir, "products", "sale_items")
    return _register_view("product_totals", totals.product_totals(*tables))


def special_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime spend of the loyalty members; also the SQL view ``special_customer_spend``."""
    tables = read_tables(
        spark, data_dir, "customers", "special_customers", *SALES_TABLES
    )
    return _register_view(
        "special_customer_spend", totals.special_customer_spend(*tables)
    )


def employee_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime revenue per employee; also the SQL view ``employee_sales_totals``."""
    tables = read_tables(spark, data_dir, "employees", *SALES_TABLES)
    return _register_view(
        "employee_sales_totals", totals.employee_sales_totals(*tables)
    )


def register_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Create or replace all three temporary views over the current tables in ``data_dir``."""
    view_fns = (product_totals, special_customer_spend, employee_sales_totals)
    return {view_fn.__name__: view_fn(spark, data_dir) for view_fn in view_fns}


def seller_lifetime_totals(
    spark: SparkSession,
    data_dir: str,
    since: date = LATEST_BATCH_START,
    from_seq: int | None = None,
) -> DataFrame:
    """Return lifetime revenue of sellers active from ``since``, or from ``from_seq`` if given."""
    return _load_lifetime_totals(spark, data_dir, "seller_id", since, from_seq)


def customer_lifetime_totals(
    spark: SparkSession,
    data_dir: str,
    since: date = LATEST_BATCH_START,
    from_seq: int | None = None,
) -> DataFrame:
    """Return lifetime spend of customers active from ``since``, or from ``from_seq`` if given."""
    return _load_lifetime_totals(spark, data_dir, "customer_id", since, from_seq)


def _load_lifetime_totals(
    spark: SparkSession,
    data_dir: str,
    party_col: str,
    since: date,
    from_seq: int | None,
) -> DataFrame:
    sale_items, sale_headers = read_tables(spark, data_dir, *SALES_TABLES)
    if from_seq is None:
        return totals.compute_lifetime_totals(
            sale_items, sale_headers, party_col, since
        )
    batch_items = sale_items.where(sale_items.seq >= from_seq)
    return totals.compute_batch_lifetime_totals(
        sale_items, sale_headers, party_col, batch_items
    )


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df
