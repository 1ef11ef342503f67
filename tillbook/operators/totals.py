"""Listings and lifetime totals per product, customer and seller."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tillbook.functions.money import line_amount, total, sum_line_amounts
from tillbook.operators.joins import join_aggregate
from tillbook.operators.lines import compute_party_totals, join_sale_headers


def list_customers(customers: DataFrame) -> DataFrame:
    """Return all customers with their stored attributes."""
    return customers.select("id", "name", "sex", "age", "birth_date")


def list_products(products: DataFrame) -> DataFrame:
    """Return the product listing, which shows descriptions rather than names."""
    return products.select("id", "description", "stock", "price")


def units_and_revenue_aggs() -> list[Column]:
    """Return the units and revenue aggregates; each is null if no line has the inputs it needs."""
    return [F.sum("quantity").alias("units"), sum_line_amounts().alias("revenue")]


def aggregate_by_product(sale_items: DataFrame) -> DataFrame:
    """Aggregate sale lines to (product_id, units, revenue, n_sales), including unknown products."""
    return sale_items.groupBy("product_id").agg(
        *units_and_revenue_aggs(), count("*").alias("n_sales")
    )


def build_name_lookup(master_table: DataFrame, join_key: str) -> DataFrame:
    """Select a master table's ids and names, aliasing the id column to ``join_key``."""
    return master_table.select(col("id").alias(join_key), "name")


def product_totals(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Return units and revenue, at the prices charged, for each known product with sales."""
    totals = aggregate_by_product(sale_items).drop("n_sales")
    return build_name_lookup(products, "product_id").join(totals, "product_id")


def merge_product_totals(stored_totals: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Merge new lines into per-product totals; the ``new_lines`` column counts the lines added."""
    existing = stored_totals.select(
        "product_id", "units", "revenue", lit(False).alias("is_new")
    )
    incoming = new_lines.select("product_id", "quantity", line_amount(), lit(True))
    return (
        existing.union(incoming)
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
            count_if("is_new").alias("new_lines"),
        )
    )


def special_customer_spend(
    customers: DataFrame,
    special_customers: DataFrame,
    sale_items: DataFrame,
    sale_headers: DataFrame,
) -> DataFrame:
    """Return the lifetime spend of each loyalty member with at least one purchase."""
    spend = compute_party_totals(sale_items, sale_headers, "customer_id")
    members = special_customers.select("customer_id").distinct()
    return (
        spend.join(members, "customer_id")
        .join(build_name_lookup(customers, "customer_id"), "customer_id")
        .select(
            col("customer_id").alias("id"), "name", col("total").alias("total_spent")
        )
    )


def employee_sales_totals(
    employees: DataFrame, sale_items: DataFrame, sale_headers: DataFrame
) -> DataFrame:
    """Return the lifetime revenue of each employee with at least one sale, regardless of role."""
    return (
        compute_party_totals(sale_items, sale_headers, "seller_id")
        .join(build_name_lookup(employees, "seller_id"), "seller_id")
        .select(col("seller_id").alias("id"), "name", col("total").alias("total_sales"))
    )


def compute_lifetime_totals(
    sale_items: DataFrame, sale_headers: DataFrame, party_col: str, active_since: date
) -> DataFrame:
    """Return lifetime totals of sellers or customers with a line on or after ``active_since``."""
    totals = compute_party_totals(sale_items, sale_headers, party_col)
    return totals.where(col("last_sale_date") >= active_since).select(
        party_col, "total"
    )


def compute_batch_lifetime_totals(
    sale_items: DataFrame, sale_headers: DataFrame, party_col: str, batch: DataFrame
) -> DataFrame:
    """Return lifetime totals of the sellers or customers in a batch, regardless of sale date.

    ``batch`` only supplies sale ids; its lines are counted only if they are also in ``sale_items``.
    """
    affected_parties = (
        join_sale_headers(batch.select("sale_id").distinct(), sale_headers)
        .select(party_col)
        .distinct()
    )
    party_headers = join_aggregate(
        sale_headers, affected_parties, party_col, "left_semi"
    )
    return compute_party_totals(sale_items, party_headers, party_col).select(
        party_col, "total"
    )
