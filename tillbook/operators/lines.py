"""Join sale lines to their sale headers. Most reports build on these functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillbook.functions.aggregates import leader
from tillbook.functions.money import line_amount, total, sum_line_amounts


def join_sale_headers(
    rows: DataFrame, sale_headers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``customer_id``, ``seller_id`` and ``sale_date`` by joining on ``sale_id``."""
    return rows.join(sale_headers.withColumnRenamed("id", "sale_id"), "sale_id", how)


def resolve_sale_parties(sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Add the customer, seller, sale date and line amount to each line, dropping orphan lines."""
    return join_sale_headers(sale_items, sale_headers).select(
        *sale_items.columns,
        "customer_id",
        "seller_id",
        "sale_date",
        line_amount().alias("amount"),
    )


def compute_sale_amounts(sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Return each sale that has lines, with its ``amount`` (null if all line amounts are null).

    Aggregating before the join shrinks the shuffle, reduces even the largest sale to one row,
    and leaves the rows partitioned by the join key.
    """
    amounts = sale_items.groupBy("sale_id").agg(sum_line_amounts().alias("amount"))
    return join_sale_headers(amounts, sale_headers)


def compute_party_totals(
    sale_items: DataFrame, sale_headers: DataFrame, party_column: str
) -> DataFrame:
    """Aggregate sales that have lines by customer or seller: total, n_sales and last_sale_date."""
    sales = compute_sale_amounts(sale_items, sale_headers).where(
        col(party_column).isNotNull()
    )
    return sales.groupBy(party_column).agg(
        total("amount").alias("total"),
        count("*").alias("n_sales"),
        F.max("sale_date").alias("last_sale_date"),
    )


def sale_totals(sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Return line count, units, amount and top product by amount for all sales, even empty ones."""
    summaries = sale_items.groupBy("sale_id").agg(
        count("*").alias("n_lines"),
        F.sum("quantity").alias("units"),
        total(line_amount()).alias("amount"),
        leader("product_id", line_amount(), tie_break="product_id").alias(
            "top_product_id"
        ),
    )
    return (
        join_sale_headers(summaries, sale_headers, "right")
        .fillna({"n_lines": 0})
        .select(
            "sale_id",
            "customer_id",
            "seller_id",
            "sale_date",
            "n_lines",
            "units",
            "amount",
            "top_product_id",
        )
    )
