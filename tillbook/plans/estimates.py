"""Approximate reports that trade a small, bounded error for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import sketches
from tillbook.sources.shop import Change, Shop
from tillbook.sources.tables import SALES_TABLES, read_table, read_tables

SELLER_MONTH_SUMMARIES = "seller_month_summaries"


def approx_buyers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers of each product."""
    return sketches.estimate_buyers_per_product(
        *read_tables(spark, data_dir, *SALES_TABLES)
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Estimate each seller's distinct customers per month, over the trailing year and to date.

    The monthly sketches are persisted so that any other range of months can be queried
    with :func:`tillbook.operators.sketches.estimate_customers_between`.
    """
    shop = Shop.open(spark, data_dir, shop_dir)
    sale_headers = read_table(
        spark, shop.path if shop.version else data_dir, "sale_headers"
    )
    summaries = sketches.seller_month_summaries(sale_headers)
    shop.commit(Change(replace={SELLER_MONTH_SUMMARIES: summaries}))
    return sketches.estimate_active_customers(shop.table(SELLER_MONTH_SUMMARIES))


def approx_sale_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale value for each month."""
    return sketches.estimate_sale_value_percentiles(
        *read_tables(spark, data_dir, *SALES_TABLES)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products in each year's sale lines, with estimated counts."""
    return sketches.estimate_frequent_products(
        *read_tables(spark, data_dir, *SALES_TABLES)
    )
