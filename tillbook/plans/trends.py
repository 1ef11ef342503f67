"""Reports on revenue over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import trends
from tillbook.sources.tables import SALES_TABLES, read_tables


def product_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units and revenue per product, compared month over month and year over year."""
    return trends.product_monthly_sales(*read_tables(spark, data_dir, *SALES_TABLES))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units, sales and buyers by year, month and product type, with subtotals."""
    return trends.revenue_rollup(
        *read_tables(spark, data_dir, *SALES_TABLES, "products")
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per product type with rolling 7- and 28-day totals and 28-day buyers."""
    return trends.daily_revenue_trend(
        *read_tables(spark, data_dir, *SALES_TABLES, "products")
    )
