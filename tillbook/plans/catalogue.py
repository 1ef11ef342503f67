"""Catalogue reports: ABC classification, price deviations and stock cover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import catalogue
from tillbook.sources.tables import SALES_TABLES, read_tables


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank revenue-generating products by revenue and assign each to class A, B or C."""
    return catalogue.assign_abc_classes(
        *read_tables(spark, data_dir, "products", "sale_items")
    )


def catalogue_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices charged for each product with its catalogue price."""
    return catalogue.compute_price_deviations(
        *read_tables(spark, data_dir, "products", "sale_items")
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Estimate how long each product's stock lasts at its recent sales rate and flag idle stock."""
    return catalogue.stock_cover(
        *read_tables(spark, data_dir, "products", *SALES_TABLES), as_of
    )
