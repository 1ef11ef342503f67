"""Reports ranking products and sellers by sales performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators import rankings
from tillbook.sources.tables import SALES_TABLES, read_table, read_tables


def best_product_by_units(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` products by units sold."""
    return rankings.best_product_by_units(read_table(spark, data_dir, "sale_items"), k)


def worst_product_by_units(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the bottom ``k`` products by units sold, excluding products with no sales."""
    return rankings.worst_product_by_units(read_table(spark, data_dir, "sale_items"), k)


def best_and_worst_by_units(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the top and bottom ``k`` products by units sold, with their ranks."""
    return rankings.best_and_worst_by_units(
        read_table(spark, data_dir, "sale_items"), k
    )


def statistics_parts(spark: SparkSession, data_dir: str) -> rankings.SalesStatistics:
    """Compute the three parts of the statistics report together and return them separately."""
    return rankings.sales_statistics(
        *read_tables(spark, data_dir, *SALES_TABLES, "products", "employees")
    )


def sales_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics for the best and worst products, and the best product's top seller."""
    return statistics_parts(spark, data_dir).as_one_table()


def best_product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product's units and revenue by month of the year."""
    return statistics_parts(spark, data_dir).best


def worst_product_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst-selling product's units and revenue by month of the year."""
    return statistics_parts(spark, data_dir).worst


def top_seller_of_best_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee who sold the most units of the best-selling product."""
    return statistics_parts(spark, data_dir).top_seller


def most_sold_by_count(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the top ``k`` products by sale count."""
    return rankings.most_sold_by_count(
        *read_tables(spark, data_dir, "products", "sale_items"), k
    )


def least_sold_by_count(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Return the bottom ``k`` products by sale count, including products with no sales."""
    return rankings.least_sold_by_count(
        *read_tables(spark, data_dir, "products", "sale_items"), k
    )


def most_and_least_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the highest and lowest sale counts as labeled rows."""
    most_sold = most_sold_by_count(spark, data_dir).select(
        lit("most").alias("label"), "*"
    )
    least_sold = least_sold_by_count(spark, data_dir).select(
        lit("least").alias("label"), "*"
    )
    return most_sold.unionByName(least_sold)


def top_description_by_count(
    spark: SparkSession, data_dir: str, k: int = 1, folded: bool = False
) -> DataFrame:
    """Return the top ``k`` descriptions by sale count, ignoring case and accents if ``folded``."""
    tables = read_tables(spark, data_dir, "products", "sale_items")
    return rankings.top_description_by_count(*tables, k, folded)


def top_description_by_id_match(
    spark: SparkSession, data_dir: str, k: int = 1, folded: bool = False
) -> DataFrame:
    """Return the legacy best-seller metric, which joins sale IDs to product IDs (comparison only)."""
    tables = read_tables(spark, data_dir, "products", "sale_headers")
    return rankings.top_description_by_id_match(*tables, k, folded)


def description_counts_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per product description, ignoring case and accents."""
    tables = read_tables(spark, data_dir, "products", "sale_items")
    return rankings.description_counts_folded(*tables)


def monthly_best_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` best-selling products per product type and month."""
    return rankings.monthly_best_products(
        *read_tables(spark, data_dir, *SALES_TABLES, "products"), k
    )


def top_seller_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee who sold the most units of each product."""
    return rankings.top_seller_per_product(
        *read_tables(spark, data_dir, *SALES_TABLES, "employees")
    )


def seller_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue within each month."""
    return rankings.seller_monthly_ranking(
        *read_tables(spark, data_dir, *SALES_TABLES, "employees")
    )
