"""Market basket analysis reports for cross-selling and product bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets
from tillbook.sources.tables import SALES_TABLES, read_table, read_tables


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules for co-purchased product pairs, with confidence and lift."""
    return baskets.compute_association_rules(read_table(spark, data_dir, "sale_items"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size, treating each sale as a basket."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "sale_items"))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return baskets.group_product_families(read_table(spark, data_dir, "sale_items"))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(read_table(spark, data_dir, "sale_items"))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are bought by largely the same customers."""
    return baskets.find_similar_products(*read_tables(spark, data_dir, *SALES_TABLES))
