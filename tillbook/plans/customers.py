"""Reports on the customer base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import customers
from tillbook.sources.tables import SALES_TABLES, read_tables


def spend_by_customer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer counts, buyer counts and spend by sex, age band and loyalty membership."""
    tables = read_tables(
        spark, data_dir, "customers", "special_customers", *SALES_TABLES
    )
    return customers.aggregate_spend_by_segment(*tables)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        *read_tables(spark, data_dir, "customers", *SALES_TABLES)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for customer cohorts defined by first-purchase month."""
    return customers.cohort_retention(*read_tables(spark, data_dir, *SALES_TABLES))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers and flag those who would qualify for cashback if merged."""
    return customers.merge_duplicates(
        *read_tables(spark, data_dir, "customers", *SALES_TABLES)
    )
