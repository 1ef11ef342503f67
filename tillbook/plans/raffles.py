"""Raffle jobs. They are read-only and deterministic for a given seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import raffles
from tillbook.sources.tables import read_table, read_tables

DEFAULT_SEED = 42


def draw_customer(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, k: int = 1
) -> DataFrame:
    """Draw ``k`` customers uniformly at random."""
    return raffles.draw_customer(read_table(spark, data_dir, "customers"), seed, k)


def raffle_voucher(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, k: int = 1
) -> DataFrame:
    """Draw ``k`` customers and assign each a voucher: 200 for loyalty members, otherwise 100."""
    tables = read_tables(spark, data_dir, "customers", "special_customers")
    return raffles.raffle_voucher(*tables, seed, k)


def monthly_raffle(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, k: int = 3
) -> DataFrame:
    """Draw ``k`` voucher winners from each month's buyers."""
    tables = read_tables(
        spark, data_dir, "sale_headers", "customers", "special_customers"
    )
    return raffles.monthly_raffle(*tables, seed, k)
