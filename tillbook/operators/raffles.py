"""Deterministic, auditable customer raffles.

Entrants are sorted by the MD5 hash of the seed and the customer id, joined by a colon, and the
lowest hashes win. Unlike a random number, the hash is stable across runs, retries and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    format_string,
    lit,
    md5,
    row_number,
    when,
)

from tillbook.functions.dates import month_start
from tillbook.functions.predicates import all_not_null
from tillbook.operators.joins import having_id_in, mark_presence

# Voucher amounts in R$, and the announcement template, which takes the winner's id and the amount.
MEMBER_VOUCHER = 200
REGULAR_VOUCHER = 100
ANNOUNCEMENT_TEMPLATE = "Cliente %d ganhou um voucher de R$%d!"


def draw_customer(customers: DataFrame, seed: int, k: int = 1) -> DataFrame:
    """Sample ``k`` distinct customers uniformly, including those with no purchases."""
    entrants = customers.select(col("id").alias("customer_id"))
    return entrants.orderBy(_draw_hash(seed), "customer_id").limit(k)


def raffle_voucher(
    customers: DataFrame, special_customers: DataFrame, seed: int, k: int = 1
) -> DataFrame:
    """Draw ``k`` winners and add their voucher amount (larger for members) and announcement."""
    winners = _add_voucher(draw_customer(customers, seed, k), special_customers)
    return winners.withColumn(
        "message", format_string(ANNOUNCEMENT_TEMPLATE, "customer_id", "voucher")
    )


def monthly_raffle(
    sale_headers: DataFrame,
    customers: DataFrame,
    special_customers: DataFrame,
    seed: int,
    k: int,
) -> DataFrame:
    """Draw ``k`` winners among each month's buyers. The month is included in the hash."""
    entrants = (
        sale_headers.where(all_not_null("customer_id", "sale_date"))
        .select(month_start("sale_date").alias("month"), "customer_id")
        .distinct()
        .transform(having_id_in, "customer_id", customers)
    )
    draw_hash = _draw_hash(seed, date_format("month", "yyyy-MM"))
    rank = row_number().over(
        Window.partitionBy("month").orderBy(draw_hash, "customer_id")
    )
    # Filtering on the row number lets each task keep only its local top k before the shuffle.
    winners = entrants.withColumn("place", rank).where(col("place") <= k)
    return _add_voucher(winners, special_customers).select(
        "month", "place", "customer_id", "voucher"
    )


def _draw_hash(seed: int, *draw_keys: Column) -> Column:
    return md5(
        concat_ws(":", lit(str(seed)), *draw_keys, col("customer_id").cast("string"))
    )


def _add_voucher(winners: DataFrame, special_customers: DataFrame) -> DataFrame:
    voucher = when(col("is_member"), MEMBER_VOUCHER).otherwise(REGULAR_VOUCHER)
    flagged_winners = mark_presence(
        winners, special_customers, "customer_id", "is_member"
    )
    return flagged_winners.withColumn("voucher", voucher).drop("is_member")
