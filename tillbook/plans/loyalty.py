"""Jobs that maintain and audit the loyalty table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.operators import loyalty
from tillbook.plans.intake import unseen
from tillbook.session import checkpoint, create_empty_df
from tillbook.sources.shop import Change, Shop, Upsert
from tillbook.sources.tables import SALES_TABLES, read_table, read_tables

EDIT_LOG = "balance_edit_log"
CYCLE_LOG = "loyalty_cycle_log"


def purge_zero_cashback(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Apply balance edits, delete members who redeem in full and return the remaining members."""
    shop = Shop.open(spark, data_dir, shop_dir)
    shop.commit(edit_balances(shop, read_table(spark, data_dir, "cashback_updates")))
    return shop.table("special_customers")


def loyalty_cycle(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    period_start: date = date(2024, 10, 1),
) -> DataFrame:
    """Close a loyalty period: apply balance edits, then upsert members based on its purchases.

    The job is idempotent: rerunning it for a closed period returns the recorded outcomes.
    """
    shop = Shop.open(spark, data_dir, shop_dir)
    idempotency_key = f"loyalty period {period_start}"
    if not shop.mark(idempotency_key):
        edits = read_table(spark, data_dir, "cashback_updates")
        shop.commit(
            _close_period(shop, edits, period_start)
            | Change(marks={idempotency_key: 1})
        )
    return (
        shop.table(CYCLE_LOG)
        .where(col("period_start") == period_start)
        .drop("period_start")
    )


def cashback_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loyalty table with sales to find missing, ineligible or overpaid members."""
    return loyalty.reconcile_cashback(
        *read_tables(spark, data_dir, "special_customers", *SALES_TABLES)
    )


def cashback_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned history of each member's cashback from the balance edit feed."""
    tables = read_tables(spark, data_dir, "special_customers", "cashback_updates")
    return loyalty.build_balance_history(*tables)


def edit_balances(shop: Shop, edits: DataFrame) -> Change:
    """Build the change set for unprocessed edits. Late-arriving edits never undo newer ones."""
    new_edits = unseen(shop, edits, EDIT_LOG)
    if new_edits is None:
        return Change()
    is_after_min_seq = col("seq") > new_edits.agg(F.min("seq")).scalar()
    last_applied = get_last_applied_edits(shop, is_after_min_seq).withColumnRenamed(
        "last_seq", "applied_seq"
    )
    is_newer = col("applied_seq").isNull() | (col("last_seq") > col("applied_seq"))
    effective_edits = (
        loyalty.compact_edits(new_edits)
        .join(last_applied, "customer_id", "left")
        .where(col("redeemed") | is_newer)
    )
    edited_members = checkpoint(
        loyalty.apply_member_edits(shop.table("special_customers"), effective_edits)
    )
    return Change(
        update={"special_customers": Upsert(edited_members)},
        append={EDIT_LOG: new_edits.select("seq", "customer_id").distinct()},
    )


def get_last_applied_edits(shop: Shop, log_filter: Column | None = None) -> DataFrame:
    """Return (customer_id, last_seq) for each customer's latest applied edit."""
    if not shop.has(EDIT_LOG):
        return create_empty_df(shop.spark, "customer_id bigint, last_seq bigint")
    edit_log = (
        shop.table(EDIT_LOG)
        if log_filter is None
        else shop.table(EDIT_LOG).where(log_filter)
    )
    return edit_log.groupBy("customer_id").agg(F.max("seq").alias("last_seq"))


def _close_period(shop: Shop, edits: DataFrame, period_start: date) -> Change:
    members_before = shop.table("special_customers")
    edit_changes = edit_balances(shop, edits)
    edit_upsert = edit_changes.update.get("special_customers")
    remaining_members = checkpoint(
        edit_upsert.applied_to(members_before) if edit_upsert else members_before
    )
    cashback_due = loyalty.compute_period_cashback(
        *shop.tables(*SALES_TABLES), period_start
    )
    member_updates = loyalty.build_member_updates(
        cashback_due, shop.table("customers"), remaining_members
    )
    members_after = loyalty.upsert_cashback(
        remaining_members, member_updates, ["customer_id"], ids_after=members_before
    )
    outcomes = loyalty.compute_cycle_outcomes(
        members_before, remaining_members, member_updates
    )
    log_rows = outcomes.withColumn("period_start", lit(period_start))
    return Change(
        replace={"special_customers": members_after.drop("action")},
        append={**edit_changes.append, CYCLE_LOG: log_rows},
    )
