"""Loyalty table operations: enrolment, balance edits, redemption and reconciliation with sales.

A balance edit (seq, customer_id, cashback) sets a member's balance. An edit to exactly 0 is a
full redemption: it ends the membership, so later edits for that customer are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillbook.functions.money import coalesce_zero, total
from tillbook.operators.intake import deduplicate_requests
from tillbook.operators.joins import join_aggregate, mark_presence
from tillbook.operators.lines import compute_party_totals
from tillbook.operators.ordered import OrderedGroups, assign_ids
from tillbook.operators.rewards import CASHBACK, RewardRule
from tillbook.session import checkpoint


def build_member_updates(
    cashback_due: DataFrame, customers: DataFrame, members: DataFrame
) -> DataFrame:
    """Add name, sex, age and ``is_member`` to ``cashback_due``, dropping unknown customers."""
    cashback_due = checkpoint(cashback_due)
    customer_details = customers.select(
        col("id").alias("customer_id"), "name", "sex", "age"
    )
    # Both large tables are only filtered by ``cashback_due``, which avoids shuffling them.
    existing_members = members.join(cashback_due, "customer_id", "left_semi")
    enriched = cashback_due.join(customer_details, "customer_id")
    return checkpoint(
        mark_presence(enriched, existing_members, "customer_id", "is_member")
    )


def upsert_cashback(
    members: DataFrame,
    updates: DataFrame,
    enrol_order: Sequence[str],
    ids_after: DataFrame | None = None,
) -> DataFrame:
    """Upsert the output of :func:`build_member_updates` into ``members`` and add ``action``.

    Only the cashback of existing members is updated. New members are inserted in ``enrol_order``,
    with ids that follow the maximum id in ``ids_after``, which defaults to ``members``.
    """
    balances = updates.select("customer_id", col("cashback").alias("new_cashback"))
    existing = members.join(balances, "customer_id", "left").withColumns(
        {
            "action": when(col("new_cashback").isNull(), "kept").otherwise("updated"),
            "cashback": coalesce("new_cashback", "cashback"),
        }
    )
    new_members = updates.where(~col("is_member")).withColumn("action", lit("inserted"))
    inserted = assign_ids(
        new_members, members if ids_after is None else ids_after, enrol_order
    )
    columns = [*members.columns, "action"]
    return existing.select(columns).unionByName(inserted.select(columns))


def compact_edits(edits: DataFrame) -> DataFrame:
    """Compact edits to one row per customer: ``redeemed``, and ``balance`` as of ``last_seq``.

    Out-of-order delivery and duplicate rows do not affect the result.
    """
    return (
        edits.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            bool_or(col("cashback").eqNullSafe(0)).alias("redeemed"),
            max_by("cashback", "seq").alias("balance"),
            F.max("seq").alias("last_seq"),
        )
    )


def apply_member_edits(members: DataFrame, compacted_edits: DataFrame) -> DataFrame:
    """Return members matched by :func:`compact_edits` output, with new cashback and ``removed``."""
    return (
        join_aggregate(members, compacted_edits, "customer_id")
        .withColumn("cashback", col("balance"))
        .select(*members.columns, col("redeemed").alias("removed"))
    )


def compute_period_cashback(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    period_start: date,
    rule: RewardRule = CASHBACK,
) -> DataFrame:
    """Compute (customer_id, cashback) from lifetime spend for eligible buyers in the period."""
    return (
        compute_party_totals(sale_items, sale_headers, "customer_id")
        .where((col("last_sale_date") >= period_start) & rule.is_due(col("total")))
        .select("customer_id", rule.reward(col("total")).alias("cashback"))
    )


def compute_cycle_outcomes(
    initial_members: DataFrame, remaining_members: DataFrame, updates: DataFrame
) -> DataFrame:
    """Classify the outcome of a loyalty period for each existing or newly enrolled member.

    ``initial_members`` is the loyalty table at the start, ``remaining_members`` the table after
    the edits, and ``updates`` the :func:`build_member_updates` output for the period's purchases.
    """

    def aggregate_by_customer(members: DataFrame, flag_column: str) -> DataFrame:
        return (
            members.where(col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                lit(True).alias(flag_column),
                min_by("cashback", "id").alias(f"{flag_column}_with"),
            )
        )

    is_eligible, was_member, is_retained = (
        col(c).isNotNull() for c in ("cashback", "started", "stayed")
    )
    outcome = (
        when(is_eligible & is_retained, "refreshed")
        .when(is_eligible & was_member, "rejoined")
        .when(is_eligible, "joined")
        .when(is_retained, "kept")
        .otherwise("removed")
    )
    return (
        aggregate_by_customer(initial_members, "started")
        .join(aggregate_by_customer(remaining_members, "stayed"), "customer_id", "left")
        .join(updates.select("customer_id", "cashback"), "customer_id", "full")
        .select(
            "customer_id",
            outcome.alias("outcome"),
            coalesce("cashback", "stayed_with").alias("cashback"),
        )
    )


def build_balance_history(members: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each loyalty row's SCD Type 2 balance history, bounded by ``from_seq``/``to_seq``."""
    redemptions = (
        edits.where(col("cashback") == 0)
        .groupBy("customer_id")
        .agg(F.min("seq").alias("end"))
    )
    effective_edits = (
        join_aggregate(deduplicate_requests(edits), redemptions, "customer_id", "left")
        .where(col("end").isNull() | (col("seq") <= col("end")))
        .withColumn("ends", col("seq").eqNullSafe(col("end")))
        .drop("end")
    )
    initial_balances = members.select(
        "id", "customer_id", "cashback", lit(False).alias("ends")
    )
    events = initial_balances.unionByName(
        join_aggregate(
            members.select("id", "customer_id"), effective_edits, "customer_id"
        ),
        allowMissingColumns=True,
    )
    is_change = (
        col("seq").isNull() | col("ends") | ~col("cashback").eqNullSafe(col("held"))
    )
    return (
        OrderedGroups.of(events, ["id"], ["seq"])
        .lag("held", col("cashback"))
        .where(is_change)
        .row_number("version")
        .lead("next", struct("seq", "ends"))
        .rows.where(~col("ends"))
        .select(
            "id",
            "version",
            "customer_id",
            "cashback",
            col("seq").alias("from_seq"),
            col("next.seq").alias("to_seq"),
            col("next.ends").eqNullSafe(True).alias("removed"),
        )
    )


def reconcile_cashback(
    members: DataFrame,
    sale_items: DataFrame,
    sale_headers: DataFrame,
    rule: RewardRule = CASHBACK,
) -> DataFrame:
    """Compare balances with the cashback earned, giving members and eligible customers a status."""
    balances = (
        members.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(total("cashback").alias("balance"), lit(True).alias("is_member"))
    )
    total_spent = coalesce_zero("total")
    is_eligible = rule.is_due(total_spent)
    expected_cashback = coalesce_zero(when(is_eligible, rule.reward(total_spent)))
    status = (
        when(col("is_member").isNull(), "missing")
        .when(~is_eligible, "unearned")
        .when(col("balance").isNull(), "unknown")
        .when(col("balance") > expected_cashback, "over")
        .otherwise("covered")
    )
    return (
        compute_party_totals(sale_items, sale_headers, "customer_id")
        .join(balances, "customer_id", "full")
        .where(col("is_member").isNotNull() | is_eligible)
        .select(
            "customer_id",
            total_spent.alias("total_spent"),
            expected_cashback.alias("due"),
            "balance",
            status.alias("status"),
        )
    )
