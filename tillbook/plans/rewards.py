"""Jobs that compute seller bonuses and customer cashback from sale lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillbook.functions.money import total_or_zero
from tillbook.operators import loyalty, rewards
from tillbook.operators.joins import having_id_in, build_id_range_filter
from tillbook.operators.lines import resolve_sale_parties, compute_sale_amounts
from tillbook.operators.rewards import BONUS, CASHBACK, RewardRule
from tillbook.plans.intake import ITEM_PIPELINE, consume_new_lines, new_lines
from tillbook.session import checkpoint
from tillbook.sources.shop import Change, Shop, Upsert
from tillbook.sources.tables import SALES_TABLES, read_tables

REWARD_NOTICES = "reward_notices"
REWARD_LOG = "reward_log"

# State per party: the lifetime ``total``, the ``opening`` total before any line was processed for
# rewards, and the ``last_seq`` processed since then, if any.
REWARD_TOTALS = "reward_totals"
PARTY_KEY = ["kind", "party_id"]

# Only parties present in these tables are eligible for rewards and notices.
RECIPIENT_TABLES = {BONUS: "employees", CASHBACK: "customers"}

_ENROL_ORDER = ["first_seq"]


def bonus_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bonus alert for each line after which the seller's lifetime sales exceed 1000."""
    return rewards.build_alerts(
        resolve_sale_parties(*read_tables(spark, data_dir, *SALES_TABLES)), BONUS
    )


def cashback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cashback alert for each line after which the customer's lifetime spend exceeds 500."""
    return rewards.build_alerts(
        resolve_sale_parties(*read_tables(spark, data_dir, *SALES_TABLES)), CASHBACK
    )


def monthly_reward_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly reward costs and counts of newly qualified sellers and customers."""
    return rewards.monthly_reward_cost(
        resolve_sale_parties(*read_tables(spark, data_dir, *SALES_TABLES))
    )


def award_seller_bonus(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Replay all sale lines and award the one-time bonus to qualifying sellers without one."""
    shop = Shop.open(spark, data_dir, shop_dir)
    employees, existing_bonuses = shop.tables("employees", "special_employees")
    bonuses_due = rewards.compute_bonuses_due(
        resolve_sale_parties(*shop.tables(*SALES_TABLES)), employees, existing_bonuses
    )
    new_bonuses = checkpoint(bonuses_due.select(existing_bonuses.columns))
    shop.commit(Change(append={"special_employees": new_bonuses}))
    return existing_bonuses.withColumn("is_new", lit(False)).union(
        new_bonuses.withColumn("is_new", lit(True))
    )


def upsert_cashback(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Replay all sale lines and upsert qualifying customers' cashback into the loyalty table."""
    shop = Shop.open(spark, data_dir, shop_dir)
    alerts = rewards.build_alerts(
        resolve_sale_parties(*shop.tables(*SALES_TABLES)), CASHBACK
    )
    existing_members = shop.table("special_customers")
    updates = cashback_updates(shop, alerts)
    members = checkpoint(
        loyalty.upsert_cashback(existing_members, updates, _ENROL_ORDER)
    )
    shop.commit(Change(replace={"special_customers": members.drop("action")}))
    return members


def record_items_with_rewards(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Register the requested sale lines, then compute their rewards incrementally.

    Returns the rewards earned by the latest batch. Each line after which a known party's total
    exceeds its threshold also adds a row to the ``reward_notices`` table.
    """
    shop = Shop.open(spark, data_dir, shop_dir)
    initialize_reward_totals(shop)
    ITEM_PIPELINE.run(shop, data_dir)
    reward_registered_lines(shop)
    return (
        shop.table(REWARD_LOG)
        .where(col("batch") == shop.mark(REWARD_LOG))
        .drop("batch")
    )


def initialize_reward_totals(shop: Shop) -> None:
    """Backfill party totals once per shop, excluding lines still pending reward processing."""
    if shop.has(REWARD_TOTALS):
        return
    columns = "seller_id", "customer_id", "amount"
    sale_amounts = compute_sale_amounts(*shop.tables(*SALES_TABLES)).select(*columns)
    pending_lines = resolve_sale_parties(
        new_lines(shop, REWARD_LOG), shop.table("sale_headers")
    )
    pending_reversals = pending_lines.withColumn("amount", -col("amount")).select(
        *columns
    )
    totals = (
        rewards.unpivot_amounts_by_party(sale_amounts.union(pending_reversals))
        .groupBy(PARTY_KEY)
        .agg(total_or_zero("amount").alias("opening"))
        .withColumns({"total": col("opening"), "last_seq": lit(None).cast("bigint")})
    )
    shop.commit(Change(replace={REWARD_TOTALS: totals}))


def reward_registered_lines(shop: Shop) -> None:
    """Apply rewards for registered lines that have not been processed yet."""
    initialize_reward_totals(shop)

    def process_batch(items: DataFrame, batch_id: int) -> Change:
        return _build_rewards_change(shop, enrich_batch_lines(shop, items), batch_id)

    consume_new_lines(shop, REWARD_LOG, process_batch)


def add_rewards_to_change(shop: Shop, registration: Change) -> Change:
    """Extend a change set that registers sale lines with the rewards those lines earn.

    Pending lines registered by other jobs are processed in the same batch. The shop's totals
    must already have been initialized with :func:`initialize_reward_totals`.
    """
    if "sale_items" not in registration.append:
        return registration
    batch_id = registration.marks[ITEM_PIPELINE.receipts]
    items = new_lines(shop, REWARD_LOG).unionByName(registration.append["sale_items"])
    lines = enrich_batch_lines(shop, items, registration.append.get("sale_headers"))
    return (
        registration
        | _build_rewards_change(shop, lines, batch_id)
        | Change(marks={REWARD_LOG: batch_id})
    )


def enrich_batch_lines(
    shop: Shop, items: DataFrame, new_headers: DataFrame | None = None
) -> DataFrame:
    """Return a batch's (seq, seller_id, customer_id, amount), pruning headers by sale ID range."""
    headers = shop.table("sale_headers").where(
        build_id_range_filter(items, "sale_id")("id")
    )
    if new_headers is not None:
        headers = headers.unionByName(new_headers)
    lines = resolve_sale_parties(items, headers)
    return checkpoint(lines.select("seq", "seller_id", "customer_id", "amount"))


def cashback_updates(shop: Shop, alerts: DataFrame) -> DataFrame:
    """Build customer balance updates from cashback alerts."""
    cashback_due = rewards.compute_cashback_due(alerts)
    return loyalty.build_member_updates(
        cashback_due, *shop.tables("customers", "special_customers")
    )


def get_changed_members(shop: Shop, updates: DataFrame) -> DataFrame:
    """Return only the updated or inserted loyalty rows, each with its ``action``."""
    members = shop.table("special_customers")
    affected_members = members.join(updates, "customer_id", "left_semi")
    return checkpoint(
        loyalty.upsert_cashback(
            affected_members, updates, _ENROL_ORDER, ids_after=members
        )
    )


def _build_rewards_change(shop: Shop, lines: DataFrame, batch_id: int) -> Change:
    batch_totals = checkpoint(
        rewards.unpivot_amounts_by_party(lines)
        .groupBy(PARTY_KEY)
        .agg(total_or_zero("amount").alias("total"), F.max("seq").alias("seq"))
    )
    previous_totals = checkpoint(
        shop.table(REWARD_TOTALS).join(batch_totals, PARTY_KEY, "left_semi")
    )
    updated_totals = (
        previous_totals.unionByName(batch_totals, allowMissingColumns=True)
        .groupBy(PARTY_KEY)
        .agg(
            *(total_or_zero(column).alias(column) for column in ("opening", "total")),
            F.max("seq"),
        )
        .toDF(*previous_totals.columns)
    )

    def build_rule_alerts(rule: RewardRule) -> DataFrame:
        opening_totals = previous_totals.where(
            col("kind") == rule.name
        ).withColumnRenamed("party_id", rule.party)
        rule_alerts = rewards.build_alerts(lines, rule, opening_totals)
        return checkpoint(
            having_id_in(rule_alerts, rule.party, shop.table(RECIPIENT_TABLES[rule]))
        )

    alerts_by_rule = {rule: build_rule_alerts(rule) for rule in RECIPIENT_TABLES}
    employee_tables = shop.tables("employees", "special_employees")
    bonuses = checkpoint(rewards.new_bonuses(alerts_by_rule[BONUS], *employee_tables))
    updates = cashback_updates(shop, alerts_by_rule[CASHBACK])

    seller_bonuses = bonuses.withColumnRenamed("employee_id", BONUS.party)
    upsert_action = when(col("is_member"), "updated").otherwise("inserted")
    log_entries = _to_common_reward_schema(
        seller_bonuses, BONUS, lit("inserted").alias("action")
    ).union(_to_common_reward_schema(updates, CASHBACK, upsert_action))
    bonus_notices, cashback_notices = (
        _to_common_reward_schema(alerts, rule, col("message"))
        for rule, alerts in alerts_by_rule.items()
    )
    return Change(
        append={
            "special_employees": bonuses,
            REWARD_NOTICES: bonus_notices.union(cashback_notices),
            REWARD_LOG: log_entries.withColumn("batch", lit(batch_id)),
        },
        update={
            "special_customers": Upsert(get_changed_members(shop, updates)),
            REWARD_TOTALS: Upsert(updated_totals, PARTY_KEY),
        },
    )


def _to_common_reward_schema(
    df: DataFrame, rule: RewardRule, detail_col: Column
) -> DataFrame:
    """Project one rule's rows onto the schema shared by both reward rules."""
    return df.select(
        lit(rule.name).alias("kind"),
        col(rule.party).alias("party_id"),
        "seq",
        "total",
        col(rule.name).alias("reward"),
        detail_col,
    )
