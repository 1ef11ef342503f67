"""Bonuses and cashback from a stream of sale lines that arrive in ``seq`` order.

:func:`record_items_continuously` takes new lines and rewards them on top of the stored history. The
other two streams are fed all lines from the first, and keep one reward each.

Each micro-batch goes through the batch operators, opening with the totals that the batches before
it left. A hot seller's lines are thus spread over many tasks, which per-key stream state could not
do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators import rewards
from tillbook.operators.joins import having_id_in, mark_presence
from tillbook.operators.rewards import BONUS, CASHBACK, RewardRule
from tillbook.plans.intake import ITEM_PIPELINE
from tillbook.plans.rewards import (
    RECIPIENT_TABLES,
    PARTY_KEY,
    REWARD_LOG,
    REWARD_TOTALS,
    enrich_batch_lines,
    cashback_updates,
    get_changed_members,
    initialize_reward_totals,
    add_rewards_to_change,
)
from tillbook.session import checkpoint
from tillbook.sources.shop import Change, Shop, Upsert
from tillbook.sources.tables import read_stream
from tillbook.streaming.sink import start_shop_sink

AWARDS = "streamed_awards"
ENROLMENTS = "streamed_enrolments"


def start_item_rewards_stream(
    shop: Shop, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Register requested lines, and in the same commit write their totals, rewards and notices."""
    with shop.turn:
        initialize_reward_totals(shop)

    def change_for(batch: DataFrame) -> Change:
        return add_rewards_to_change(shop, ITEM_PIPELINE.change(shop, batch))

    return start_shop_sink(shop, "items_with_rewards", requests, change_for, every)


def start_bonus_stream(
    shop: Shop,
    sale_items: DataFrame,
    rule: RewardRule = BONUS,
    every: str | None = None,
) -> StreamingQuery:
    """Add each seller to ``special_employees`` at the line that first takes them past the mark."""

    def award(lines: DataFrame, opening: DataFrame | None) -> Change:
        staff = shop.tables("employees", "special_employees")
        bonuses = checkpoint(rewards.compute_bonuses_due(lines, *staff, rule, opening))
        awards = bonuses.select("employee_id", col("seq").alias("award_seq"))
        return Change(append={"special_employees": bonuses, AWARDS: awards})

    return _start_reward_totals_stream(shop, sale_items, rule, award, every)


def start_cashback_stream(
    shop: Shop,
    sale_items: DataFrame,
    rule: RewardRule = CASHBACK,
    every: str | None = None,
) -> StreamingQuery:
    """Enrol customers in ``special_customers`` as they qualify and keep their cashback current."""

    def upsert(lines: DataFrame, opening: DataFrame | None) -> Change:
        updates = cashback_updates(shop, rewards.build_alerts(lines, rule, opening))
        if updates.isEmpty():
            return Change()
        members = get_changed_members(shop, updates)
        enrolled = members.where(col("action") == "inserted").select("id")
        return Change(
            update={"special_customers": Upsert(members)}, append={ENROLMENTS: enrolled}
        )

    return _start_reward_totals_stream(shop, sale_items, rule, upsert, every)


def stream_seller_bonus(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the sale lines into seller bonuses; returns all, with the line that earned each."""
    shop = Shop.open(spark, data_dir, shop_dir)
    sale_items = read_stream(spark, data_dir, "sale_items", files_per_batch)
    start_bonus_stream(shop, sale_items).awaitTermination()
    awards = shop.table_or_empty(AWARDS, "employee_id bigint, award_seq bigint")
    return shop.table("special_employees").join(awards, "employee_id", "left")


def stream_cashback(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the sale lines into the loyalty table; returns it with the new members marked."""
    shop = Shop.open(spark, data_dir, shop_dir)
    sale_items = read_stream(spark, data_dir, "sale_items", files_per_batch)
    start_cashback_stream(shop, sale_items).awaitTermination()
    enrolled = shop.table_or_empty(ENROLMENTS, "id bigint")
    return mark_presence(shop.table("special_customers"), enrolled, "id", "is_new")


def stream_items_with_rewards(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream requested lines into the shop and reward them on top of the history.

    Returns each known seller and customer who gained a line: their total before and after, and
    their bonus or latest cashback with the line that earned it, if they earned any.
    """
    shop = Shop.open(spark, data_dir, shop_dir)
    requests = read_stream(spark, data_dir, ITEM_PIPELINE.feed, files_per_batch)
    start_item_rewards_stream(shop, requests).awaitTermination()

    gained = shop.table(REWARD_TOTALS).dropna(subset="last_seq").drop("last_seq")
    sellers, customers = (
        having_id_in(
            gained.where(col("kind") == rule.name), "party_id", shop.table(table)
        )
        for rule, table in RECIPIENT_TABLES.items()
    )
    columns = "kind string, party_id bigint, seq bigint, reward decimal(18,2)"
    earned = (
        shop.table_or_empty(REWARD_LOG, columns)
        .groupBy(PARTY_KEY)
        .agg(F.max("seq").alias("seq"), max_by("reward", "seq").alias("reward"))
    )
    return sellers.union(customers).join(earned, PARTY_KEY, "left")


def _start_reward_totals_stream(
    shop: Shop,
    sale_items: DataFrame,
    rule: RewardRule,
    reward: Callable[[DataFrame, DataFrame | None], Change],
    every: str | None,
) -> StreamingQuery:
    """Keep the rule's lifetime totals, and call ``reward(lines, opening)`` for each batch."""
    totals = f"streamed_{rule.name}_totals"

    def change_for(batch: DataFrame) -> Change:
        lines = enrich_batch_lines(shop, batch)
        opening = None
        if shop.has(totals):
            touched = lines.select(rule.party).distinct()
            opening = checkpoint(
                shop.table(totals).join(touched, rule.party, "left_semi")
            )
        closing = Upsert(
            rewards.compute_closing_totals(lines, rule, opening), [rule.party]
        )
        return reward(lines, opening) | Change(update={totals: closing})

    return start_shop_sink(shop, rule.name, sale_items, change_for, every)
