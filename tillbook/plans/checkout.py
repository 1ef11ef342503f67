"""Checkout jobs that record sale lines, decrement stock and pay rewards in a single commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tillbook.operators.stock import decrement_stock, add_fulfilment_outcomes
from tillbook.plans.intake import (
    CHECKOUT_PIPELINE,
    CHECKOUT_LINES,
    ITEM_PIPELINE,
    build_outcome_report,
)
from tillbook.plans.rewards import (
    initialize_reward_totals,
    reward_registered_lines,
    add_rewards_to_change,
)
from tillbook.plans.stock import (
    FULFILMENT_LOG,
    register_in_stock_lines,
    allocate_stock_for_registered_lines,
)
from tillbook.sources.shop import Change, Shop, Upsert
from tillbook.sources.tables import read_table


def checkout_sales(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Process each sale request as a complete single-unit sale and return its status.

    An accepted request creates a header and a line at the catalogue price, decrements stock and
    pays rewards. A rejected request is quarantined and has no other effect.
    """
    shop = Shop.open(spark, data_dir, shop_dir)
    initialize_reward_totals(shop)
    decisions = CHECKOUT_PIPELINE.decisions(
        shop, read_table(spark, data_dir, CHECKOUT_PIPELINE.feed)
    )
    if decisions is not None:
        header_changes = CHECKOUT_PIPELINE.record(
            decisions, CHECKOUT_PIPELINE.next_batch(shop)
        )
        line_changes = _build_lines_and_stock_change(
            shop, decisions.where(isnull("reason"))
        )
        shop.commit(add_rewards_to_change(shop, header_changes | line_changes))
    return build_outcome_report(
        shop.table(CHECKOUT_PIPELINE.receipts), if_accepted="sold"
    ).select(
        "seq",
        "status",
        col("id").alias("sale_id"),
        "seller_id",
        "customer_id",
        "sale_date",
        "product_id",
        "unit_price",
        "stock_after",
    )


def sell_requested_items(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Record and reward the requested lines that are in stock, and report the lost revenue.

    A line with insufficient stock is neither recorded as a sale nor rewarded.
    """
    shop = Shop.open(spark, data_dir, shop_dir)
    allocate_stock_for_registered_lines(shop)
    reward_registered_lines(shop)
    line_changes = register_in_stock_lines(
        shop, read_table(spark, data_dir, ITEM_PIPELINE.feed)
    )
    shop.commit(add_rewards_to_change(shop, line_changes))
    return add_fulfilment_outcomes(shop.table(FULFILMENT_LOG))


def _build_lines_and_stock_change(shop: Shop, accepted_sales: DataFrame) -> Change:
    """Build the change set that appends one line per sale and decrements stock.

    ``seq`` continues from the stored maximum in sale id order; the ids must be consecutive.
    """
    max_seq = shop.table("sale_items").agg(F.max("seq")).first()[0] or 0
    min_sale_id = accepted_sales.agg(F.min("id")).first()[0] or 0
    lines = accepted_sales.select(
        (col("id") - min_sale_id + max_seq + 1).alias("seq"),
        col("id").alias("sale_id"),
        "product_id",
        lit(1).alias("quantity"),
        "unit_price",
    )
    updated_products = decrement_stock(
        shop.table("products"),
        accepted_sales.withColumns({"granted": lit(True), "quantity": lit(1)}),
    )
    batch = ITEM_PIPELINE.next_batch(shop)
    log_rows = lines.withColumns(
        {"reason": lit(None).cast("string"), "batch": lit(batch)}
    )
    return Change(
        append={"sale_items": lines, CHECKOUT_LINES: log_rows},
        update={"products": Upsert(updated_products)},
        marks={ITEM_PIPELINE.receipts: batch},
    )
