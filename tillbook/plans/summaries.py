"""Materialized summaries that are built once, then updated incrementally from new sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators import totals, trends
from tillbook.plans.intake import ITEM_PIPELINE, consume_new_lines
from tillbook.sources.shop import Change, Shop

PRODUCT_SUMMARY = "product_summary"
LEDGER = "sales_ledger"


def refresh_product_totals(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Register the requested sale lines and merge them into the stored totals per product."""
    shop = Shop.open(spark, data_dir, shop_dir)

    def merge_batch(new_lines: DataFrame, _batch_id: int) -> Change:
        merged_totals = totals.merge_product_totals(
            shop.table(PRODUCT_SUMMARY), new_lines
        )
        return Change(replace={PRODUCT_SUMMARY: merged_totals})

    if not shop.has(PRODUCT_SUMMARY):
        summary = totals.product_totals(*shop.tables("products", "sale_items")).drop(
            "name"
        )
        summary = summary.withColumn("new_lines", lit(0).cast("bigint"))
        shop.commit(
            Change(replace={PRODUCT_SUMMARY: summary})
            | _advance_watermarks(shop, PRODUCT_SUMMARY)
        )
    ITEM_PIPELINE.run(shop, data_dir)
    consume_new_lines(shop, PRODUCT_SUMMARY, merge_batch)
    return shop.table(PRODUCT_SUMMARY)


def restate_monthly_revenue(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Register the requested sale lines and append them to a ledger partitioned by month.

    Late-arriving lines add files to their month's partition without rewriting existing files.
    Returns each month's totals before and after the latest batch.
    """
    shop = Shop.open(spark, data_dir, shop_dir)

    def build_ledger_change(sale_items: DataFrame, batch_id: int | None) -> Change:
        lines = trends.build_ledger_lines(sale_items, shop.table("sale_headers"))
        # Rebalance to avoid small files while still splitting large months across tasks.
        lines = lines.withColumn("batch", lit(batch_id).cast("int")).hint(
            "rebalance", "month"
        )
        return Change(append={LEDGER: lines}, partition_by={LEDGER: "month"})

    if not shop.has(LEDGER):
        shop.commit(
            build_ledger_change(shop.table("sale_items"), None)
            | _advance_watermarks(shop, LEDGER)
        )
    ITEM_PIPELINE.run(shop, data_dir)
    consume_new_lines(shop, LEDGER, build_ledger_change)
    return trends.compute_monthly_restatements(
        shop.table(LEDGER), col("batch").eqNullSafe(shop.mark(LEDGER))
    )


def _advance_watermarks(shop: Shop, consumer: str) -> Change:
    """Build a change set that advances a ``sale_items`` consumer's watermark to the latest batch."""
    return Change(marks={consumer: shop.mark(ITEM_PIPELINE.receipts)})
