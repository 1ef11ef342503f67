"""Jobs that allocate stock to line requests.

A shop uses one of two mutually exclusive modes: :func:`decrement_stock` and the stock-level stream
process requests without line validation, while the other jobs process only valid sale lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from tillbook.operators import stock
from tillbook.operators.intake import OUT_OF_STOCK, deduplicate_requests
from tillbook.plans.intake import ITEM_PIPELINE, consume_new_lines, unseen
from tillbook.session import checkpoint
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.shop import Change, Shop, Upsert
from tillbook.sources.tables import read_table

SEEN_STOCK_REQUESTS = "stock_requests_seen"
STOCK_LOG = "stock_log"
FULFILMENT_LOG = "fulfilment_log"

# Overflow units from streamed returns that exceed the maximum stock ``products`` can store.
STOCK_SURPLUS = "stock_surplus"


def decrement_stock(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Process stock requests in order and return each product's stock, grants and refusals."""
    shop = Shop.open(spark, data_dir, shop_dir)
    shop.commit(take_stock(shop, read_table(spark, data_dir, "item_requests")))
    return (
        shop.table("products")
        .join(stock.aggregate_stock_movements(shop.table(STOCK_LOG)), "id", "left")
        .select("id", "stock", "granted", "refused")
        .fillna(0)
    )


def fulfil_item_requests(
    spark: SparkSession, data_dir: str, shop_dir: str | None = None
) -> DataFrame:
    """Register the requested sale lines, allocate stock to them and return the lost revenue."""
    shop = Shop.open(spark, data_dir, shop_dir)
    ITEM_PIPELINE.run(shop, data_dir)
    allocate_stock_for_registered_lines(shop)
    return stock.add_fulfilment_outcomes(shop.table(FULFILMENT_LOG))


def allocate_stock_for_registered_lines(shop: Shop) -> None:
    """Allocate stock for requested lines that are registered but still pending allocation."""

    def process_batch(lines: DataFrame, _batch_id: int) -> Change:
        return _build_allocation_change(shop, lines, FULFILMENT_LOG)

    consume_new_lines(
        shop, FULFILMENT_LOG, process_batch, sources=[ITEM_PIPELINE.receipts]
    )


def register_in_stock_lines(shop: Shop, requests: DataFrame) -> Change:
    """Build a change set that registers only in-stock lines and decrements their stock.

    Valid lines with insufficient stock are quarantined and logged as lost revenue instead.
    All earlier lines must already be processed; see :func:`allocate_stock_for_registered_lines`.
    """
    decisions = ITEM_PIPELINE.decisions(shop, requests)
    if decisions is None:
        return Change()
    valid_lines = decisions.where(isnull("reason")).select(SCHEMAS["sale_items"].names)
    allocation_change = _build_allocation_change(shop, valid_lines, FULFILMENT_LOG)
    out_of_stock_lines = (
        allocation_change.append[FULFILMENT_LOG]
        .where(~col("granted"))
        .select("seq", "granted")
    )
    reason = coalesce("reason", when(~col("granted"), OUT_OF_STOCK))
    final_decisions = decisions.join(out_of_stock_lines, "seq", "left").withColumn(
        "reason", reason
    )
    # The raw struct duplicates the other columns, so drop it and rebuild it after checkpointing.
    raw_struct = struct(*decisions.select("raw.*").columns)
    final_decisions = checkpoint(final_decisions.drop("granted", "raw")).withColumn(
        "raw", raw_struct
    )
    batch_id = ITEM_PIPELINE.next_batch(shop)
    watermark_change = Change(marks={FULFILMENT_LOG: batch_id})
    return (
        ITEM_PIPELINE.record(final_decisions, batch_id)
        | allocation_change
        | watermark_change
    )


def take_stock(shop: Shop, requests: DataFrame, keep_surplus: bool = False) -> Change:
    """Build a change set that allocates stock to unprocessed batch or streaming requests.

    Returns that would overflow ``products`` are rejected. With ``keep_surplus``, they are accepted
    and the excess is tracked separately.
    """
    deduplicated_requests = deduplicate_requests(
        requests.select("seq", "product_id", "quantity")
    )
    new_requests = unseen(shop, deduplicated_requests, SEEN_STOCK_REQUESTS)
    if new_requests is None:
        return Change()
    dedup_state_change = Change(
        append={SEEN_STOCK_REQUESTS: new_requests.select("seq")}
    )
    return (
        _build_allocation_change(shop, new_requests, STOCK_LOG, keep_surplus)
        | dedup_state_change
    )


def read_stock_with_surplus(shop: Shop) -> DataFrame:
    """Return (id, stock, surplus) for all products, with the surplus included in ``stock``."""
    surplus = shop.table_or_empty(STOCK_SURPLUS, "id bigint, surplus bigint")
    stock_levels = (
        shop.table("products").join(surplus, "id", "left").fillna({"surplus": 0})
    )
    return stock_levels.select(
        "id", (col("stock") + col("surplus")).alias("stock"), "surplus"
    )


def _build_allocation_change(
    shop: Shop, requests: DataFrame, log_table: str, keep_surplus: bool = False
) -> Change:
    if any(
        shop.has(other_log) for other_log in {STOCK_LOG, FULFILMENT_LOG} - {log_table}
    ):
        raise ValueError(f"the other stock job already takes stock from {shop.path}")
    products, updates = shop.table("products"), {}
    if keep_surplus:
        stock_levels = read_stock_with_surplus(shop)
        allocations = checkpoint(
            stock.allocate_stock(stock_levels, requests, ceiling=2**63 - 1)
        )
        surplus = col("stock_left") - stock.MAX_STOCK
        updates[STOCK_SURPLUS] = Upsert(
            stock_levels.join(stock.aggregate_stock_movements(allocations), "id")
            .where((col("surplus") > 0) | (surplus > 0))
            .select("id", surplus.alias("surplus"), (surplus <= 0).alias("removed"))
        )
    else:
        allocations = checkpoint(stock.allocate_stock(products, requests))
    updates["products"] = Upsert(
        checkpoint(stock.decrement_stock(products, allocations))
    )
    return Change(update=updates, append={log_table: allocations})
