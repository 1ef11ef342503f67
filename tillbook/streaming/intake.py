"""Continuous intake of sales, sale lines and balance edits.

These streams share their receipts and logs with the batch jobs, so a request counts once even if
it reaches the shop both ways.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.joins import join_aggregate
from tillbook.plans.intake import ITEM_PIPELINE, SALE_PIPELINE, IngestionPipeline
from tillbook.plans.loyalty import edit_balances, get_last_applied_edits
from tillbook.session import create_empty_df
from tillbook.sources.shop import Shop
from tillbook.sources.tables import read_stream
from tillbook.streaming.sink import start_shop_sink


def start_ingestion_stream(
    shop: Shop, intake: IngestionPipeline, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Take in a stream of requests of any kind; each batch is checked against all before it."""
    return start_shop_sink(
        shop, intake.name, requests, partial(intake.change, shop), every
    )


def start_balance_stream(
    shop: Shop, edits: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of balance edits, in any order, to ``special_customers``."""
    return start_shop_sink(
        shop, "balance_edits", edits, partial(edit_balances, shop), every
    )


def stream_register_sales(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream typed-in sales into the shop, each exactly once; returns the headers added."""
    return _stream_accepted_requests(
        Shop.open(spark, data_dir, shop_dir), SALE_PIPELINE, data_dir, files_per_batch
    )


def stream_register_sale_items(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream requested lines into the shop, enforcing their key throughout; returns those added."""
    return _stream_accepted_requests(
        Shop.open(spark, data_dir, shop_dir), ITEM_PIPELINE, data_dir, files_per_batch
    )


def stream_cashback_updates(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream balance edits into the loyalty table; returns the members left and their last edit."""
    shop = Shop.open(spark, data_dir, shop_dir)
    edits = read_stream(spark, data_dir, "cashback_updates", files_per_batch)
    start_balance_stream(shop, edits).awaitTermination()
    members = join_aggregate(
        shop.table("special_customers"),
        get_last_applied_edits(shop),
        "customer_id",
        "left",
    )
    return members.select("id", "customer_id", "cashback", "last_seq")


def _stream_accepted_requests(
    shop: Shop, intake: IngestionPipeline, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    requests = read_stream(shop.spark, data_dir, intake.feed, files_per_batch)
    start_ingestion_stream(shop, intake, requests).awaitTermination()
    if not shop.has(intake.receipts):
        shop.commit(intake.change(shop, create_empty_df(shop.spark, requests.schema)))
    return (
        shop.table(intake.receipts)
        .where(col("reason").isNull())
        .drop("reason", "batch")
    )
