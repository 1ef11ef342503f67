"""Live stock levels from a stream of requests whose first deliveries come in ``seq`` order.

The stream shares its logs and ``products.stock`` with the batch job, so a request counts once even
if it reaches the shop both ways.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.stock import aggregate_stock_movements
from tillbook.plans.stock import STOCK_LOG, read_stock_with_surplus, take_stock
from tillbook.session import create_empty_df
from tillbook.sources.shop import Shop
from tillbook.sources.tables import read_stream
from tillbook.streaming.sink import start_shop_sink


def start_stock_stream(
    shop: Shop, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Serve each request once, however often it is delivered, and keep the stock written."""
    serve = partial(take_stock, shop, keep_surplus=True)
    wanted = requests.select("seq", "product_id", "quantity")
    return start_shop_sink(shop, "stock_levels", wanted, serve, every)


def stream_stock_levels(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the stock requests; returns each product's stock and when it first fell short."""
    shop = Shop.open(spark, data_dir, shop_dir)
    requests = read_stream(spark, data_dir, "item_requests", files_per_batch)
    start_stock_stream(shop, requests).awaitTermination()
    if not shop.has(STOCK_LOG):
        shop.commit(take_stock(shop, create_empty_df(spark, requests.schema)))
    return (
        read_stock_with_surplus(shop)
        .join(aggregate_stock_movements(shop.table(STOCK_LOG)), "id", "left")
        .select(
            col("id").alias("product_id"), "stock", "units_refused", "first_refused_seq"
        )
        .fillna({"units_refused": 0})
    )
