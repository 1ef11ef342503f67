"""Live revenue figures from streams that may arrive in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.money import line_amount, total_or_zero
from tillbook.functions.predicates import all_not_null
from tillbook.operators.joins import build_id_range_filter
from tillbook.operators.totals import build_name_lookup, units_and_revenue_aggs
from tillbook.session import checkpoint
from tillbook.sources.shop import Change, Shop, Upsert
from tillbook.sources.tables import SALES_TABLES, read_stream
from tillbook.streaming.sink import start_shop_sink

PRODUCT_TOTALS = "streamed_product_totals"
SALE_PARTS = "streamed_sale_parts"
DAILY_REVENUE = "streamed_daily_revenue"

_SELLER_DAY_KEY = ["seller_id", "sale_date"]
_PRODUCT_TOTALS_SCHEMA = (
    "product_id bigint, n_sales bigint, units bigint, revenue decimal(18,2)"
)
_DAILY_REVENUE_SCHEMA = "seller_id bigint, sale_date date, n_sales bigint, n_lines bigint, revenue decimal(18,2)"


def start_product_totals_stream(
    shop: Shop, sale_items: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sum the lines per product in stream state and write the totals that each batch changes."""
    totals = sale_items.groupBy("product_id").agg(
        count("*").alias("n_sales"), *units_and_revenue_aggs()
    )

    def change_for(changed: DataFrame) -> Change:
        return Change(update={PRODUCT_TOTALS: Upsert(changed, ["product_id"])})

    return start_shop_sink(shop, "product_totals", totals, change_for, every)


def start_daily_revenue_stream(
    shop: Shop, sale_items: DataFrame, sale_headers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Keep revenue per seller and day current when lines and headers are separate streams.

    A stream-stream join would have to keep every line forever. Instead each batch appends one row
    per sale with what it brought, so lines wait there for their header. A batch's sales are looked
    up among those rows, and the difference that it makes to them is added to their days.
    """

    def change_for(batch: DataFrame) -> Change:
        parts = checkpoint(_aggregate_by_sale(batch))
        earlier = parts.limit(0)
        if shop.has(SALE_PARTS):
            nearby = shop.table(SALE_PARTS).where(
                build_id_range_filter(parts, "sale_id")("sale_id")
            )
            earlier = checkpoint(
                _aggregate_by_sale(nearby.join(parts, "sale_id", "left_semi"))
            )
        after = _compute_daily_deltas(_aggregate_by_sale(parts.union(earlier)), 1)
        before = _compute_daily_deltas(earlier, -1)
        gains = checkpoint(_aggregate_by_seller_day(after.union(before)))
        stored = shop.table_or_empty(DAILY_REVENUE, _DAILY_REVENUE_SCHEMA).join(
            gains, _SELLER_DAY_KEY, "left_semi"
        )
        days = Upsert(_aggregate_by_seller_day(stored.union(gains)), _SELLER_DAY_KEY)
        return Change(append={SALE_PARTS: parts}, update={DAILY_REVENUE: days})

    lines = sale_items.select(
        "sale_id", lit(1).alias("n_lines"), line_amount().alias("revenue")
    )
    headers = sale_headers.select(col("id").alias("sale_id"), *_SELLER_DAY_KEY)
    both = lines.unionByName(headers, allowMissingColumns=True)
    return start_shop_sink(shop, "daily_revenue", both, change_for, every)


def stream_product_totals(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the sale lines into totals per product; returns those of the known products."""
    shop = Shop.open(spark, data_dir, shop_dir)
    sale_items = read_stream(spark, data_dir, "sale_items", files_per_batch)
    start_product_totals_stream(shop, sale_items).awaitTermination()
    names = build_name_lookup(shop.table("products"), "product_id")
    return names.join(
        shop.table_or_empty(PRODUCT_TOTALS, _PRODUCT_TOTALS_SCHEMA), "product_id"
    )


def stream_seller_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream headers and lines side by side; returns the revenue per seller and day."""
    shop = Shop.open(spark, data_dir, shop_dir)
    streams = (
        read_stream(spark, data_dir, name, files_per_batch) for name in SALES_TABLES
    )
    start_daily_revenue_stream(shop, *streams).awaitTermination()
    return shop.table_or_empty(DAILY_REVENUE, _DAILY_REVENUE_SCHEMA)


def _line_and_revenue_aggs() -> list[Column]:
    return [
        F.sum("n_lines").alias("n_lines"),
        total_or_zero("revenue").alias("revenue"),
    ]


def _aggregate_by_sale(parts: DataFrame) -> DataFrame:
    return parts.groupBy("sale_id").agg(
        *(F.max(name).alias(name) for name in _SELLER_DAY_KEY),
        *_line_and_revenue_aggs(),
    )


def _aggregate_by_seller_day(figures: DataFrame) -> DataFrame:
    return figures.groupBy(_SELLER_DAY_KEY).agg(
        F.sum("n_sales").alias("n_sales"), *_line_and_revenue_aggs()
    )


def _compute_daily_deltas(sales: DataFrame, sign: int) -> DataFrame:
    """What the sales that have both a header and a line add to their days, or take from them."""
    figures = ((col(name) * sign).alias(name) for name in ("n_lines", "revenue"))
    complete = sales.where(all_not_null(*_SELLER_DAY_KEY, "n_lines"))
    return complete.select(*_SELLER_DAY_KEY, lit(sign).alias("n_sales"), *figures)
