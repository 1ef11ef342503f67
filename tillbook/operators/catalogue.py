"""Revenue, pricing and inventory analytics for the product catalogue."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, lit, when

from tillbook.functions.money import AMOUNT_TYPE, line_amount, total
from tillbook.operators.joins import having_id_in
from tillbook.operators.lines import join_sale_headers
from tillbook.operators.ordered import OrderedGroups, exact_quantiles
from tillbook.session import checkpoint

# Cumulative revenue cutoffs for classes A and B, as percentages of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

SALES_VELOCITY_DAYS = 90


def assign_abc_classes(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify each by the revenue share ranked above."""
    product_revenue = (
        sale_items.groupBy("product_id")
        .agg(total(line_amount()).alias("revenue"))
        .where(col("revenue") > 0)
        .transform(having_id_in, "product_id", products)
        .withColumn("falling", -col("revenue"))
    )
    preceding_revenue_x100 = (col("cumulative_revenue") - col("revenue")) * 100
    abc_class = (
        when(preceding_revenue_x100 < col("all_revenue") * CLASS_A_PERCENT, "A")
        .when(preceding_revenue_x100 < col("all_revenue") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return (
        OrderedGroups.of(product_revenue, [], ["falling", "product_id"])
        .sums(
            running={"place": lit(1), "cumulative_revenue": col("revenue")},
            whole={"all_revenue": col("revenue")},
        )
        .rows.select(
            "product_id",
            "place",
            "revenue",
            col("cumulative_revenue").cast(AMOUNT_TYPE),
            abc_class.alias("abc_class"),
        )
    )


def compute_price_deviations(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Compare the prices charged for each product with its catalogue price."""
    price_counts = checkpoint(
        sale_items.where((col("quantity") > 0) & col("unit_price").isNotNull())
        .groupBy("product_id", "unit_price")
        .agg(count("*").alias("n"), F.sum("quantity").alias("units"))
        .join(products.select(col("id").alias("product_id"), "price"), "product_id")
    )
    price_diff = col("unit_price") - col("price")
    summary = price_counts.groupBy("product_id").agg(
        first("price").alias("price"),
        F.sum("n").alias("n_lines"),
        F.sum(when(price_diff < 0, col("n")).otherwise(0)).alias("n_below"),
        F.sum(when(price_diff > 0, col("n")).otherwise(0)).alias("n_above"),
        total(col("units") * price_diff).alias("revenue_gap"),
    )
    medians = exact_quantiles(price_counts, ["product_id"], "unit_price", parts=2)
    return summary.join(medians, "product_id").select(
        "product_id",
        "price",
        "n_lines",
        "n_below",
        "n_above",
        col("unit_price").alias("median_price"),
        "revenue_gap",
    )


def stock_cover(
    products: DataFrame, sale_items: DataFrame, sale_headers: DataFrame, as_of: date
) -> DataFrame:
    """Compute days of stock cover per product from its 90-day sales velocity up to ``as_of``."""
    is_recent = col("sale_date") > as_of - timedelta(days=SALES_VELOCITY_DAYS)
    sales_velocity = (
        join_sale_headers(sale_items, sale_headers.where(col("sale_date") <= as_of))
        .groupBy("product_id")
        .agg(
            F.sum(when(is_recent, col("quantity"))).alias("units_90d"),
            F.max("sale_date").alias("last_sale_date"),
        )
    )
    state = (
        when(col("stock") <= 0, "out")
        .when(col("last_sale_date").isNull(), "never_sold")
        .when(col("units_90d") <= 0, "idle")
        .otherwise("selling")
    )
    days_of_cover = expr(f"bigint(stock) * {SALES_VELOCITY_DAYS} div units_90d")
    return (
        products.withColumnRenamed("id", "product_id")
        .join(sales_velocity, "product_id", "left")
        .fillna({"units_90d": 0})
        .select(
            "product_id",
            "stock",
            (col("stock") * col("price")).cast(AMOUNT_TYPE).alias("stock_value"),
            "units_90d",
            "last_sale_date",
            when(state == "selling", days_of_cover).alias("days_of_cover"),
            state.alias("state"),
        )
    )
