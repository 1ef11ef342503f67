"""Revenue over time.

The windows in this module run over rows that are pre-aggregated by day, month or product type,
so their size is bounded by the date range and the number of types, not by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    month,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from tillbook.functions.aggregates import sum_or_zero
from tillbook.functions.dates import month_index, month_start
from tillbook.functions.money import AMOUNT_TYPE, line_amount, total, total_or_zero
from tillbook.functions.predicates import all_not_null
from tillbook.operators.lines import join_sale_headers

ROLLUP_KEYS = ("year", "month", "type")

SHORT_TREND_DAYS = 7
LONG_TREND_DAYS = 28


def aggregate_by_product_month(
    sale_items: DataFrame, sale_headers: DataFrame
) -> DataFrame:
    """Sum units and revenue by product and calendar month, omitting months with no lines."""
    return (
        join_sale_headers(sale_items, sale_headers.where(all_not_null("sale_date")))
        .groupBy("product_id", month_start("sale_date").alias("month"))
        .agg(
            sum_or_zero("quantity").alias("units"),
            total_or_zero(line_amount()).alias("revenue"),
        )
    )


def product_monthly_sales(sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Return monthly sales per product with prior-month, prior-year and cumulative revenue."""
    product_window = Window.partitionBy("product_id").orderBy(month_index("month"))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return (
            F.sum("revenue")
            .over(product_window.rangeBetween(start_offset, end_offset))
            .cast(AMOUNT_TYPE)
        )

    return aggregate_by_product_month(sale_items, sale_headers).withColumns(
        {
            "prior_month_revenue": sum_revenue_between(-1, -1),
            "prior_year_revenue": sum_revenue_between(-12, -12),
            "revenue_to_date": sum_revenue_between(Window.unboundedPreceding, 0),
        }
    )


def revenue_rollup(
    sale_items: DataFrame, sale_headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up units, revenue, sales and buyers by year, month and product type.

    Distinct counts are not additive, and rolling them up directly would shuffle every row once per
    level. Instead, each sale or customer is counted only at its first occurrence in each subtotal,
    so every level can be computed by summing the finest-grained groups.
    """
    base_aggregates = _count_first_appearances(
        _sales_by_type(sale_items, sale_headers, products)
    )
    grouping_id = F.grouping_id()

    def select_by_level(
        type_expr: Column, month_expr: Column, year_expr: Column, all_expr: Column
    ) -> Column:
        return (
            when(grouping_id == 0b000, type_expr)
            .when(grouping_id == 0b001, month_expr)
            .when(grouping_id == 0b011, year_expr)
            .otherwise(all_expr)
        )

    sale_count_cols = ("sales", "new_sales", "new_sales", "new_sales")
    customer_count_cols = ("customers", "new_in_month", "new_in_year", "new_ever")
    return (
        base_aggregates.rollup(*ROLLUP_KEYS)
        .agg(
            select_by_level(*map(lit, ("type", "month", "year", "all"))).alias("level"),
            sum_or_zero("units").alias("units"),
            total_or_zero("revenue").alias("revenue"),
            select_by_level(*map(F.sum, sale_count_cols)).alias("n_sales"),
            select_by_level(*map(F.sum, customer_count_cols)).alias("n_customers"),
        )
        .select("level", *ROLLUP_KEYS, "units", "revenue", "n_sales", "n_customers")
    )


def daily_revenue_trend(
    sale_items: DataFrame, sale_headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return daily revenue per product type with rolling totals and an exact rolling buyer count.

    Each purchase starts an active interval for its customer, which ends when the purchase leaves
    the window or at their next purchase. The buyer count is a running sum of +1 start events and
    -1 end events, which avoids exploding each purchase into one row per active day.
    """
    daily_purchases = (
        _sales_by_type(
            sale_items, sale_headers.where(all_not_null("sale_date")), products
        )
        .groupBy("customer_id", "type", unix_date("sale_date").alias("day"))
        .agg(total_or_zero("revenue").alias("revenue"))
    )
    next_purchase_day = lead("day").over(
        Window.partitionBy("customer_id", "type").orderBy("day")
    )
    buyer_delta = col("customer_id").isNotNull().cast("int")
    start_event = struct("day", "revenue", buyer_delta.alias("buyers"))
    end_event = struct(
        col("until").alias("day"),
        lit(None).alias("revenue"),
        (-buyer_delta).alias("buyers"),
    )
    daily_totals = (
        daily_purchases.withColumn(
            "until", least(next_purchase_day, col("day") + LONG_TREND_DAYS)
        )
        .select("type", inline(array(start_event, end_event)))
        .groupBy("type", "day")
        .agg(total("revenue").alias("revenue"), F.sum("buyers").alias("buyers"))
    )
    type_window = Window.partitionBy("type").orderBy("day")

    def sum_trailing_revenue(n_days: int) -> Column:
        return (
            F.sum("revenue")
            .over(type_window.rangeBetween(1 - n_days, 0))
            .cast(AMOUNT_TYPE)
        )

    # Days with only end events had no sales; their revenue is null, so they are filtered out.
    return daily_totals.select(
        "type",
        date_from_unix_date("day").alias("sale_date"),
        col("revenue").cast(AMOUNT_TYPE),
        sum_trailing_revenue(SHORT_TREND_DAYS).alias("revenue_7d"),
        sum_trailing_revenue(LONG_TREND_DAYS).alias("revenue_28d"),
        F.sum("buyers").over(type_window).alias("buyers_28d"),
    ).where(col("revenue").isNotNull())


def build_ledger_lines(sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Return the lines that match a sale header, with their amount and accounting month."""
    return join_sale_headers(sale_items, sale_headers).select(
        *sale_items.columns,
        line_amount().alias("amount"),
        month_start("sale_date").alias("month"),
    )


def compute_monthly_restatements(ledger: DataFrame, is_new: Column) -> DataFrame:
    """Compare monthly totals before and after new lines, flagging existing months that changed."""
    lines_before = col("lines_before")
    lines_after = col("lines_after")
    return (
        ledger.groupBy("month")
        .agg(
            count_if(~is_new).alias("lines_before"),
            total_or_zero(when(~is_new, col("amount"))).alias("revenue_before"),
            count("*").alias("lines_after"),
            total_or_zero("amount").alias("revenue_after"),
        )
        .withColumn("restated", (lines_before > 0) & (lines_after > lines_before))
    )


def _sales_by_type(
    sale_items: DataFrame, sale_headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum units and revenue by sale and product type, then join the sale's customer and date."""
    product_types = products.select(col("id").alias("product_id"), "type")
    sale_type_totals = (
        sale_items.join(product_types, "product_id")
        .groupBy("sale_id", "type")
        .agg(F.sum("quantity").alias("units"), total(line_amount()).alias("revenue"))
    )
    return join_sale_headers(sale_type_totals, sale_headers)


def _count_first_appearances(sales_by_type: DataFrame) -> DataFrame:
    """Aggregate by year, month and type, counting the first occurrences of sales and customers."""
    is_first_type = (
        row_number().over(Window.partitionBy("sale_id").orderBy("type")) == 1
    )
    customer_totals = (
        sales_by_type.withColumns(
            {
                "year": year("sale_date"),
                "month": month("sale_date"),
                "first_type": is_first_type,
            }
        )
        .groupBy("customer_id", *ROLLUP_KEYS)
        .agg(
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
            count("*").alias("sales"),
            count_if("first_type").alias("new_sales"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period", "type")
    has_customer_id = col("customer_id").isNotNull()

    def flag_first_occurrence(period_changed: Column) -> Column:
        return (has_customer_id & (isnull("previous") | period_changed)).cast("int")

    # Encode year and month as one integer (the minimum int for undated sales) to need only one lag.
    period = col("period")
    previous_period = col("previous")
    flagged = (
        customer_totals.withColumn(
            "period", coalesce(col("year") * 12 + col("month") - 1, lit(-(2**31)))
        )
        .withColumn("previous", lag(period).over(customer_window))
        .withColumns(
            {
                "customers": has_customer_id.cast("int"),
                "new_in_month": flag_first_occurrence(period != previous_period),
                "new_in_year": flag_first_occurrence(
                    floor(period / 12) != floor(previous_period / 12)
                ),
                "new_ever": flag_first_occurrence(lit(False)),
            }
        )
        .drop("period", "previous")
    )
    metric_cols = flagged.drop("customer_id", *ROLLUP_KEYS).columns
    return flagged.groupBy(*ROLLUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
