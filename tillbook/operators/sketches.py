"""Approximate aggregations using fixed-size sketches, built per task and merged after a shuffle."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from tillbook.functions.dates import month_index, month_start
from tillbook.functions.predicates import all_not_null
from tillbook.operators.lines import compute_sale_amounts, join_sale_headers

# 2 ** 14 HyperLogLog buckets: a standard error of 0.8%, in at most 16 KB per sketch.
HLL_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketch counters per candidate frequent product; keeps the count error under 7% of min_share.
COUNTERS_PER_CANDIDATE = 40


def estimate_buyers_per_product(
    sale_items: DataFrame, sale_headers: DataFrame
) -> DataFrame:
    """Count each product's lines that have a customer, and estimate its distinct buyers."""
    return (
        join_sale_headers(sale_items, sale_headers.where(all_not_null("customer_id")))
        .groupBy("product_id")
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_estimate(_customer_sketch()).alias("approx_buyers"),
        )
    )


def seller_month_summaries(sale_headers: DataFrame) -> DataFrame:
    """Return the sale count and an HLL sketch of ``customers`` for each seller and month."""
    return (
        sale_headers.where(all_not_null("seller_id", "customer_id", "sale_date"))
        .groupBy("seller_id", month_start("sale_date").alias("month"))
        .agg(count("*").alias("n_sales"), _customer_sketch().alias("customers"))
    )


def estimate_active_customers(summaries: DataFrame) -> DataFrame:
    """Estimate each seller's distinct customers per month, trailing 12 months and to date."""
    month_window = Window.partitionBy("seller_id").orderBy(month_index("month"))

    def estimate_since(start_offset: int) -> Column:
        merged_sketch = hll_union_agg("customers").over(
            month_window.rangeBetween(start_offset, 0)
        )
        return hll_sketch_estimate(merged_sketch)

    return summaries.select(
        "seller_id",
        "month",
        "n_sales",
        hll_sketch_estimate("customers").alias("customers_month"),
        estimate_since(-11).alias("customers_12m"),
        estimate_since(Window.unboundedPreceding).alias("customers_to_date"),
    )


def estimate_customers_between(
    summaries: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate each seller's distinct customers over a month range by merging monthly sketches."""
    return (
        summaries.where(col("month").between(first_month, last_month))
        .groupBy("seller_id")
        .agg(hll_sketch_estimate(hll_union_agg("customers")).alias("customers"))
    )


def estimate_sale_value_percentiles(
    sale_items: DataFrame, sale_headers: DataFrame
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each month's sale values."""
    estimates = percentile_approx(
        "amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        compute_sale_amounts(sale_items, sale_headers)
        .where(all_not_null("amount"))
        .groupBy(month_start("sale_date").alias("month"))
        .agg(
            count("*").alias("n_sales"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def estimate_frequent_products(
    sale_items: DataFrame, sale_headers: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the products with at least ``min_share`` of a year's lines, with estimated counts.

    The cutoff is 10% below ``min_share``, a margin larger than the estimation error. There are
    therefore no false negatives, and no product below 80% of ``min_share`` is returned.
    """
    cutoff_share = 0.9 * min_share
    max_candidates = math.ceil(1 / (0.8 * min_share))
    top_k = call_function(
        "approx_top_k",
        col("product_id"),
        lit(max_candidates),
        lit(max_candidates * COUNTERS_PER_CANDIDATE),
    )
    return (
        join_sale_headers(sale_items, sale_headers.where(all_not_null("sale_date")))
        .groupBy(year("sale_date").alias("year"))
        .agg(top_k.alias("top"), count("*").alias("year_lines"))
        .select("year", inline("top").alias("product_id", "approx_lines"), "year_lines")
        .where(col("approx_lines") >= col("year_lines") * cutoff_share)
    )


def _customer_sketch() -> Column:
    return hll_sketch_agg("customer_id", HLL_BITS)
