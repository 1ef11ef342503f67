"""Forecast monthly unit sales per product.

Most products have sales too sparse to estimate their own seasonality. Seasonality and trend are
therefore estimated from shop-wide *traffic*, the number of line items per month. Each product
contributes only its units sold per unit of traffic, weighted towards recent months.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import median, median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
)

from tillbook.functions.aggregates import sum_or_zero
from tillbook.functions.dates import month_index, shift_month
from tillbook.functions.predicates import all_not_null
from tillbook.operators.lines import join_sale_headers
from tillbook.session import checkpoint

HALF_LIFE_MONTHS = 9
LEVEL_MONTHS = 6
SEASON_YEARS = 3


def forecast_product_demand(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    first_month: date,
    months: int,
    level_months: int = LEVEL_MONTHS,
    season_years: int = SEASON_YEARS,
) -> DataFrame:
    """Forecast demand for ``months`` months from ``first_month``, using only earlier sales.

    The traffic level is estimated from the last ``level_months`` months and its seasonality from
    the last ``season_years`` years. Product sales rates are estimated from the full history.

    For evaluating accuracy, each row also includes the month's ``actual_units`` to date and a
    ``naive_units`` baseline, the units sold in the last month before the forecast.
    """
    offset = col("offset")
    monthly_sales = checkpoint(
        join_sale_headers(sale_items, sale_headers.where(all_not_null("sale_date")))
        .withColumn("offset", month_index("sale_date") - month_index(lit(first_month)))
        .groupBy("product_id", "offset")
        .agg(sum_or_zero("quantity").alias("units"), count("*").alias("n_lines"))
    )
    history = monthly_sales.where(offset < 0)
    # Safe to collect: one row per calendar month, regardless of the number of products and sales.
    traffic = dict(history.groupBy("offset").agg(F.sum("n_lines")).collect())

    def sum_units_for_month(month: int) -> Column:
        return sum_or_zero(when(offset == month, col("units")))

    actuals = monthly_sales.groupBy("product_id").agg(
        array(*map(sum_units_for_month, range(months))).alias("actual"),
        sum_units_for_month(-1).alias("naive_units"),
    )
    traffic_forecast = [
        _forecast_traffic(traffic, x, level_months, season_years) for x in range(months)
    ]
    forecasts = (
        struct(
            lit(shift_month(first_month, month)).alias("month"),
            _median_demand(traffic_forecast[month]).alias("forecast_units"),
            col("actual")[month].alias("actual_units"),
        )
        for month in range(months)
    )
    return (
        _estimate_product_rates(history, traffic)
        .join(actuals, "product_id")
        .select("product_id", inline(array(*forecasts)), "naive_units")
    )


def _decay_weight(offset: int | Column) -> float | Column:
    return 2 ** (offset / HALF_LIFE_MONTHS)


def _estimate_product_rates(
    history: DataFrame, traffic: Mapping[int, int]
) -> DataFrame:
    """Estimate each product's units per unit of traffic since its first sale, and per line item."""
    exposure, exposure_by_month = 0.0, {}
    for month in sorted(traffic, reverse=True):
        exposure += _decay_weight(month) * traffic[month]
        exposure_by_month[month] = exposure
    exposure_map = map_from_arrays(
        lit(list(exposure_by_month)).cast("array<int>"),
        lit(list(exposure_by_month.values())).cast("array<double>"),
    )
    weighted_units = F.sum(_decay_weight(col("offset")) * col("units"))
    return history.groupBy("product_id").agg(
        try_divide(weighted_units, exposure_map[F.min("offset")]).alias("rate"),
        greatest(F.sum("units") / F.sum("n_lines"), lit(1.0)).alias("pack"),
    )


def _forecast_traffic(
    traffic: Mapping[int, int], month: int, level_months: int, season_years: int
) -> float:
    """Forecast traffic as the recent level times the month's seasonal index from earlier years.

    Both are medians, so a single outlier month is not mistaken for seasonality.
    """

    def estimate_level(years_ago: int) -> float:
        months = range(-12 * years_ago - level_months, -12 * years_ago)
        return median(
            [traffic[offset] for offset in months if offset in traffic] or [0]
        )

    seasonal_indices = [
        traffic.get(month % 12 - 12 * years_ago, 0) / estimate_level(years_ago)
        for years_ago in range(1, season_years + 1)
        if estimate_level(years_ago)
    ]
    return estimate_level(0) * median_low(seasonal_indices or [1.0])


def _median_demand(traffic: float) -> Column:
    """Estimate a product's median demand at the given traffic, which minimises absolute error.

    Demand that arrives in multi-unit packs is right-skewed, with a median about a third of the
    pack size below the mean.
    """
    return greatest(col("rate") * traffic - col("pack") / 3, lit(0.0))
