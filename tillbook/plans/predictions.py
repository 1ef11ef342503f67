"""Model training and scoring jobs. Those with a cutoff train only on sales before that date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import demand, product_types, propensity, recommendations, segments
from tillbook.sources.tables import SALES_TABLES, read_table, read_tables

DEFAULT_CUTOFF = date(2024, 7, 1)


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    k: int = 10,
    min_shared_baskets: int = recommendations.MIN_SHARED_BASKETS,
    min_confidence: float = recommendations.MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend the top ``k`` products for each customer.

    An association rule A -> B is used if the products co-occur in at least ``min_shared_baskets``
    baskets and those make up at least ``min_confidence`` of the baskets containing A.
    """
    sales_tables = read_tables(spark, data_dir, *SALES_TABLES)
    return recommendations.recommend_products(
        *sales_tables, cutoff, k, min_shared_baskets, min_confidence
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    months: int = 3,
    level_months: int = demand.LEVEL_MONTHS,
    season_years: int = demand.SEASON_YEARS,
) -> DataFrame:
    """Forecast each product's unit sales for ``months`` months from the cutoff, to plan stock.

    The shop-wide level is estimated from the latest ``level_months`` months and its seasonality
    from ``season_years`` years.
    """
    sales_tables = read_tables(spark, data_dir, *SALES_TABLES)
    return demand.forecast_product_demand(
        *sales_tables, cutoff, months, level_months, season_years
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    months: int = 6,
    training_periods: int | None = None,
) -> DataFrame:
    """Predict each customer's repeat-purchase probability, to target vouchers at likely churners.

    Trains on all earlier periods of ``months`` months, or only the latest ``training_periods``.
    """
    sale_headers = read_table(spark, data_dir, "sale_headers")
    return propensity.predict_repeat_purchase(
        sale_headers, cutoff, months, training_periods
    )


def predict_loyalty_entry(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    months: int = 6,
    training_periods: int | None = None,
) -> DataFrame:
    """Predict the probability that each buyer below the cashback threshold will exceed it.

    Used to budget the loyalty scheme. Trains on all earlier periods of ``months`` months, or only
    the latest ``training_periods``.
    """
    sales_tables = read_tables(spark, data_dir, *SALES_TABLES)
    return propensity.predict_loyalty_entry(
        *sales_tables, cutoff, months, training_periods
    )


def classify_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's type from its text, to find mislabelled plants and accessories."""
    return product_types.classify_product_type(read_table(spark, data_dir, "products"))


def segment_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster buyers into ``k`` segments by recency, frequency and spend."""
    return segments.segment_customers(*read_tables(spark, data_dir, *SALES_TABLES), k)
