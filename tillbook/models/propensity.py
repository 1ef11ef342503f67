"""Predict whether a customer will buy again, or cross the cashback threshold, within a horizon.

Both models train on point-in-time snapshots: features are computed as of earlier dates and labelled
with the subsequent outcome, using only data before the cutoff. The model then scores customers as
of the cutoff. The actual outcome is returned with the probability but never used for training.

Labels come from every period of ``months`` months that has sales both during and before it, limited
to the latest ``training_periods`` periods if specified.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    lit,
    log1p,
    when,
)

from tillbook.functions.dates import month_index, shift_month
from tillbook.functions.money import total_or_zero
from tillbook.functions.predicates import all_not_null
from tillbook.operators.lines import compute_sale_amounts
from tillbook.operators.rewards import CASHBACK, RewardRule
from tillbook.session import checkpoint

LOOKBACK_DAYS = (90, 180, 365)
REGULARISATION = 0.001

# Takes (sales, as_of, end) and builds customer features at as_of, with labels from sales before end.
SnapshotBuilder = Callable[[DataFrame, date, date], DataFrame]


def predict_repeat_purchase(
    sale_headers: DataFrame,
    cutoff: date,
    months: int,
    training_periods: int | None = None,
) -> DataFrame:
    """Predict the probability that each pre-cutoff buyer purchases again within ``months``."""

    def build_snapshot(sales: DataFrame, as_of: date, end: date) -> DataFrame:
        return _aggregate_by_customer(
            sales,
            as_of,
            end,
            F.max(_value_if_before(as_of, col("sale_date"))).alias("last_sale_date"),
            bool_or(col("sale_date") >= as_of).alias("outcome"),
            array(*_visit_features(as_of)).alias("features"),
        )

    predictions = _fit_and_predict(
        sale_headers, build_snapshot, cutoff, months, training_periods
    )
    return predictions.withColumnRenamed("outcome", "came_back")


def predict_loyalty_entry(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    cutoff: date,
    months: int,
    training_periods: int | None = None,
    rule: RewardRule = CASHBACK,
) -> DataFrame:
    """Predict the probability of crossing the threshold within ``months`` of the cutoff.

    Only buyers still below the threshold at the cutoff are scored.
    """

    def build_snapshot(sales: DataFrame, as_of: date, end: date) -> DataFrame:
        spend_to_date = total_or_zero(_value_if_before(as_of, col("amount")))
        recent_spend = (
            F.sum(when(_in_lookback_window(as_of, n), col("amount")))
            for n in LOOKBACK_DAYS
        )
        spend_features = map(
            _clamped_log1p,
            [spend_to_date, lit(rule.threshold) - spend_to_date, *recent_spend],
        )
        return _aggregate_by_customer(
            sales,
            as_of,
            end,
            spend_to_date.alias("spent"),
            rule.is_due(total_or_zero("amount")).alias("outcome"),
            array(*_visit_features(as_of), *spend_features).alias("features"),
        ).where(~rule.is_due(col("spent")))

    sales = checkpoint(
        compute_sale_amounts(sale_items, sale_headers).drop("sale_id", "seller_id")
    )
    predictions = _fit_and_predict(
        sales, build_snapshot, cutoff, months, training_periods
    )
    return predictions.withColumnRenamed("outcome", "crossed")


def _fit_and_predict(
    sales: DataFrame,
    build_snapshot: SnapshotBuilder,
    cutoff: date,
    months: int,
    training_periods: int | None,
) -> DataFrame:
    if cutoff.day != 1:
        raise ValueError(f"the cutoff must be the first day of a month, not {cutoff}")
    sales = sales.where(all_not_null("customer_id", "sale_date"))
    history = sales.where(col("sale_date") < cutoff)
    # Periods are indexed backwards from the cutoff, so this collects only one row per period.
    period = floor((month_index("sale_date") - month_index(lit(cutoff))) / months)
    period_indices = sorted(
        (row[0] for row in history.select(period).distinct().collect()), reverse=True
    )
    period_starts = [
        shift_month(cutoff, months * index) for index in period_indices[:-1] or [-1]
    ]
    snapshots = (
        build_snapshot(history, as_of, shift_month(as_of, months))
        for as_of in period_starts[:training_periods]
    )
    train_df = checkpoint(
        reduce(DataFrame.unionByName, snapshots).select(
            array_to_vector("features").alias("features"),
            col("outcome").cast("double").alias("label"),
        )
    )
    customers = build_snapshot(sales, cutoff, shift_month(cutoff, months))

    n_examples, n_positive = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        base_rate = (n_positive + 1) / (n_examples + 2)
        return customers.drop("features").withColumn("probability", lit(base_rate))
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-5).fit(train_df)
    predictions = model.transform(
        customers.withColumn("features", array_to_vector("features"))
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return predictions.select(*customers.drop("features").columns, probability)


def _aggregate_by_customer(
    sales: DataFrame, as_of: date, end: date, *aggregates: Column
) -> DataFrame:
    """Aggregate sales before ``end`` for each customer whose first sale is before ``as_of``."""
    return (
        sales.where(col("sale_date") < end)
        .groupBy("customer_id")
        .agg(*aggregates, F.min("sale_date").alias("first_sale_date"))
        .where(col("first_sale_date") < as_of)
        .drop("first_sale_date")
    )


def _visit_features(as_of: date) -> list[Column]:
    """Build a customer's recency, tenure and frequency features as of the given date."""
    days_ago = _value_if_before(as_of, datediff(lit(as_of), "sale_date"))
    recency = F.min(days_ago)
    tenure = F.max(days_ago)
    frequency = count(days_ago)
    missed_visits = recency * frequency / tenure
    recent_visits = (count_if(_in_lookback_window(as_of, n)) for n in LOOKBACK_DAYS)
    return [
        _clamped_log1p(value)
        for value in (recency, tenure, frequency, missed_visits, *recent_visits)
    ]


def _value_if_before(as_of: date, value: Column) -> Column:
    return when(col("sale_date") < as_of, value)


def _in_lookback_window(as_of: date, n_days: int) -> Column:
    return datediff(lit(as_of), "sale_date").between(1, n_days)


def _clamped_log1p(value: Column) -> Column:
    return log1p(greatest(value.cast("double"), lit(0.0)))
