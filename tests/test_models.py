"""Test the models against simple baselines on held-out data and check their output invariants."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tillbook.functions.dates import shift_month
from tillbook.models.product_types import classify_product_type
from tillbook.plans import predictions
from tillbook.sources.tables import read_table

SALE_LINES_SQL = "sale_items JOIN sale_headers ON id = sale_id"
PURCHASES_SQL = f"(SELECT * FROM {SALE_LINES_SQL} WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL)"


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def relative_brier_score(probabilities: pd.Series, labels: pd.Series) -> float:
    return ((probabilities - labels) ** 2).mean() / labels.var(ddof=0)


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    query = f"SELECT customer_id, product_id, sale_date FROM {PURCHASES_SQL}"
    for customer, product, sale_date in connect_duckdb(data_dir).sql(query).fetchall():
        (train_purchases if sale_date < date(2024, 7, 1) else test_purchases)[
            customer
        ].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for customer, *entry in collect_sorted_rows(
        predictions.recommend_products(spark, data_dir)
    ):
        recommendations[customer].append(entry)

    assert set(recommendations) <= set(train_purchases)
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        candidates = [product for product in by_popularity if product not in purchased]
        ranks, products, scores = (
            zip(*recommendations[customer])
            if recommendations[customer]
            else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & set(candidates)) == len(ranks)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
        hits += not test_purchases[customer].isdisjoint(products)
        baseline_hits += not test_purchases[customer].isdisjoint(candidates[:10])
    if data_dir == sample_dir:
        assert hits >= 1.3 * baseline_hits


def test_recommends_all_co_purchased_products_meeting_support_and_confidence(
    spark, tmp_path
):
    baskets = [(0, other) for other in range(1, 31) for _ in range(2)] + [(0, 31), (0,)]
    data_dir = write_tables(
        tmp_path,
        sale_headers=[(n, n, None, "2024-01-01") for n in range(len(baskets))],
        sale_items=[
            (100 * n + x, n, x, 1, 1)
            for n, basket in enumerate(baskets)
            for x in basket
        ],
    )

    def get_recommended_ids(**options) -> list[int]:
        recommendations_df = predictions.recommend_products(
            spark, data_dir, k=40, **options
        )
        high_score_df = recommendations_df.where(
            (col("customer_id") == len(baskets) - 1) & (col("score") > 0.01)
        )
        return sorted(row.product_id for row in high_score_df.collect())

    assert get_recommended_ids() == list(range(1, 31))
    assert get_recommended_ids(min_shared_baskets=1) == list(range(1, 32))
    assert get_recommended_ids(min_confidence=0.05) == []


def test_forecasts_cover_all_known_products_and_beat_naive_baseline(
    spark, data_dir, sample_dir
):
    result_df = predictions.forecast_product_demand(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT product_id, month,
               coalesce(sum(quantity) FILTER (date_trunc('month', sale_date) = month), 0),
               coalesce(sum(quantity) FILTER (date_trunc('month', sale_date) = '2024-09-01'), 0)
        FROM (SELECT *, unnest(['2024-10-01', '2024-11-01', '2024-12-01'])::DATE AS month
              FROM {SALE_LINES_SQL})
        GROUP BY product_id, month
        HAVING min(sale_date) < '2024-10-01'
    """)
    assert_same_rows(result_df.drop("forecast_units").collect(), expected.fetchall())

    pdf = result_df.toPandas()
    assert np.isfinite(pdf.forecast_units).all() and (pdf.forecast_units >= 0).all()
    if data_dir == sample_dir:
        abs_error = (pdf.forecast_units - pdf.actual_units).abs().sum()
        assert abs_error <= 0.85 * (pdf.naive_units - pdf.actual_units).abs().sum()


def test_forecasts_capture_seasonality_and_ignore_outlier_month(spark, tmp_path):
    months = [shift_month(date(2022, 1, 1), n) for n in range(33)]
    monthly_sales = {month: 40 if month.month == 12 else 20 for month in months} | {
        date(2023, 10, 1): 900
    }
    sale_dates = [month for month, count in monthly_sales.items() for _ in range(count)]
    data_dir = write_tables(
        tmp_path,
        sale_headers=[(n, 1, 1, sale_date) for n, sale_date in enumerate(sale_dates)],
        sale_items=[(n, n, 1, 1, 10) for n in range(len(sale_dates))],
    )
    forecasts = (
        predictions.forecast_product_demand(spark, data_dir).orderBy("month").collect()
    )
    assert [row.forecast_units for row in forecasts] == pytest.approx(
        [20, 20, 40], abs=0.5
    )


def test_repeat_purchase_model_beats_recency_baseline(spark, data_dir, sample_dir):
    result_df = predictions.predict_repeat_purchase(spark, data_dir)
    expected = connect_duckdb(data_dir).sql("""
        SELECT customer_id, max(sale_date) FILTER (sale_date < '2024-07-01') AS last_sale_date,
               bool_or(sale_date BETWEEN '2024-07-01' AND '2024-12-31')
        FROM sale_headers
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
        HAVING last_sale_date IS NOT NULL
    """)
    assert_same_rows(result_df.drop("probability").collect(), expected.fetchall())

    pdf = result_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    if data_dir == sample_dir:
        baseline_auc = roc_auc(pdf.last_sale_date, pdf.came_back)
        assert roc_auc(pdf.probability, pdf.came_back) > baseline_auc
        assert relative_brier_score(pdf.probability, pdf.came_back) <= 0.85


def test_loyalty_entry_model_beats_spend_baseline(spark, data_dir, sample_dir):
    result_df = predictions.predict_loyalty_entry(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT customer_id,
               coalesce(sum(quantity * unit_price) FILTER (sale_date < '2024-07-01'), 0) AS spent,
               coalesce(sum(quantity * unit_price) FILTER (sale_date <= '2024-12-31'), 0) > 500
        FROM {PURCHASES_SQL}
        GROUP BY customer_id
        HAVING min(sale_date) < '2024-07-01' AND spent <= 500
    """)
    assert_same_rows(result_df.drop("probability").collect(), expected.fetchall())

    pdf = result_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    if data_dir == sample_dir:
        baseline_auc = roc_auc(pdf.spent, pdf.crossed)
        assert roc_auc(pdf.probability, pdf.crossed) > baseline_auc
        assert relative_brier_score(pdf.probability, pdf.crossed) < 1


@pytest.mark.parametrize(
    ("job", "cutoff", "learned"),
    [
        (
            predictions.recommend_products,
            "2024-07-01",
            ["customer_id", "product_id", "score"],
        ),
        (
            predictions.forecast_product_demand,
            "2024-10-01",
            ["product_id", "month", "forecast_units"],
        ),
        (
            predictions.predict_repeat_purchase,
            "2024-07-01",
            ["customer_id", "probability"],
        ),
        (
            predictions.predict_loyalty_entry,
            "2024-07-01",
            ["customer_id", "probability"],
        ),
    ],
)
def test_no_data_leakage_from_sales_on_or_after_cutoff(
    spark, tiny_dir, tmp_path, job, cutoff, learned
):
    shutil.copy(Path(tiny_dir, "sale_items.parquet"), tmp_path)
    pre_cutoff_df = read_table(spark, tiny_dir, "sale_headers").where(
        col("sale_date") < cutoff
    )
    pre_cutoff_df.write.parquet(str(tmp_path / "sale_headers.parquet"))

    with_future, without_future = (
        collect_sorted_rows(job(spark, d), *learned) for d in (tiny_dir, str(tmp_path))
    )
    assert with_future and [row[:-1] for row in with_future] == [
        row[:-1] for row in without_future
    ]
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future]
    )


def test_product_type_classifier_beats_majority_class_baseline(
    spark, data_dir, sample_dir
):
    result_df = predictions.classify_product_type(spark, data_dir)
    expected = connect_duckdb(data_dir).sql("SELECT id, type, id % 5 = 0 FROM products")
    assert_same_rows(
        collect_sorted_rows(result_df, "product_id", "type", "held_out"),
        expected.fetchall(),
    )

    pdf = result_df.toPandas()
    train_pdf = pdf[~pdf.held_out]
    test_pdf = pdf[pdf.held_out]
    assert set(pdf.predicted_type) <= set(train_pdf.type)
    assert (
        pdf.suspect == ((pdf.type == "Peixe") & (pdf.predicted_type != "Peixe"))
    ).all()
    if data_dir == sample_dir:
        num_errors = (test_pdf.predicted_type != test_pdf.type).sum()
        assert num_errors <= 0.5 * (test_pdf.type != train_pdf.type.mode()[0]).sum()


def test_classifier_excludes_holdout_from_training_and_is_case_insensitive(spark):
    names = {
        1: "musgo verde",
        2: "filtro",
        5: "MUSGO VERDE",
        10: "Musgo Verde",
        15: "FILTRO",
    }
    types = {1: "Planta", 2: "Acessorio"}
    products_df = make_df(
        spark,
        "products",
        [
            {"id": key, "name": name, "type": types.get(key, "Peixe")}
            for key, name in names.items()
        ],
    )
    assert collect_sorted_rows(
        classify_product_type(products_df), "product_id", "predicted_type", "suspect"
    ) == [
        (1, "Planta", False),
        (2, "Acessorio", False),
        (5, "Planta", True),
        (10, "Planta", True),
        (15, "Acessorio", True),
    ]


def test_segments_are_compact_and_ordered_by_spend(spark, data_dir, sample_dir):
    result_df = predictions.segment_customers(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date), count(DISTINCT sale_id),
               coalesce(sum(quantity * unit_price), 0)
        FROM {PURCHASES_SQL}
        GROUP BY customer_id
    """)
    assert_same_rows(result_df.drop("segment").collect(), expected.fetchall())

    pdf = result_df.toPandas()
    assert pdf.segment.between(1, 5).all()
    if data_dir == sample_dir:
        features = pdf[["recency_days", "n_sales", "total_spent"]].astype(float)
        log_features = np.log1p(features.clip(lower=0))
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        centroids = scaled_features.groupby(pdf.segment).mean()
        sq_distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert len(centroids) == 5 and centroids.total_spent.is_monotonic_increasing
        within_cluster_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment - 1]
        assert (sq_distances.argmin(axis=1) + 1 == pdf.segment).mean() >= 0.95
        assert (
            within_cluster_sq_distances.sum()
            <= 0.4 * (scaled_features**2).to_numpy().sum()
        )


@pytest.mark.parametrize(
    "job",
    [
        predictions.recommend_products,
        predictions.forecast_product_demand,
        predictions.predict_repeat_purchase,
        predictions.predict_loyalty_entry,
        predictions.classify_product_type,
        predictions.segment_customers,
    ],
)
def test_model_runs_on_single_sale(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        products=[(1, "Neon", "Peixe", 10, 1, None)],
        sale_headers=[(1, 1, 1, "2023-03-01")],
        sale_items=[(1, 1, 1, 2, 10)],
    )
    expected_counts = {
        predictions.recommend_products: 0,
        predictions.forecast_product_demand: 3,
    }
    pdf = job(spark, data_dir).toPandas()
    assert len(pdf) == expected_counts.get(job, 1) and pdf.notna().all(axis=None)
