"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import connect_duckdb, sort_rows, collect_sorted_rows, write_tables
from tillbook.operators.sketches import PERCENTILES, estimate_customers_between
from tillbook.plans import estimates
from tillbook.sources.shop import Shop

SALE_LINES_SQL = "sale_items JOIN sale_headers ON id = sale_id"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset with too many customers, products and values for any sketch to stay exact."""
    sale_ids = range(90_000)
    product_ids = [n if n % 2 else -(30_000 // (n % 5000 + 1)) for n in sale_ids]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        sale_headers=[
            (n, n % 70_001, n % 2, f"2024-{n % 3 + 1:02d}-15") for n in sale_ids
        ],
        sale_items=[(n, n, product_ids[n], 1, n % 997) for n in sale_ids],
    )


@pytest.fixture(params=["sample_dir", "crowded_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[int], exact: list[int]) -> None:
    errors = [
        (abs(estimate - count), count)
        for estimate, count in zip(estimated, exact, strict=True)
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    num_outliers = sum(error > max(0.05 * count, 1) for error, count in errors)
    assert num_outliers <= math.ceil(0.02 * len(errors))


def test_buyers_per_product(spark, data_dir):
    result = collect_sorted_rows(estimates.approx_buyers_per_product(spark, data_dir))
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT product_id, count(*), count(DISTINCT customer_id)
        FROM {SALE_LINES_SQL} WHERE customer_id IS NOT NULL GROUP BY product_id ORDER BY product_id
    """).fetchall()
    assert [row[:2] for row in result] == [row[:2] for row in exact]
    assert_close_counts([row[2] for row in result], [row[2] for row in exact])


def test_active_customers(spark, data_dir):
    result = collect_sorted_rows(estimates.approx_active_customers(spark, data_dir))
    exact = connect_duckdb(data_dir).sql("""
        WITH sales AS (
            SELECT seller_id, customer_id, date_trunc('month', sale_date)::DATE AS month
            FROM sale_headers WHERE customer_id IS NOT NULL
        )
        SELECT m.seller_id, m.month, count(*) FILTER (s.month = m.month),
               count(DISTINCT customer_id) FILTER (s.month = m.month),
               count(DISTINCT customer_id) FILTER (date_diff('month', s.month, m.month) < 12),
               count(DISTINCT customer_id)
        FROM (SELECT DISTINCT seller_id, month FROM sales) m
        JOIN sales s ON s.seller_id = m.seller_id AND s.month <= m.month
        GROUP BY m.seller_id, m.month ORDER BY m.seller_id, m.month
    """).fetchall()
    assert [row[:3] for row in result] == [row[:3] for row in exact]
    for column in (3, 4, 5):
        assert_close_counts(
            [row[column] for row in result], [row[column] for row in exact]
        )


def test_estimates_customers_for_month_range_from_stored_sketches(
    spark, crowded_dir, shop_dir
):
    estimates.approx_active_customers(spark, crowded_dir, shop_dir)
    summaries_df = Shop(spark, shop_dir).table(estimates.SELLER_MONTH_SUMMARIES)
    result = collect_sorted_rows(
        estimate_customers_between(summaries_df, date(2024, 2, 1), date(2024, 3, 1))
    )
    exact = connect_duckdb(crowded_dir).sql("""
        SELECT seller_id, count(DISTINCT customer_id)
        FROM sale_headers WHERE sale_date >= '2024-02-01' GROUP BY seller_id
    """).fetchall()
    assert_close_counts(
        [row[1] for row in result], [row[1] for row in sort_rows(exact)]
    )


def test_sale_value_percentiles(spark, data_dir):
    result = estimates.approx_sale_value_percentiles(spark, data_dir).collect()
    values_by_month = dict(connect_duckdb(data_dir).sql(f"""
        SELECT date_trunc('month', sale_date)::DATE, list(value)
        FROM (SELECT sale_date, sum(quantity * unit_price) AS value
              FROM {SALE_LINES_SQL} GROUP BY id, sale_date)
        WHERE value IS NOT NULL GROUP BY 1
    """).fetchall())
    assert sort_rows(row[:2] for row in result) == sort_rows(
        (m, len(v)) for m, v in values_by_month.items()
    )
    for row in result:
        values = values_by_month[row.month]
        for name, quantile in PERCENTILES.items():
            assert min(values) <= row[name] <= max(values)
            assert sum(value < row[name] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                quantile - 0.005
            ) * len(values)


def test_frequent_products(spark, data_dir):
    result = estimates.approx_frequent_products(spark, data_dir).collect()
    rows_by_key = {(row.year, row.product_id): row for row in result}
    assert len(rows_by_key) == len(result)
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT year(sale_date) AS year, product_id, count(*), sum(count(*)) OVER (PARTITION BY year)
        FROM {SALE_LINES_SQL} WHERE sale_date IS NOT NULL GROUP BY year, product_id
    """).fetchall()
    for year, product_id, line_count, year_line_count in exact:
        if row := rows_by_key.pop((year, product_id), None):
            assert (
                line_count >= 0.004 * year_line_count
                and row.year_lines == year_line_count
            )
            assert abs(row.approx_lines - line_count) <= 0.001 * year_line_count
        else:
            assert line_count < 0.005 * year_line_count
    assert not rows_by_key
