"""Tests that a batch avoids unnecessary shuffles of historical data and incoming requests."""

from __future__ import annotations

import random
import re
import threading

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.support import make_df, collect_sorted_rows, settings, write_tables
from tests.test_query_plans import LARGE_DATA_CONF, get_query_plan
from tillbook.operators import constraints, intake, joins
from tillbook.plans import shop
from tillbook.sources.shop import Change, Shop


@pytest.mark.parametrize(("limit", "most"), [(10**6, 330), (3, 6000)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, limit, most
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    df = spark.range(-15_000, 15_000).selectExpr("id", "id % 7 AS other")
    retained_ids = {
        x for x, _ in joins.apply_bloom_filter(df, df.where("id % 100 = 0")).collect()
    }
    assert retained_ids >= set(range(-15_000, 15_000, 100)) and len(retained_ids) < most


def test_bloom_filter_keeps_matches_when_key_types_differ(spark):
    assert (3,) in collect_sorted_rows(
        joins.apply_bloom_filter(spark.range(9), make_df(spark, "id int", [(3,)]))
    )


@pytest.mark.parametrize("limit", [10**6, 0])
def test_check_unique_annotates_rows_with_key_holder(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    rng = random.Random(1)
    schema = "seq int, key int, units int"
    rows = [
        (seq, rng.choice([None, *range(60)]), rng.randint(-2, 5)) for seq in range(120)
    ]
    new_rows, stored_rows = rows[:100], rows[100:]
    candidates = [(False, *row) for row in stored_rows] + [
        (True, *row) for row in new_rows if row[2] >= 0
    ]
    holder_by_key = {
        key: (is_new, seq, units) for is_new, seq, key, units in reversed(candidates)
    }
    sign_checked_df = constraints.check_not_negative(
        make_df(spark, schema, new_rows), ["units"]
    )
    result = constraints.check_unique(
        sign_checked_df, make_df(spark, schema, stored_rows), ["key"], "seq", ["units"]
    )
    valid_new_keys = {key for _, key, units in new_rows if units >= 0} - {None}
    expected = [
        (seq, holder_by_key[key] if key in valid_new_keys else None)
        for seq, key, _ in new_rows
    ]
    assert collect_sorted_rows(result, "seq", "holder") == expected


@pytest.mark.parametrize("limit", [10**6, 5])
def test_only_violating_keys_are_joined_to_item_requests(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    monkeypatch.setattr(intake, "checkpoint", lambda df: df)
    keys = [(1, 1), (1, 2), (1, 2), (9, 1), (2, 9), (None, 1)]
    requests_df = make_df(
        spark, "item_requests", [(n, *key, 1, 1) for n, key in enumerate(keys)]
    )
    stored_df = make_df(spark, "sale_items", [(50, 1, 1, 1, 1)])
    ids_df = spark.range(3)
    with settings(spark, LARGE_DATA_CONF):
        decisions_df = intake.register_sale_items(
            requests_df, stored_df, ids_df, ids_df
        )
        assert not re.search(r"\bExchange", get_query_plan(decisions_df))
    assert [
        reason for _, reason in collect_sorted_rows(decisions_df, "seq", "reason")
    ] == [
        "already_stored",
        None,
        "duplicate",
        "unknown_sale",
        "unknown_product",
        "missing_key",
    ]


def test_reports_reuse_cached_line_item_aggregates(
    spark, tmp_path, shop_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        employees=[
            {"id": 1, "name": "Ana", "role": "vendedor", "salary": 1, "sex": "F"}
        ],
        sale_headers=[(1, None, 1, None)],
        sale_items=[(1, 1, 1, 3, "0.35"), (2, 1, 2, -1, "0.10"), (3, 1, 3, None, 5)],
    )
    Shop.open(spark, data_dir, shop_dir).commit(Change(marks={"opened": 1}))
    plans = {}
    original_write = Shop._write
    explain_lock = threading.Lock()

    def capture_plan_and_write(
        self: Shop, name: str, df: DataFrame, *args
    ) -> list[str]:
        with explain_lock:
            plans[name] = get_query_plan(df)
        return original_write(self, name, df, *args)

    monkeypatch.setattr(Shop, "_write", capture_plan_and_write)
    monkeypatch.setattr(shop, "BATCH_STEPS", ())
    shop.run_shop_batch(spark, data_dir, shop_dir)
    for report in ("product_totals", "special_customer_spend", "employee_sales_totals"):
        assert "InMemoryTableScan" in plans[f"report_{report}"]
    sales_df = Shop(spark, shop_dir).table("report_employee_sales_totals")
    assert collect_sorted_rows(
        sales_df.select("id", col("total_sales").cast("string"))
    ) == [(1, "0.95")]
    assert "InMemoryTableScan" not in get_query_plan(
        spark.table("employee_sales_totals")
    )
