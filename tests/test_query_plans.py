"""Test the physical plan properties that determine whether a job scales on a large cluster."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import assert_matches_sql, make_df, settings
from tillbook.operators import joins
from tillbook.operators.ordered import add_running_total
from tillbook.plans import catalogue, raffles, rankings, rewards, totals
from tillbook.plans.intake import ITEM_PIPELINE, SALE_PIPELINE, read_max_id_rows
from tillbook.sources.shop import Shop
from tillbook.sources.tables import publish_to_catalog

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to a few KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_unused_columns_are_pruned(spark, tiny_dir):
    plan = get_query_plan(totals.product_totals(spark, tiny_dir), "formatted")
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "id:bigint,name:string",
        "product_id:bigint,quantity:int,unit_price:decimal(10,2)",
    }


def test_date_filters_are_pushed_down(spark, tiny_dir):
    plan = get_query_plan(catalogue.stock_cover(spark, tiny_dir), "formatted")
    assert "LessThanOrEqual(sale_date,2024-12-31)" in plan


def test_sale_totals_share_shuffle_between_aggregation_and_join(spark, tiny_dir):
    assert get_query_plan(totals.sale_totals(spark, tiny_dir)).count("Exchange") == 2


def test_bucketed_tables_join_without_shuffle(spark, tiny_dir):
    spark.sql("CREATE DATABASE published")
    published = publish_to_catalog(spark, tiny_dir, "published", buckets=4)
    for job in (totals.resolve_sale_parties, totals.sale_totals):
        assert "Exchange" not in get_query_plan(job(spark, published))
        assert_matches_sql(job(spark, published), job, tiny_dir)


def test_raffle_draw_avoids_global_sort(spark, tiny_dir):
    plan = get_query_plan(raffles.draw_customer(spark, tiny_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [rankings.monthly_best_products, raffles.monthly_raffle]
)
def test_top_k_per_group_applies_limit_before_shuffle(spark, tiny_dir, job):
    assert re.search(
        r"WindowGroupLimit .*, 3, Partial", get_query_plan(job(spark, tiny_dir))
    )


def test_running_total_windows_split_sellers_by_slice(spark, tiny_dir):
    plan = get_query_plan(rewards.bonus_alerts(spark, tiny_dir))
    windows = re.findall(r"windowspecdefinition\((.*?), specified", plan)
    assert windows and all("_slice" in window for window in windows)


def test_running_totals_shuffle_input_once_without_checkpoint(spark):
    df = spark.range(100).selectExpr("id % 3 AS party", "id AS seq")
    plan = get_query_plan(add_running_total(df, "party", col("seq"), "total"))
    assert plan.count("REPARTITION_BY_COL") == 1 and plan.count("Exchange") == 4
    assert "rangepartitioning" not in plan and "ExistingRDD" not in plan


def test_independent_sums_are_computed_in_single_pass(spark, tiny_dir):
    plan = get_query_plan(catalogue.product_abc_classes(spark, tiny_dir))
    assert plan.count("ExistingRDD") == 2 and plan.count("Exchange") <= 4


def test_batch_sale_id_ranges_are_pushed_down(spark, tiny_dir, monkeypatch):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(get_query_plan(df, "formatted"))
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    store = Shop.open(spark, tiny_dir)
    batch_df = make_df(
        spark, "item_requests", [(1, 7, 1, 1, 1), (2, 900, 1, 1, 1), (3, 902, 1, 1, 1)]
    )
    ITEM_PIPELINE.change(store, batch_df)
    rewards.enrich_batch_lines(store, batch_df)
    scans = re.findall(r"/(sale_\w+)\.parquet\]\nPushedFilters: (.*)", "".join(plans))
    assert {table for table, _ in scans} == {"sale_items", "sale_headers"}
    for _, pushed_filters in scans:
        assert sorted(re.findall(r"OrEqual\(\w+,(\d+)", pushed_filters)) == [
            "7",
            "7",
            "900",
            "902",
        ]


def test_max_id_lookup_skips_older_rows(spark, tiny_dir):
    store = Shop.open(spark, tiny_dir)
    [(max_id,)] = SALE_PIPELINE.run(store, tiny_dir).agg(F.max("id")).collect()
    plan = get_query_plan(read_max_id_rows(store, "sale_headers"), "formatted")
    assert f"GreaterThanOrEqual(id,{max_id})" in plan


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(60_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = joins.join_aggregate(df, df.groupBy("key").count(), "key").agg(
        F.max("count"), F.max("id")
    )
    assert joined_df.collect() == [(20_000, 59_999)]
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_limit(spark, monkeypatch, size, is_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    joined_df = spark.range(100).join(joins.broadcast_if_small(spark.range(size)), "id")
    assert ("BroadcastExchange" in get_query_plan(joined_df), joined_df.count()) == (
        is_broadcast,
        size,
    )
