"""Tests for operators that size partitions by row count, run with a low ``ROWS_PER_TASK``."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tests.test_query_plans import get_query_plan
from tillbook.models import recommendations
from tillbook.operators import graphs, joins
from tillbook.operators.overlap import find_overlapping_pairs
from tillbook.plans.predictions import recommend_products
from tillbook.plans.rankings import top_seller_per_product


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 40)


def get_repartition_counts(df: DataFrame) -> list[int]:
    return [
        int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(df))
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(400).selectExpr(
        "id", "if(id < 300, 0, nullif(id, 399)) AS key"
    )
    joined_df = joins.salted_join(
        skewed_df, spark.range(350).selectExpr("id AS key", "-id AS x"), "key", "left"
    )
    result = collect_sorted_rows(
        joined_df.withColumn("task", spark_partition_id()), "id", "x", "task"
    )
    assert [x for _, x, _ in result] == [0] * 300 + [-n for n in range(300, 350)] + [
        None
    ] * 50
    assert max(Counter(task for *_, task in result).values()) < 150


def test_exploded_pairs_are_counted_without_shuffle(spark):
    groups = [{0, 1 + n % 7, 8 + n % 5, 20 + n % 11} for n in range(60)]
    rows = [(n, item) for n, items in enumerate(groups) for item in items]
    result = find_overlapping_pairs(
        make_df(spark, "group long, item long", rows), lambda *_: lit(2), 2
    )
    downstream_plan, explode_node, _ = get_query_plan(result).partition(
        "Generate explode(partners"
    )
    assert (
        explode_node and "Exchange" not in downstream_plan.partition("HashAggregate")[2]
    )
    counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    expected = sorted((*pair, n) for pair, n in counts.items() if n >= 2)
    assert collect_sorted_rows(result, "a", "b", "shared") == expected


def test_recommendation_candidates_avoid_shuffle_and_scores_match_across_plans(
    spark, tmp_path, monkeypatch
):
    baskets = [(n % 45, (0, 1 + n % 6, 7 + n % 9)) for n in range(60)] + [
        (99, range(3, 30))
    ]
    data_dir = write_tables(
        tmp_path,
        sale_headers=[
            (n, customer_id, None, "2024-01-01")
            for n, (customer_id, _) in enumerate(baskets)
        ],
        sale_items=[
            (100 * n + item, n, item, 1, 1)
            for n, (_, items) in enumerate(baskets)
            for item in items
        ],
    )
    with monkeypatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_TASK", 10**6)
        expected = recommend_products(spark, data_dir, k=3)
    assert not re.search(r"hashpartitioning\(rank", get_query_plan(expected))

    monkeypatch.setattr(recommendations, "_RANKS_PER_BLOCK", 7)
    monkeypatch.setattr(recommendations, "_BROADCAST_ENTRIES", 60)
    result = recommend_products(spark, data_dir, k=3)
    assert (
        "Exchange"
        not in get_query_plan(result).partition("Generate posexplode(listed")[0]
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_top_seller_partitions_scale_with_line_count(spark, tmp_path):
    employee_defaults = {"role": "vendedor", "salary": 1, "sex": "F"}
    data_dir = write_tables(
        tmp_path,
        employees=[
            {"id": n, "name": f"seller {n}", **employee_defaults} for n in range(5)
        ],
        sale_headers=[(n, None, n % 6, None) for n in range(100)],
        sale_items=[
            (n, min(n % 130, 99), n % 17, n % 4 or None, 1) for n in range(800)
        ],
    )
    result = top_seller_per_product(spark, data_dir)
    assert min(get_repartition_counts(result), default=0) >= 800 / 40
    assert_matches_sql(result, top_seller_per_product, data_dir)


def test_page_rank_partitions_scale_with_edge_count(spark):
    star_edges_df = spark.range(1, 301).selectExpr("0L AS a", "id AS b", "2L AS weight")
    result = graphs.page_rank(star_edges_df, steps=1, damping=0.5)
    assert min(get_repartition_counts(result), default=0) >= 600 / 40
    leaves = [(leaf, 2, (1 + 1 / 300) / 602) for leaf in range(1, 301)]
    assert_same_rows(result.collect(), [(0, 600, 0.5), *leaves])
