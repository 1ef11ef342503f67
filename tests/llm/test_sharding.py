from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
)
from tests.support import make_df, sort_rows, collect_sorted_rows
from tillbook.llm.sharding import (
    assign_shards,
    build_equality_edges,
    compute_move_quotas,
)


def assign_and_check_shards(
    spark, docs: list, edges: list, n_shards: int, **options
) -> tuple[dict, list[int]]:
    """Assign shards, validate rows and slots, and return each id's shard and each shard's load."""
    docs_df = make_df(spark, "doc_id long, size long", docs)
    docs_df = docs_df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "shard")}
    )
    rows = assign_shards(
        docs_df, make_df(spark, "a long, b long", edges), n_shards, **options
    ).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(docs)
    assert_extra_columns_preserved(rows)
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(n_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    loads = [
        sum(max(row.size or 0, 0) for row in shard_rows) for shard_rows in rows_by_shard
    ]
    return {row.doc_id: row.shard for row in rows}, loads


def count_cut_edges(edges: list, shard_by_id: dict) -> int:
    return sum(shard_by_id[a] != shard_by_id[b] for a, b in edges)


def test_components_are_colocated_and_shards_are_balanced(spark, many_slices):
    rng = random.Random(1)
    docs = [(doc_id, int(rng.lognormvariate(5, 1))) for doc_id in range(1000)]
    edges = [(doc_id, rng.randrange(60)) for doc_id in range(60, 250)]
    shard_by_id, loads = assign_and_check_shards(spark, docs, edges, 8)
    assert count_cut_edges(edges, shard_by_id) == 0
    assert max(loads) - min(loads) <= 2 * np.mean([size for _, size in docs])


def test_oversized_component_fills_one_shard_and_is_split(spark):
    edges = [(doc_id, 0) for doc_id in range(1, 400)]
    shard_by_id, loads = assign_and_check_shards(
        spark, [(doc_id, 10) for doc_id in range(800)], edges, 4
    )
    assert max(loads) <= 2010 and min(loads) >= 1980
    assert max(Counter(shard_by_id[doc_id] for doc_id in range(400)).values()) >= 197


def test_label_propagation_cuts_far_fewer_edges_than_random_assignment(spark):
    rng = random.Random(2)
    cliques = (combinations(range(start, start + 8), 2) for start in range(0, 400, 8))
    edges = [pair for clique in cliques for pair in clique if rng.random() < 0.7]
    docs = [(doc_id, 1) for doc_id in range(400)]
    shard_by_id, loads = assign_and_check_shards(
        spark, docs, edges, 4, tolerance=0.05, max_rounds=6
    )
    assert count_cut_edges(edges, shard_by_id) < 0.15 * len(edges) and max(loads) <= 105


def test_move_quotas_swap_opposing_requests_and_share_spare_capacity():
    requested_moves = np.array([[0, 10, 30], [4, 0, 10], [0, 0, 0]])
    quotas = compute_move_quotas(
        requested_moves, loads=np.array([100, 100, 80]), capacity=100
    )
    assert quotas.tolist() == [[0, 4, 15], [4, 0, 5], [0, 0, 0]]


def test_handles_edge_case_rows(spark):
    docs = [
        (1, 5),
        (1, 5),
        (2, None),
        (3, -4),
        (None, 7),
        (None, 7),
        (4, 10**12),
        (5, 0),
        (5, 0),
    ]
    edges = [(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (4, 99)]
    shard_by_id, _ = assign_and_check_shards(spark, docs, edges, 3)
    assert shard_by_id[1] == shard_by_id[2]


def test_equality_edges_link_equal_values_to_smallest_id(spark):
    rows = [(3, "a"), (1, "a"), (2, "a"), (4, "b"), (5, None), (6, None), (None, "a")]
    assert collect_sorted_rows(
        build_equality_edges(documents(spark, rows), col("text"))
    ) == [(2, 1), (3, 1)]
