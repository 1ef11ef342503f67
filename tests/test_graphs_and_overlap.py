"""Tests comparing graph algorithms, pair search and name matching with brute-force references."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import ceil, col, floor, greatest, lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tillbook.operators import graphs
from tillbook.operators.baskets import find_frequent_itemsets
from tillbook.operators.customers import resolve_person_ids
from tillbook.operators.overlap import find_overlapping_pairs
from tillbook.plans.baskets import similar_products


def reference_components(nodes, edges) -> dict[int, set[int]]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_connected_components_with_long_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    star = [(999, leaf) for leaf in range(500, 600)]
    edges = [*pairwise(chain), *star, (700, 700), (801, 800)] * 2
    component_by_node = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    result = graphs.connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted_rows(result) == sorted(
        (node, min(c), len(c)) for node, c in component_by_node.items()
    )


def test_page_rank_with_sharded_hub_node(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 4)
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [(1, 2, 7), (50, 51, 2)]
    directed_edges = edges + [(b, a, weight) for a, b, weight in edges]
    weighted_degree = Counter()
    for node, _, weight in directed_edges:
        weighted_degree[node] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(7):
        previous_scores, scores = scores, dict.fromkeys(
            weighted_degree, 0.2 / len(weighted_degree)
        )
        for a, b, weight in directed_edges:
            scores[b] += 0.8 * previous_scores[a] * weight / weighted_degree[a]

    result = graphs.page_rank(
        make_df(spark, "a bigint, b bigint, weight bigint", edges), 7, 0.8
    )
    assert_same_rows(
        result.collect(),
        [(node, weighted_degree[node], scores[node]) for node in scores],
    )


@pytest.mark.parametrize("small_group", [1, 6, 1000])
@pytest.mark.parametrize("share", [0, 0.5])
def test_overlapping_pairs_are_exact_for_any_group_size_threshold(
    spark, many_slices, small_group, share
):
    rng = random.Random(2)
    sizes = [40, 40, 35, 20, 20] + [rng.randint(1, 9) for _ in range(50)]
    memberships = [
        (group, item)
        for group, size in enumerate(sizes)
        for item in rng.sample(range(45), size)
    ]
    groups_by_item = defaultdict(set)
    for group, item in memberships:
        groups_by_item[item].add(group)
    expected = [
        (a, b, overlap, len(groups_by_item[a]), len(groups_by_item[b]))
        for a, b in combinations(sorted(groups_by_item), 2)
        if (overlap := len(groups_by_item[a] & groups_by_item[b]))
        >= max(4, share * len(groups_by_item[a]), share * len(groups_by_item[b]))
    ]

    result = find_overlapping_pairs(
        make_df(spark, "group bigint, item bigint", memberships + memberships[-60:]),
        lambda n_a, n_b: greatest(lit(4), ceil(greatest(n_a, n_b) * share)),
        min_groups=4,
        small_group=small_group,
    )
    assert expected and collect_sorted_rows(result) == expected


def test_skewed_group_does_not_cause_pair_explosion(spark):
    """Enumerating all pairs in the 200,000-item group would produce twenty billion rows."""
    skewed_group_df = spark.range(200_000).selectExpr("-1L AS group", "id AS item")
    two_item_groups_df = skewed_group_df.withColumn("group", floor(col("item") / 2))
    pairs_df = find_overlapping_pairs(
        skewed_group_df.union(two_item_groups_df), lambda n_a, n_b: lit(2), min_groups=2
    )
    assert collect_sorted_rows(
        pairs_df.groupBy(col("b") - col("a"), "shared").count()
    ) == [(1, 2, 100_000)]


def test_similar_products_are_exact_with_skewed_buyers(spark, tmp_path):
    rng = random.Random(8)
    purchases = [
        (buyer, product)
        for buyer in range(4)
        for product in rng.sample(range(700), 600)
    ]
    purchases += [
        (rng.randrange(4, 60), product) for product in range(700) for _ in range(4)
    ]
    data_dir = write_tables(
        tmp_path,
        sale_headers=[(buyer, buyer, 1, None) for buyer in range(60)],
        sale_items=[(seq, *purchase, 1, 1) for seq, purchase in enumerate(purchases)],
    )
    result = similar_products(spark, data_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, similar_products, data_dir)


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(4)
    frequent_products = [-3, 2, 9, 10, 11, 100]
    baskets = [
        {*rng.sample(frequent_products, rng.randint(4, 6)), *rng.sample(range(15), 2)}
        for _ in range(40)
    ]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(sorted(basket), size)
    )
    line_items = [
        (sale, product) for sale, basket in enumerate(baskets) for product in basket
    ] * 2

    sale_items_df = make_df(spark, "sale_id bigint, product_id bigint", line_items)
    result = find_frequent_itemsets(
        sale_items_df, min_baskets=3, min_share=Fraction(1, 5)
    )
    expected = [
        (",".join(map(str, s)), len(s), n) for s, n in support_counts.items() if n >= 8
    ]
    assert (
        collect_sorted_rows(result) == sorted(expected)
        and max(row[1] for row in expected) == 6
    )


def test_links_names_within_one_edit_at_any_position(spark):
    def is_within_one_edit(a: str, b: str) -> bool:
        longer, shorter = sorted((a, b), key=len, reverse=True)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(6)
    # Generate synthetic names from a tiny alphabet so that near-duplicates are common.
    names = [
        "".join(rng.choices("ab\N{FISH}", k=rng.randint(1, 6))) for _ in range(400)
    ]
    birth_dates = [f"1990-01-{rng.randint(1, 28):02d}" for _ in names]
    customers = [(n, names[n], "F", 30, birth_dates[n]) for n in range(400)]
    matched_pairs = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if birth_dates[a] == birth_dates[b] and is_within_one_edit(names[a], names[b])
    ]
    expected = [
        (n, min(component))
        for n, component in reference_components(range(400), matched_pairs).items()
    ]
    assert (
        collect_sorted_rows(resolve_person_ids(make_df(spark, "customers", customers)))
        == expected
    )
