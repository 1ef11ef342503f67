"""Test that allocating stock for a hot product in parallel slices matches sequential allocation."""

from __future__ import annotations

import logging
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.odd_shop import INT_MAX
from tests.support import make_df, collect_sorted_rows, settings
from tillbook.operators import stock as stock_module
from tillbook.operators.stock import allocate_stock, compute_allocated_units

NUM_PARTITIONS = 24
NUM_REQUESTS = 4000
SMALL_PARTITIONS_AND_BATCHES_CONF = {
    "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
}

# Each scenario is (initial stock of the hot product, request quantities to sample from).
DEMAND_SCENARIOS = {
    "runs out": (3000, [1, 1, 2, 5, 30]),
    "runs out with returns": (3000, [1] * 20 + [2, 5, 30, 0, None, -3]),
    "packs leave a remainder": (7001, [6] * 20 + [12, 18, -6]),
    "starts below zero": (-2, [1] * 20 + [2, 0, -1, -5]),
    "absurd requests": (10**6, [1, 2, 5, INT_MAX]),
    "returns outgrow 32 bits": (INT_MAX, [1, -INT_MAX]),
}
STOCK_AND_QUANTITIES = st.tuples(
    st.integers(-3, 20), st.lists(st.integers(-9, 12), min_size=1)
)


def allocate_sequentially(
    stock_levels: dict[int, int], requests: list[tuple]
) -> list[tuple]:
    stock_levels, allocations = dict(stock_levels), []
    for seq, product, quantity in sorted(requests):
        if product in stock_levels:
            granted = (
                None
                if quantity is None
                else 0 <= stock_levels[product] - quantity <= INT_MAX
            )
            stock_levels[product] -= quantity if granted else 0
            allocations.append((seq, product, quantity, granted, stock_levels[product]))
    return allocations


def count_allocation_passes(spark, caplog, stock: int, quantities: list) -> int:
    rng = random.Random(5)
    stock_levels = {1: 4, 2: stock, 3: 50}
    requests = [
        (
            seq,
            rng.choices([1, 2, 3, 99, None], [1, 85, 10, 2, 2])[0],
            rng.choice(quantities),
        )
        for seq in rng.sample(range(10**6), NUM_REQUESTS)
    ]
    with (
        settings(spark, SMALL_PARTITIONS_AND_BATCHES_CONF),
        caplog.at_level(logging.DEBUG, "tillbook.operators.stock"),
    ):
        allocations_df = allocate_stock(
            make_df(spark, "id bigint, stock int", stock_levels.items()),
            make_df(spark, "seq bigint, product_id bigint, quantity int", requests),
        )
    assert collect_sorted_rows(allocations_df) == allocate_sequentially(
        stock_levels, requests
    )
    return len(caplog.records)


@pytest.mark.parametrize(
    ("stock", "quantities"), DEMAND_SCENARIOS.values(), ids=DEMAND_SCENARIOS
)
def test_typical_demand_converges_in_few_passes(
    spark, many_slices, caplog, stock, quantities
):
    assert 1 <= count_allocation_passes(spark, caplog, stock, quantities) <= 5


def test_erratic_demand_matches_sequential_allocation(spark, many_slices, caplog):
    assert (
        count_allocation_passes(spark, caplog, 500, list(range(-1000, 1200, 7)))
        < NUM_PARTITIONS
    )
    pass_stats = [record.args for record in caplog.records]
    assert all(
        rows_read <= num_slices * 2 * NUM_REQUESTS / NUM_PARTITIONS
        for num_slices, rows_read in pass_stats
    )
    assert pass_stats[-1][1] < pass_stats[0][1] / 2


def test_product_with_sufficient_stock_skips_iterative_allocation(
    spark, many_slices, caplog, monkeypatch
):
    original_walk = stock_module._walk
    seen_product_ids = set()

    def walk_spy(requests_df, *args):
        seen_product_ids.update(row.product_id for row in requests_df.collect())
        return original_walk(requests_df, *args)

    monkeypatch.setattr(stock_module, "_walk", walk_spy)
    count_allocation_passes(spark, caplog, 10**6, [1, 2, 5, None, -1])
    assert seen_product_ids == {1, 3}


@given(st.lists(STOCK_AND_QUANTITIES, min_size=1))
def test_vectorized_allocation_matches_per_group_loop(groups):
    expected = []
    for stock, quantities in groups:
        for quantity in quantities:
            expected.append(quantity if 0 <= stock - quantity <= 20 else 0)
            stock -= expected[-1]
    stock_levels, demands = zip(*groups)
    offsets = np.cumsum([0, *map(len, demands[:-1])])
    assert (
        compute_allocated_units(
            np.concatenate(demands), offsets, np.array(stock_levels), 20
        ).tolist()
        == expected
    )
