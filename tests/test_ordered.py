"""Test that calculations over slices match standard window functions over whole groups."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    lead,
    row_number,
    sort_array,
)

from tests.support import make_df, collect_sorted_rows
from tillbook.operators import ordered
from tillbook.operators.ordered import (
    SLICE_ID_COL,
    OrderedGroups,
    assign_ids,
    exact_quantiles,
    range_partition,
)

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def rows(spark):
    rng = random.Random(3)

    def make_row(seq: int) -> tuple:
        key = rng.choice([0, 0, None, rng.randrange(40)])
        return key, seq, rng.randint(-9, 9), rng.choice(["a", None])

    seqs = rng.sample(range(-(10**18), 10**18), 800)
    return make_df(
        spark, "key int, seq bigint, amount int, note string", map(make_row, seqs)
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_chained_operations_match_window_functions(rows, by):
    amount, note = col("amount"), col("note")
    # The filter empties entire slices, so lag, lead and running sums must carry across the gaps.
    predicate = F.abs("seq") > 7 * 10**17
    sliced = (
        OrderedGroups.of(rows, by, ["seq"])
        .running_sum("so_far", amount)
        .group_sum("overall", amount)
        .where(predicate)
        .lag("before", note)
        .lead("after", note)
        .row_number("nth")
    )
    window = Window.partitionBy(*by).orderBy("seq")
    expected_df = (
        rows.withColumn("so_far", F.sum(amount).over(window))
        .withColumn("overall", F.sum(amount).over(Window.partitionBy(*by)))
        .where(predicate)
        .withColumn("before", lag(note).over(window))
        .withColumn("after", lead(note).over(window))
        .withColumn("nth", row_number().over(window))
    )
    assert collect_sorted_rows(sliced.rows) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("width", [1, 10**17, 2**63 - 1])
def test_running_totals_are_independent_of_slice_width(spark, rows, monkeypatch, width):
    monkeypatch.setattr(ordered, "SEQS_PER_SLICE", width)
    opening_balance_df = make_df(
        spark, "key int, seq bigint, amount int, note string", [(0, None, 100, None)]
    )
    rows = rows.dropna(subset="key").union(opening_balance_df)
    expected_df = rows.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("key").orderBy("seq"))
    )
    assert collect_sorted_rows(
        ordered.add_running_total(rows, "key", col("amount"), "total")
    ) == collect_sorted_rows(expected_df)


def test_range_partition_splits_hot_key_across_balanced_slices(rows):
    sliced_df = range_partition(rows, ["key", "seq"])
    assert (
        max(size for _, size in sliced_df.groupBy(SLICE_ID_COL).count().collect())
        < 800 / 5
    )
    assert sliced_df.where("key = 0").select(SLICE_ID_COL).distinct().count() >= 4


@pytest.mark.parametrize(
    ("existing", "first_id"), [([], 1), ([3, 2**40], 2**40 + 1), ([-9], -8)]
)
def test_assign_ids_continues_from_max_existing_id(spark, rows, existing, first_id):
    with_ids_df = assign_ids(rows, make_df(spark, "id bigint", zip(existing)), ["seq"])
    ids_by_seq = [row[1] for row in collect_sorted_rows(with_ids_df, "seq", "id")]
    assert ids_by_seq == list(range(first_id, first_id + 800))


def test_quantiles_are_exact(rows):
    counts_df = rows.groupBy("key", "amount").agg(count("*").alias("n"))
    sorted_amounts_df = rows.groupBy("key").agg(sort_array(collect_list("amount")))
    assert collect_sorted_rows(
        exact_quantiles(counts_df, ["key"], "amount", parts=4)
    ) == [
        (key, quartile, values[math.ceil(len(values) * quartile / 4) - 1])
        for key, values in collect_sorted_rows(sorted_amounts_df)
        for quartile in (1, 2, 3)
    ]
