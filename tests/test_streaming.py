"""Streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
import shutil
from itertools import count, pairwise, permutations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_all_tables,
    connect_duckdb,
    collect_sorted_rows,
    retry_until_complete,
    write_tables,
)
from tillbook.plans.intake import SALE_PIPELINE, register_sales
from tillbook.plans.rewards import record_items_with_rewards
from tillbook.plans.stock import decrement_stock
from tillbook.plans.totals import list_products
from tillbook.sources.schemas import FEEDS, SCHEMAS
from tillbook.sources.shop import Shop
from tillbook.sources.tables import read_stream
from tillbook.sql import get_equivalent_sql
from tillbook.streaming import intake, revenue, rewards, stock

NUM_BATCHES = 3
TABLES = generate_edge_case_tables(seed=1)

# (streaming job, tables it reads as streams, whether rows arrive in ``seq`` order)
STREAMING_CASES = [
    (rewards.stream_seller_bonus, ["sale_items"], True),
    (rewards.stream_cashback, ["sale_items"], True),
    (rewards.stream_items_with_rewards, ["item_requests"], True),
    (intake.stream_register_sale_items, ["item_requests"], True),
    (intake.stream_cashback_updates, ["cashback_updates"], False),
    (stock.stream_stock_levels, ["item_requests"], True),
    (revenue.stream_product_totals, ["sale_items"], False),
    (revenue.stream_seller_daily_revenue, ["sale_items", "sale_headers"], False),
]


class IncrementalFileSource:
    """A copy of the edge-case dataset whose streamed tables arrive one file at a time."""

    def __init__(
        self,
        source_dir: str,
        base_dir: Path,
        streamed_tables: list[str],
        in_order: bool,
    ):
        ignore = shutil.ignore_patterns(
            *(f"{name}.parquet" for name in streamed_tables)
        )
        self.data_dir = str(
            shutil.copytree(source_dir, base_dir / "data", ignore=ignore)
        )
        self._pending = {name: self._cut(name, in_order) for name in streamed_tables}
        self._clock = count(1_700_000_000)
        for name in streamed_tables:
            Path(self.data_dir, f"{name}.parquet").mkdir()

    @staticmethod
    def _cut(table_name: str, in_order: bool) -> list[list[tuple]]:
        rng = random.Random(table_name)
        rows = sorted(set(TABLES[table_name]), key=lambda row: row[0])
        if not in_order:
            rng.shuffle(rows)
        # Keep the first batch small so later batches also cross thresholds and run out of stock.
        boundaries = [0, len(rows) // 12, len(rows) // 2, len(rows)]
        return [
            rows[start:end]
            + (rng.choices(rows[:end], k=30) if table_name in FEEDS else [])
            for start, end in pairwise(boundaries)
        ]

    def deliver(self, num_files: int) -> None:
        for name, batches in self._pending.items():
            for _ in range(num_files):
                mtime = next(self._clock)
                temp_path = Path(self.data_dir, f"{name}.parquet", "_incomplete")
                pq.write_table(
                    make_arrow_table(SCHEMAS[name], batches.pop(0)), temp_path
                )
                os.utime(temp_path, (mtime, mtime))
                temp_path.rename(temp_path.with_name(f"{mtime}.parquet"))


@pytest.fixture(autouse=True)
def compact_early(monkeypatch):
    monkeypatch.setattr("tillbook.sources.shop.MAX_FOLDERS", 2)


def test_sales_are_registered_exactly_once_with_stable_ids(
    spark, odd_dir, tmp_path, shop_dir
):
    source = IncrementalFileSource(odd_dir, tmp_path, ["sale_requests"], in_order=False)
    source.deliver(2)
    initial_rows = collect_sorted_rows(
        intake.stream_register_sales(
            spark, source.data_dir, shop_dir, files_per_batch=1
        )
    )
    source.deliver(1)
    final_rows = collect_sorted_rows(
        intake.stream_register_sales(spark, source.data_dir, shop_dir)
    )

    sql_rows = (
        connect_duckdb(odd_dir).sql(get_equivalent_sql(register_sales)).fetchall()
    )
    assert_same_rows(
        [(seq, *values) for seq, _, *values in final_rows],
        [
            (seq, *values)
            for seq, status, _, *values in sql_rows
            if status == "accepted"
        ],
    )
    assert initial_rows and set(initial_rows) < set(final_rows)
    tables = read_all_tables(Shop(spark, shop_dir))
    ids = [header[0] for header in tables["sale_headers"]]
    assert len(set(ids)) == len(ids) and ids[-len(final_rows) :] == sorted(
        row[1] for row in final_rows
    )
    assert len(tables[SALE_PIPELINE.quarantine]) == len(sql_rows) - len(final_rows)

    register_sales(spark, odd_dir, shop_dir)
    assert read_all_tables(Shop(spark, shop_dir)) == tables


def test_streaming_and_batch_item_ingestion_write_same_tables(
    spark, odd_dir, tmp_path, shop_dir, request
):
    record_items_with_rewards(spark, odd_dir, batch_shop_dir := str(tmp_path / "batch"))
    request.getfixturevalue("stop_before_every_commit")
    source = IncrementalFileSource(odd_dir, tmp_path, ["item_requests"], in_order=True)
    source.deliver(NUM_BATCHES)
    retry_until_complete(
        lambda: rewards.stream_items_with_rewards(spark, source.data_dir, shop_dir, 1)
    )

    def read_normalized_tables(path: str) -> dict:
        tables = read_all_tables(Shop(spark, path))
        del tables["item_request_receipts"], tables["reward_log"]
        # A repeated line is "duplicate" within a batch but "already_stored" in a later batch.
        rejected = tables["item_request_quarantine"]
        rejected[:] = [
            (*row, reason.replace("already_stored", "duplicate"))
            for *row, reason in rejected
        ]
        return tables

    assert read_normalized_tables(shop_dir) == read_normalized_tables(batch_shop_dir)


@pytest.mark.parametrize(
    "jobs", list(permutations([decrement_stock, stock.stream_stock_levels]))
)
def test_batch_and_streaming_jobs_share_stock_state(spark, tiny_dir, shop_dir, jobs):
    expected = (
        connect_duckdb(tiny_dir)
        .sql(get_equivalent_sql(decrement_stock))
        .select("id, stock")
        .fetchall()
    )
    for job in jobs:
        assert_matches_sql(job(spark, tiny_dir, shop_dir), job, tiny_dir)
        assert_same_rows(
            collect_sorted_rows(list_products(spark, shop_dir), "id", "stock"), expected
        )


@pytest.mark.parametrize(
    "job", [rewards.stream_cashback, intake.stream_cashback_updates]
)
def test_single_row_batch_writes_only_changed_member(spark, tmp_path, shop_dir, job):
    data_dir = write_tables(
        tmp_path / "data",
        customers=[{"id": 7}],
        special_customers=[
            {"id": n, "customer_id": n, "cashback": 1} for n in range(500)
        ],
        sale_headers=[(1, 7, None, None)],
        sale_items=[(1, 1, 1, 1, 600)],
        cashback_updates=[(1, 7, 12)],
    )
    changed_df = job(spark, data_dir, shop_dir).where("cashback > 1")
    assert collect_sorted_rows(changed_df, "id", "cashback") == [(7, 12)]
    written_files = Path(shop_dir, "special_customers").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in written_files) == 1


def test_running_query_updates_table_after_each_batch(
    spark, odd_dir, tmp_path, shop_dir
):
    source = IncrementalFileSource(odd_dir, tmp_path, ["sale_items"], in_order=False)
    query = revenue.start_product_totals_stream(
        Shop.open(spark, odd_dir, shop_dir),
        read_stream(spark, source.data_dir, "sale_items"),
        every="100 milliseconds",
    )
    line_counts = []
    try:
        for _ in range(NUM_BATCHES):
            source.deliver(1)
            query.processAllAvailable()
            totals_df = Shop(spark, shop_dir).table(revenue.PRODUCT_TOTALS)
            line_counts.append(sum(row.n_sales for row in totals_df.collect()))
    finally:
        query.stop()
    num_lines = len(TABLES["sale_items"])
    assert line_counts == [num_lines // 12, num_lines // 2, num_lines]
