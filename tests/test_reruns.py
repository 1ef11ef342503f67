"""Test that write jobs can be interrupted at any point and rerun without data loss or duplicates."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    read_all_tables,
    connect_duckdb,
    sort_rows,
    collect_sorted_rows,
    retry_until_complete,
    write_tables,
)
from tillbook.operators.totals import product_totals
from tillbook.plans import (
    checkout,
    intake,
    loyalty,
    payroll,
    rewards,
    shop,
    stock,
    summaries,
    views,
)
from tillbook.sources.schemas import FEEDS, MASTER_TABLES, STORED_TABLES
from tillbook.sources.shop import Shop
from tillbook.sql import get_equivalent_sql

# Jobs in the full batch are interrupted and rerun together in a separate test below.
STANDALONE_JOBS = [
    rewards.award_seller_bonus,
    rewards.upsert_cashback,
    loyalty.loyalty_cycle,
    stock.decrement_stock,
    payroll.adjust_salaries,
    summaries.refresh_product_totals,
    summaries.restate_monthly_revenue,
    checkout.checkout_sales,
    shop.migrate_shop_tables,
    views.live_report_views,
]


@pytest.mark.parametrize("job", STANDALONE_JOBS)
def test_job_resumes_after_interruption_and_is_idempotent(
    spark, odd_dir, shop_dir, stop_before_every_commit, job
):
    result_df = retry_until_complete(lambda: job(spark, odd_dir, shop_dir))
    assert stop_before_every_commit
    assert_matches_sql(result_df, job, odd_dir)

    snapshot = read_all_tables(Shop(spark, shop_dir))
    retry_until_complete(lambda: job(spark, odd_dir, shop_dir))
    assert read_all_tables(Shop(spark, shop_dir)) == snapshot


def test_interrupted_batch_matches_uninterrupted_run(spark, odd_dir, tmp_path, request):
    baseline_dir = str(tmp_path / "smooth")
    interrupted_dir = str(tmp_path / "bumpy")
    row_counts = dict(shop.run_shop_batch(spark, odd_dir, baseline_dir).collect())
    expected = read_all_tables(Shop(spark, baseline_dir))
    assert row_counts == {name: len(rows) for name, rows in expected.items()} and all(
        row_counts.values()
    )

    interruptions = request.getfixturevalue("stop_before_every_commit")
    retry_until_complete(lambda: shop.run_shop_batch(spark, odd_dir, interrupted_dir))
    assert read_all_tables(Shop(spark, interrupted_dir)) == expected

    shop.run_shop_batch(spark, odd_dir, interrupted_dir)
    assert (
        Shop(spark, interrupted_dir).version
        == len(interruptions)
        == Shop(spark, baseline_dir).version
    )


@pytest.mark.parametrize(
    ("job", "way_in"),
    [
        (intake.load_employees, intake.IMPORT_PIPELINES["employees"]),
        (intake.register_products, intake.PRODUCT_PIPELINE),
        (intake.register_sales, intake.SALE_PIPELINE),
        (intake.register_sale_items, intake.ITEM_PIPELINE),
    ],
)
def test_each_request_is_appended_or_quarantined_with_raw_values(
    spark, odd_dir, shop_dir, job, way_in
):
    outcomes = job(spark, odd_dir, shop_dir).collect()
    reject_reasons = {
        row.seq: row[1] for row in outcomes if row[1] not in ("", "accepted")
    }
    columns = STORED_TABLES[way_in.table].names
    accepted_rows = [
        [row[name] for name in columns]
        for row in outcomes
        if row.seq not in reject_reasons
    ]
    existing_rows = (
        connect_duckdb(odd_dir).sql(f"SELECT * FROM {way_in.table}").fetchall()
    )
    requests = (
        connect_duckdb(odd_dir).sql(f"SELECT DISTINCT * FROM {way_in.feed}").fetchall()
    )

    tables = read_all_tables(Shop(spark, shop_dir))
    assert accepted_rows and tables[way_in.table] == sort_rows(
        existing_rows + accepted_rows
    )
    assert reject_reasons and tables[way_in.quarantine] == sort_rows(
        (*request, reject_reasons[request[0]])
        for request in requests
        if request[0] in reject_reasons
    )


def test_incremental_feed_is_applied_exactly_once(spark, odd_dir, tmp_path, shop_dir):
    tables = generate_edge_case_tables(seed=1)
    initial_feeds = {
        feed: [row for row in tables[feed] if row[0] < 400] for feed in FEEDS
    }
    initial_dir = write_tables(tmp_path / "earlier", **tables | initial_feeds)
    jobs = [
        stock.fulfil_item_requests,
        loyalty.purge_zero_cashback,
        intake.load_customers,
    ]
    summaries.refresh_product_totals(spark, initial_dir, shop_dir)
    for job in jobs:
        job(spark, initial_dir, shop_dir)

    for job in jobs:
        assert_matches_sql(job(spark, odd_dir, shop_dir), job, odd_dir)
    incremental_df = summaries.refresh_product_totals(spark, odd_dir, shop_dir)
    recomputed_df = product_totals(
        *Shop(spark, shop_dir).tables("products", "sale_items")
    )
    assert collect_sorted_rows(incremental_df.drop("new_lines")) == collect_sorted_rows(
        recomputed_df.drop("name")
    )


def test_rewards_are_independent_of_batch_boundaries(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    initial_requests = [row for row in tables["item_requests"] if row[0] < 400]
    initial_dir = write_tables(
        tmp_path / "earlier", **tables | {"item_requests": initial_requests}
    )

    def build_reward_tables(shop_name: str, *batch_dirs: str) -> list:
        for data_dir in batch_dirs:
            rewards.record_items_with_rewards(
                spark, data_dir, str(tmp_path / shop_name)
            )
        output_tables = read_all_tables(Shop(spark, str(tmp_path / shop_name)))
        table_names = (
            "special_employees",
            "special_customers",
            rewards.REWARD_NOTICES,
            rewards.REWARD_TOTALS,
        )
        return [output_tables[table] for table in table_names]

    assert build_reward_tables("twice", initial_dir, odd_dir) == build_reward_tables(
        "once", odd_dir
    )


def test_late_arriving_items_only_write_to_affected_ledger_partition(
    spark, tmp_path, shop_dir
):
    base_tables = {
        "products": [{"id": 1}, {"id": 2}],
        "sale_headers": [
            (1, 1, 1, "2024-01-31"),
            (2, 1, 1, "2024-02-01"),
            (3, 1, 1, None),
        ],
        "sale_items": [(1, 1, 1, 1, 10), (2, 2, 1, 1, 20), (3, 3, 1, 1, 30)],
    }

    def restate_and_list_files(requests: list) -> set[tuple[Path, int]]:
        data_dir = write_tables(
            tmp_path / f"data{len(requests)}", **base_tables, item_requests=requests
        )
        summaries.restate_monthly_revenue(spark, data_dir, shop_dir)
        ledger_dir = Path(shop_dir, summaries.LEDGER)
        return {
            (f.relative_to(ledger_dir), f.stat().st_mtime_ns)
            for f in ledger_dir.rglob("*.parquet")
        }

    before = restate_and_list_files([])
    after = restate_and_list_files([(9, 1, 2, 1, 5)])
    assert len({file.parts[0] for file, _ in before}) == 3
    assert before < after and {file.parts[0] for file, _ in after - before} == {
        "month=2024-01-01"
    }


def test_rebuild_discards_existing_state_and_reloads_master_tables(
    spark, odd_dir, shop_dir
):
    loyalty.purge_zero_cashback(spark, odd_dir, shop_dir)
    counts = collect_sorted_rows(shop.rebuild_shop_tables(spark, odd_dir, shop_dir))
    rebuilt_store = Shop(spark, shop_dir)
    tables = read_all_tables(rebuilt_store)

    assert loyalty.EDIT_LOG not in tables and len(counts) == 3
    for name, schema in STORED_TABLES.items():
        assert rebuilt_store.table(name).schema == schema.toNullable()
        assert bool(tables[name]) == (name in MASTER_TABLES)
    for name in MASTER_TABLES:
        outcomes = (
            connect_duckdb(odd_dir)
            .sql(get_equivalent_sql(getattr(intake, f"load_{name}")))
            .fetchall()
        )
        accepted_rows = [row[3:] for row in sort_rows(outcomes) if not row[1]]
        assert tables[name] == [
            (row_id, *row) for row_id, row in enumerate(accepted_rows, start=1)
        ]
        assert (name, len(accepted_rows), len(outcomes) - len(accepted_rows)) in counts
        assert len(tables[intake.IMPORT_PIPELINES[name].quarantine]) == len(
            outcomes
        ) - len(accepted_rows)
    for view in ("product_totals", "special_customer_spend", "employee_sales_totals"):
        assert spark.table(view).isEmpty()

    shop.rebuild_shop_tables(spark, odd_dir, shop_dir)
    assert read_all_tables(Shop(spark, shop_dir)) == tables


def test_rebuild_and_batch_handle_empty_feeds(spark, empty_dir, shop_dir):
    counts_df = shop.rebuild_shop_tables(spark, empty_dir, shop_dir)
    assert collect_sorted_rows(counts_df) == [
        (name, 0, 0) for name in sorted(MASTER_TABLES)
    ]
    assert (
        shop.run_shop_batch(spark, empty_dir, shop_dir).agg(F.max("n_rows")).first()[0]
        == 0
    )
