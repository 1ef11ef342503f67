"""Hand-calculated tests on a small synthetic dataset with totals at the reward thresholds."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal as D

import pytest

from tests.support import read_all_tables, collect_sorted_rows, write_tables
from tillbook.operators import migration
from tillbook.operators.lines import resolve_sale_parties
from tillbook.operators.payroll import SalaryAdjustment
from tillbook.operators.rewards import BONUS, build_alerts
from tillbook.plans import (
    audits,
    checkout,
    estimates,
    intake,
    loyalty,
    payroll,
    raffles,
    rankings,
    rewards,
    shop,
    stock,
    summaries,
    totals,
    views,
)
from tillbook.sources.shop import Shop
from tillbook.sources.tables import SALES_TABLES, read_tables
from tillbook.streaming.intake import stream_cashback_updates
from tillbook.streaming.stock import stream_stock_levels

TABLES = {
    "employees": [
        (1, "Rui", 30, "m", "vendedor", "1800.00", None),
        (2, "Bia", 40, "f", "gerente", "3000.00", None),
        (3, "Zé", 50, "m", "CEO", "96000000.00", None),
        (4, "Lia", 20, "o", "vendedor", "1850.50", None),
    ],
    "customers": [
        (1, "Eva", "F", 30, "1994-06-15"),
        (2, "Eva", "F", 41, None),
        (3, "Gil", "M", 25, None),
        (4, "Ivo", "M", 60, None),
    ],
    "products": [
        (1, "A", "Peixe", 90, 10, "fish"),
        (2, "B", "Peixe", 10, 5, "fish"),
        (3, "B", "Planta", 1, 0, "plant"),
        (4, "D", "Acessorio", 5, 7, None),
    ],
    "sale_headers": [
        (1, 1, 1, "2023-01-10"),
        (2, 2, 1, "2024-01-15"),
        (3, 2, 1, "2024-02-01"),
        (4, 3, 4, "2024-02-20"),
        (5, None, 1, None),
        (6, 3, 4, "2024-03-01"),
    ],
    "sale_items": [
        (1, 1, 1, 4, 100),
        (2, 1, 2, 10, 10),  # customer 1 ends at exactly 500
        (3, 2, 1, 4, 100),
        (4, 2, 2, 10, 10),  # seller 1 reaches exactly 1000
        (5, 3, 3, 1, "0.25"),  # seller 1 and customer 2 both exceed their thresholds
        (6, 3, 2, 2, 9),
        (7, 4, 2, 23, 10),
        (8, 5, 2, 1, 10),  # sellers 1 and 4 tie on 23 units of product 2
    ],
    "item_requests": [
        (13, 5, 1, 2, 1),
        (11, 6, 1, 7, 120),
        (12, 4, 1, 5, 3),
        (11, 6, 1, 7, 120),
        (14, 6, 2, 5, 1),
        (15, 3, 3, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


def test_totals_are_registered_as_sql_views(spark, data_dir, shop_dir):
    rewards.upsert_cashback(spark, data_dir, shop_dir)
    totals.register_views(spark, shop_dir)

    assert collect_sorted_rows(spark.sql("SELECT * FROM product_totals")) == [
        (1, "A", 8, D("800.00")),
        (2, "B", 46, D("458.00")),
        (3, "B", 1, D("0.25")),
    ]
    assert collect_sorted_rows(spark.sql("SELECT * FROM special_customer_spend")) == [
        (2, "Eva", D("518.25"))
    ]
    assert collect_sorted_rows(spark.sql("SELECT * FROM employee_sales_totals")) == [
        (1, "Rui", D("1028.25")),
        (4, "Lia", D("230.00")),
    ]


def test_statistics_group_months_across_years_and_break_ties_by_id(spark, data_dir):
    parts = rankings.statistics_parts(spark, data_dir)
    assert collect_sorted_rows(parts.best, "month", "units", "revenue") == [
        (None, 1, D("10.00")),
        (1, 20, D("200.00")),
        (2, 25, D("248.00")),
    ]
    assert collect_sorted_rows(parts.worst) == [
        ("Menos vendido", 2, 3, "B", 1, D("0.25"))
    ]
    assert collect_sorted_rows(parts.top_seller) == [(1, "Rui", 23)]


def test_unsold_products_are_least_sold_but_not_worst_by_units(spark, data_dir):
    assert collect_sorted_rows(rankings.most_and_least_sold(spark, data_dir)) == [
        ("least", 4, None, 0),
        ("most", 2, "fish", 5),
    ]
    assert collect_sorted_rows(
        rankings.worst_product_by_units(spark, data_dir, k=2)
    ) == [(1, 8), (3, 1)]


def test_products_with_same_description_are_grouped(spark, data_dir):
    assert collect_sorted_rows(rankings.top_description_by_count(spark, data_dir)) == [
        ("fish", 7)
    ]
    assert collect_sorted_rows(
        rankings.top_description_by_id_match(spark, data_dir)
    ) == [("fish", 2)]


def test_alerts_trigger_strictly_above_threshold_and_round_half_up(spark, data_dir):
    assert collect_sorted_rows(
        rewards.bonus_alerts(spark, data_dir), "seq", "message"
    ) == [
        (5, "Total bônus necessário: R$50.01"),
        (6, "Total bônus necessário: R$50.91"),
        (8, "Total bônus necessário: R$51.41"),
    ]
    assert collect_sorted_rows(
        rewards.cashback_alerts(spark, data_dir), "seq", "message"
    ) == [
        (5, "Total cashback necessário: R$ 10.01"),
        (6, "Total cashback necessário: R$ 10.37"),
    ]


def test_threshold_and_rate_are_configurable(spark, data_dir):
    lines_df = resolve_sale_parties(*read_tables(spark, data_dir, *SALES_TABLES))
    custom_rule = replace(BONUS, threshold=D("1018.25"), rate=D("0.125"))
    assert collect_sorted_rows(build_alerts(lines_df, custom_rule), "seq", "bonus") == [
        (8, D("128.53"))
    ]


def test_keeps_first_bonus_and_latest_cashback(spark, data_dir, shop_dir):
    rewards.award_seller_bonus(spark, data_dir, shop_dir)
    rewards.upsert_cashback(spark, data_dir, shop_dir)
    tables = read_all_tables(Shop(spark, shop_dir))
    assert tables["special_employees"] == [(1, "Rui", "vendedor", D("50.01"))]
    assert tables["special_customers"] == [(1, "Eva", "F", 41, 2, D("10.37"))]


def test_rewards_for_new_lines_include_historical_totals(spark, data_dir, shop_dir):
    rewards.record_items_with_rewards(spark, data_dir, shop_dir)
    tables = read_all_tables(Shop(spark, shop_dir))

    assert [line[0] for line in tables["sale_items"]] == [*range(1, 9), 11, 12, 13, 14]
    assert tables["item_request_quarantine"] == [
        (15, 3, 3, 1, D("1.00"), "already_stored")
    ]
    assert tables["special_employees"] == [
        (1, "Rui", "vendedor", D("51.51")),
        (4, "Lia", "vendedor", D("53.50")),
    ]
    assert tables["special_customers"] == [(1, "Gil", "M", 25, 3, D("21.80"))]
    assert [notice[:4] for notice in tables["reward_notices"]] == [
        ("bonus", 1, 13, D("1030.25")),
        ("bonus", 4, 11, 1070),
        ("bonus", 4, 12, 1085),
        ("bonus", 4, 14, 1090),
        ("cashback", 3, 11, 1070),
        ("cashback", 3, 12, 1085),
        ("cashback", 3, 14, 1090),
    ]


def test_rejected_request_leaves_stock_for_later_requests(spark, data_dir, shop_dir):
    assert collect_sorted_rows(stock.decrement_stock(spark, data_dir, shop_dir)) == [
        (1, 1, 2, 1),
        (2, 0, 1, 0),
        (3, 0, 0, 1),
        (4, 7, 0, 0),
    ]
    assert read_all_tables(Shop(spark, shop_dir))["products"][0] == (
        1,
        "A",
        "Peixe",
        90,
        1,
        "fish",
    )


def test_stock_jobs_are_mutually_exclusive_per_shop(spark, data_dir, shop_dir):
    stock.fulfil_item_requests(spark, data_dir, shop_dir)
    assert ("stock", "int") in Shop(spark, shop_dir).table("products").dtypes
    with pytest.raises(ValueError, match="other stock job"):
        stock.decrement_stock(spark, data_dir, shop_dir)


def test_return_overflowing_int32_is_rejected_unless_streamed(
    spark, tmp_path, shop_dir
):
    data_dir = write_tables(
        tmp_path,
        products=[{"id": 1, "stock": 2**31 - 1}],
        item_requests=[(1, None, 1, -1, None)],
    )
    assert collect_sorted_rows(stock.decrement_stock(spark, data_dir)) == [
        (1, 2**31 - 1, 0, 1)
    ]
    assert collect_sorted_rows(stream_stock_levels(spark, data_dir, shop_dir)) == [
        (1, 2**31, 0, None)
    ]
    products_df = Shop(spark, shop_dir).table("products").select("stock")
    assert (products_df.dtypes, collect_sorted_rows(products_df)) == (
        [("stock", "int")],
        [(2**31 - 1,)],
    )


def test_insufficient_stock_is_reported_as_lost_revenue(spark, data_dir):
    result = stock.fulfil_item_requests(spark, data_dir)
    assert collect_sorted_rows(
        result, "seq", "outcome", "stock_after", "lost_revenue"
    ) == [
        (11, "served", 3, 0),
        (12, "short", 3, 15),
        (13, "served", 1, 0),
        (14, "served", 0, 0),
    ]


def test_shop_batch_excludes_out_of_stock_line_from_sales_and_rewards(
    spark, tmp_path, shop_dir
):
    requests = [(11, 6, 3, 1, 2000), (11, 6, 3, 1, 2000), (12, 6, 4, 7, 1)]
    data_dir = write_tables(tmp_path / "data", **TABLES | {"item_requests": requests})
    shop.run_shop_batch(spark, data_dir, shop_dir)
    tables = read_all_tables(Shop(spark, shop_dir))

    assert [line[0] for line in tables["sale_items"]] == [*range(1, 9), 12]
    assert tables["item_request_quarantine"] == [(11, 6, 3, 1, 2000, "out_of_stock")]
    assert tables["special_employees"] == tables["special_customers"] == []
    assert tables["report_employee_sales_totals"][1] == (4, "Lia", 237)
    assert [product[4] for product in tables["products"]] == [10, 5, 0, 0]
    outcomes_df = checkout.sell_requested_items(spark, data_dir, shop_dir)
    assert collect_sorted_rows(outcomes_df, "seq", "outcome", "lost_revenue") == [
        (11, "short", 2000),
        (12, "served", 0),
    ]


def test_unknown_customer_and_seller_get_no_rewards_or_notices(
    spark, tmp_path, shop_dir
):
    overrides = {
        "sale_headers": [(1, 98, 99, None)],
        "item_requests": [(11, 1, 3, 1, 2000)],
    }
    data_dir = write_tables(tmp_path / "data", **TABLES | overrides)
    assert rewards.record_items_with_rewards(spark, data_dir, shop_dir).isEmpty()
    tables = read_all_tables(Shop(spark, shop_dir))
    assert tables["sale_items"][-1][0] == 11 and tables["reward_notices"] == []


def test_checkout_records_each_sale_atomically(spark, tmp_path, shop_dir):
    requests = [
        (1, "9", "9", "9", "soon"),
        (2, "4", "9", "9", "2025-02-29"),
        (3, "4", "", "9", None),
        (4, "4", None, None, None),
        (5, " +04", "3", "1", "2025-01-02"),
        (6, "4", None, "1", None),
        (7, "4", "3", "1", None),
    ]
    overrides = {"products": [(1, "A", "Peixe", 400, 2, None)], "item_requests": []}
    data_dir = write_tables(
        tmp_path / "data", **TABLES | overrides, sale_requests=requests * 2
    )
    summaries.refresh_product_totals(spark, data_dir, shop_dir)
    result = checkout.checkout_sales(spark, data_dir, shop_dir)
    assert collect_sorted_rows(result, "seq", "status", "sale_id", "stock_after") == [
        (1, "unknown_employee", None, None),
        (2, "bad_date", None, None),
        (3, "unknown_customer", None, None),
        (4, "unknown_product", None, None),
        (5, "sold", 7, 1),
        (6, "sold", 8, 0),
        (7, "out_of_stock", None, None),
    ]
    assert intake.register_sales(spark, data_dir, shop_dir).isEmpty()

    tables = read_all_tables(Shop(spark, shop_dir))
    assert tables["sale_headers"][6:] == [
        (7, 3, 4, date(2025, 1, 2)),
        (8, None, 4, None),
    ]
    assert tables["sale_items"][8:] == [(9, 7, 1, 1, 400), (10, 8, 1, 1, 400)]
    assert tables["products"] == [(1, "A", "Peixe", 400, 0, None)]
    assert tables["special_employees"] == [(4, "Lia", "vendedor", D("51.50"))]
    assert tables["special_customers"] == [(1, "Gil", "M", 25, 3, D("12.60"))]
    assert [row[:-1] for row in tables["checkout_quarantine"]] == [
        *requests[:4],
        requests[6],
    ]
    summary_df = summaries.refresh_product_totals(spark, data_dir, shop_dir)
    assert collect_sorted_rows(summary_df) == [(1, 10, 1600, 2)]


def test_published_views_reflect_job_writes_across_sessions(spark, tmp_path, shop_dir):
    data_dir = write_tables(tmp_path / "data", **TABLES, cashback_updates=[(1, 3, 0)])
    database = views.publish_report_views(Shop.open(spark, data_dir, shop_dir))
    other_session = spark.newSession()

    def query_member_spend() -> list[tuple]:
        return collect_sorted_rows(
            other_session.sql(f"SELECT * FROM {database}.special_customer_spend")
        )

    assert query_member_spend() == []
    rewards.record_items_with_rewards(spark, data_dir, shop_dir)
    assert query_member_spend() == [(3, "Gil", 1090)]
    stream_cashback_updates(spark, data_dir, shop_dir)
    assert query_member_spend() == []


def test_migration_quarantines_invalid_rows_and_their_child_rows(
    spark, tmp_path, shop_dir
):
    overrides = {
        "sale_headers": [(1, 1, None, None), (2, 9, 9, None), (3, None, 9, None)],
        "sale_items": [
            (1, 1, 1, 1, 1),
            (2, 1, 1, 1, 2),
            (3, 2, 9, 1, 4),
            (4, 9, 9, -1, 8),
            (5, 1, 9, None, 1),
        ],
        "special_customers": [
            {"id": n, "customer_id": customer_id, "cashback": n}
            for n, customer_id in enumerate([1, 1, 9, 9, None, None], start=1)
        ],
    }
    report_df = shop.migrate_shop_tables(
        spark, write_tables(tmp_path, **TABLES | overrides), shop_dir
    )
    assert collect_sorted_rows(report_df.where("table_name LIKE 's%'")) == [
        ("sale_headers", "kept", 1, 1, None),
        ("sale_headers", "unknown_customer", 1, 2, None),
        ("sale_headers", "unknown_seller", 1, 3, None),
        ("sale_items", "duplicate", 1, 2, 2),
        ("sale_items", "kept", 1, 1, 1),
        ("sale_items", "rejected_sale", 1, 3, 4),
        ("sale_items", "unknown_product", 1, 5, 0),
        ("sale_items", "unknown_sale", 1, 4, -8),
        ("special_customers", "duplicate", 1, 2, 2),
        ("special_customers", "kept", 3, 1, 12),
        ("special_customers", "unknown_customer", 2, 3, 7),
    ]
    rerun_df = shop.migrate_shop_tables(spark, shop_dir)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        report_df.where("status = 'kept'")
    )


def test_migration_raises_reconciliation_error_on_row_loss(
    spark, data_dir, monkeypatch
):
    with_reasons = migration.with_reasons
    monkeypatch.setattr(
        migration,
        "with_reasons",
        lambda x: {"sale_items": with_reasons(x)["sale_items"].limit(7)},
    )
    with pytest.raises(shop.ReconciliationError, match="n_rows=-1"):
        shop.migrate_shop_tables(spark, data_dir)


def test_approx_active_customers_accepts_shop_directory(spark, data_dir, shop_dir):
    intake.register_sale_items(spark, data_dir, shop_dir)
    from_shop_df = estimates.approx_active_customers(spark, shop_dir)
    from_data_df = estimates.approx_active_customers(spark, data_dir)
    assert collect_sorted_rows(from_shop_df) == collect_sorted_rows(from_data_df) != []


def test_salary_adjustment_is_idempotent_across_equivalent_inputs(
    spark, data_dir, shop_dir
):
    for role, percent in [("vendedor", "5"), ("Vendedor", "5.00")]:
        payroll.adjust_salaries(
            spark, data_dir, shop_dir, [SalaryAdjustment(role, D(percent))]
        )
    assert collect_sorted_rows(
        Shop(spark, shop_dir).table("employees"), "id", "salary"
    )[0] == (1, 1890)


def test_salary_adjustments_compound_and_are_skipped_on_overflow(spark, data_dir):
    adjustments = [
        SalaryAdjustment("VENDEDOR", D(5)),
        SalaryAdjustment("ceo", D(5)),
        SalaryAdjustment("ceo", D(-50)),
        SalaryAdjustment("vendedor", D(100)),
    ]
    result = payroll.adjust_salaries(spark, data_dir, adjustments=adjustments)
    assert collect_sorted_rows(result, "id", "salary") == [
        (1, D("3780.00")),
        (2, D("3000.00")),
        (3, D("48000000.00")),
        (4, D("3886.06")),
    ]


def test_salary_adjustment_reapplies_only_with_new_review_name(
    spark, data_dir, shop_dir
):
    for review_name in ("2025", "2025", "2026"):
        payroll.adjust_salaries(
            spark, data_dir, shop_dir, [SalaryAdjustment("gerente", D(10))], review_name
        )
    assert collect_sorted_rows(
        Shop(spark, shop_dir).table("employees"), "id", "salary"
    )[1] == (2, 3630)


def test_membership_is_deleted_only_when_cashback_is_updated_to_zero(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        special_customers=[
            {"id": n, "customer_id": n, "cashback": balance}
            for n, balance in enumerate([5, 5, 5, 0], start=1)
        ],
        cashback_updates=[(4, 1, 9), (1, 1, 0), (2, 2, None), (3, 3, -1), (5, 99, 7)],
    )
    result = loyalty.purge_zero_cashback(spark, data_dir)
    assert collect_sorted_rows(result, "id", "cashback") == [(2, None), (3, -1), (4, 0)]


def test_member_who_redeems_and_buys_again_rejoins_with_new_id(
    spark, tmp_path, shop_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        **TABLES,
        special_customers=[(7, "Old", None, None, 2, 3), (5, "Gil", "M", 25, 3, 1)],
        cashback_updates=[(1, 2, 0), (2, 3, 4)],
    )
    result = loyalty.loyalty_cycle(
        spark, data_dir, shop_dir, period_start=date(2024, 2, 1)
    )
    assert collect_sorted_rows(result) == [(2, "rejoined", D("10.37")), (3, "kept", 4)]
    assert read_all_tables(Shop(spark, shop_dir))["special_customers"] == [
        (5, "Gil", "M", 25, 3, 4),
        (8, "Eva", "F", 41, 2, D("10.37")),
    ]


def test_members_win_the_larger_voucher(spark, data_dir, shop_dir):
    rewards.upsert_cashback(spark, data_dir, shop_dir)
    assert collect_sorted_rows(raffles.raffle_voucher(spark, shop_dir, k=4), "message")[
        :2
    ] == [
        ("Cliente 1 ganhou um voucher de R$100!",),
        ("Cliente 2 ganhou um voucher de R$200!",),
    ]


def test_every_customer_can_win_the_draw(spark, data_dir):
    winners = {
        raffles.draw_customer(spark, data_dir, seed).first()[0] for seed in range(20)
    }
    assert winners == {1, 2, 3, 4}


def test_age_increments_on_birthday(spark, data_dir):
    assert audits.customer_age_audit(spark, data_dir, on=date(2025, 6, 14)).isEmpty()
    result = audits.customer_age_audit(spark, data_dir, on=date(2025, 6, 15))
    assert collect_sorted_rows(result, "id", "actual_age", "gap") == [(1, 31, -1)]
