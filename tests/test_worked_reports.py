"""Hand-calculated report tests on a synthetic dataset with ties, nulls and boundary dates."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from decimal import Decimal as D
from hashlib import md5

import pytest

from tests.support import collect_sorted_rows, write_tables
from tillbook.jobs import get_all_jobs

DEC_2023 = date(2023, 12, 1)
NOV = date(2024, 11, 1)
DEC = date(2024, 12, 1)

TABLES = {
    "employees": [
        (1, "Rui", 30, "m", "vendedor", "1000.10", None),
        (2, None, None, "f", "gerente", "2000.00", None),
        (3, "Zé", 50, "m", "vendedor", "1000.30", None),
    ],
    "customers": [
        (1, "Ana", "F", 29, None),
        (2, "Bia", "F", 20, None),
        (3, "Gil", "M", -1, None),
        (4, "Ivo", "M", 30, None),
    ],
    "products": [
        (1, "A", "Peixe", 100, 10, "Acará"),
        (2, "B", "Planta", 10, 0, "ACARA"),
        (3, "C", "Peixe", 5, 4, "acará "),
        (4, "D", "Peixe", 2, 3, None),
        (5, "D", "Peixe", 1, 1, ""),
    ],
    "sale_headers": [
        (1, 1, 1, "2023-12-31"),
        (2, 1, 1, "2024-12-01"),
        (3, 2, 2, "2024-12-07"),
        (4, None, 3, "2024-12-08"),
        (5, 3, None, None),
        (6, 4, 2, "2024-12-02"),  # has no lines
        (7, 9, 9, "2024-12-29"),  # unknown customer and seller
        (8, 2, 2, "2024-11-30"),  # late-arriving sale
    ],
    "sale_items": [
        (1, 1, 1, 5, 100),
        (2, 2, 1, 6, 90),
        (3, 2, 2, -2, 10),
        (4, 3, 1, 2, 110),
        (5, 3, 2, None, 10),
        (6, 4, 1, 2, 110),
        (7, 5, 3, 200, 5),
        (8, 7, 1, 1, 100),
        (9, 8, 1, 9, None),
        (10, 99, 2, 40, 10),  # unknown sale
        (11, 8, 77, 1, 30),  # unknown product
    ],
    "special_customers": [
        (1, None, None, None, 1, 25),
        (2, None, None, None, 2, 0),
        (3, None, None, None, None, 7),
    ],
    "special_employees": [(2, None, None, "12.50")],
}


@pytest.fixture
def report(spark, tmp_path_factory) -> Callable[..., list[tuple]]:
    """Return a job runner that takes optional columns and table overrides and gives sorted rows."""

    def run_job(
        job_name: str, *columns: str, options: dict | None = None, **overrides: list
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path_factory.mktemp("reports"), **TABLES | overrides
        )
        return collect_sorted_rows(
            get_all_jobs()[job_name](spark, data_dir, **options or {}), *columns
        )

    return run_job


def test_sale_totals(report):
    assert report(
        "sale_totals", "sale_id", "n_lines", "units", "amount", "top_product_id"
    ) == [
        (1, 1, 5, 500, 1),
        (2, 2, 4, 520, 1),
        (3, 2, 2, 220, 1),
        (4, 1, 2, 220, 1),
        (5, 1, 200, 1000, 3),
        (6, 0, None, None, None),
        (7, 1, 1, 100, 1),
        (8, 2, 10, 30, 77),
    ]


def test_lifetime_totals_for_recent_sales_and_late_batch(report):
    assert report("seller_lifetime_totals") == [(1, 1020), (2, 250), (3, 220), (9, 100)]
    assert report("customer_lifetime_totals") == [(1, 1020), (2, 250), (9, 100)]
    assert report("seller_lifetime_totals", options={"from_seq": 9}) == [(2, 250)]
    assert report("customer_lifetime_totals", options={"from_seq": 7}) == [
        (2, 250),
        (3, 1000),
        (9, 100),
    ]


def test_returns_reduce_reward_cost(report):
    assert report("monthly_reward_cost") == [
        (None, 0, 0, 1, 20),
        (DEC_2023, 0, 0, 0, 0),
        (NOV, 0, 0, 0, 0),
        (DEC, 1, 52, 1, D("20.40")),
    ]


def test_payroll_rounds_each_salary_before_summing(report):
    assert report("payroll_by_role") == [
        ("gerente", 1, 2000, 2100, D("12.50"), 0, D("2112.50")),
        ("vendedor", 2, D("2000.40"), D("2100.43"), 0, 52, D("2152.43")),
    ]


def test_cashback_reconciliation(report):
    assert report("cashback_reconciliation") == [
        (1, 1020, D("20.40"), 25, "over"),
        (2, 250, 0, 0, "unearned"),
        (3, 1000, 20, None, "missing"),
    ]
    members = [
        {"id": 1, "customer_id": 1, "cashback": 20},
        {"id": 2, "customer_id": 1, "cashback": "0.40"},
        {"id": 3, "customer_id": 3},
    ]
    statuses = report(
        "cashback_reconciliation", "customer_id", "status", special_customers=members
    )
    assert statuses == [(1, "covered"), (3, "unknown")]


def test_balance_history_skips_unchanged_balances_and_ends_at_zero(report):
    updates = [
        (1, 1, 25),
        (2, 1, None),
        (2, 1, None),
        (3, 1, None),
        (5, 1, 4),
        (6, 1, 0),
        (7, 1, 9),
    ]
    updates += [(4, 2, 0), (8, None, 1)]
    assert report("cashback_balance_history", cashback_updates=updates) == [
        (1, 1, 1, 25, None, 2, False),
        (1, 2, 1, None, 2, 5, False),
        (1, 3, 1, 4, 5, 6, True),
        (2, 1, 2, 0, None, 4, True),
        (3, 1, None, 7, None, None, False),
    ]


def test_rollup_counts_distinct_sales_and_customers_per_level(report):
    assert report("revenue_rollup") == [
        ("all", None, None, None, 223, 2560, 7, 4),
        ("month", None, None, None, 200, 1000, 1, 1),
        ("month", 2023, 12, None, 5, 500, 1, 1),
        ("month", 2024, 11, None, 9, 0, 1, 1),
        ("month", 2024, 12, None, 9, 1060, 4, 3),
        ("type", None, None, "Peixe", 200, 1000, 1, 1),
        ("type", 2023, 12, "Peixe", 5, 500, 1, 1),
        ("type", 2024, 11, "Peixe", 9, 0, 1, 1),
        ("type", 2024, 12, "Peixe", 11, 1080, 4, 3),
        ("type", 2024, 12, "Planta", -2, -20, 2, 2),
        ("year", None, None, None, 200, 1000, 1, 1),
        ("year", 2023, None, None, 5, 500, 1, 1),
        ("year", 2024, None, None, 18, 1060, 5, 3),
    ]


def test_rolling_windows_span_7_and_28_calendar_days(report):
    assert report("daily_revenue_trend") == [
        ("Peixe", date(2023, 12, 31), 500, 500, 500, 1),
        ("Peixe", date(2024, 11, 30), 0, 0, 0, 1),
        ("Peixe", date(2024, 12, 1), 540, 540, 540, 2),
        ("Peixe", date(2024, 12, 7), 220, 760, 760, 2),
        ("Peixe", date(2024, 12, 8), 220, 440, 980, 2),
        ("Peixe", date(2024, 12, 29), 100, 100, 540, 2),
        ("Planta", date(2024, 12, 1), -20, -20, -20, 1),
        ("Planta", date(2024, 12, 7), 0, -20, -20, 2),
    ]


def test_monthly_lags_use_calendar_months_not_row_offsets(report):
    assert report("product_monthly_sales") == [
        (1, DEC_2023, 5, 500, None, None, 500),
        (1, NOV, 9, 0, None, None, 500),
        (1, DEC, 11, 1080, 0, 500, 1580),
        (2, DEC, -2, -20, None, None, -20),
        (77, NOV, 1, 30, None, None, 30),
    ]


def test_cohorts_are_assigned_by_sale_date_not_id(report):
    headers = [
        (7, 9, 9, "2024-11-01") if sale[0] == 7 else sale
        for sale in TABLES["sale_headers"]
    ]
    assert report("cohort_retention", sale_headers=headers) == [
        (DEC_2023, 0, 1, 1, 1.0, 500),
        (DEC_2023, 12, 1, 1, 1.0, 520),
        (NOV, 0, 2, 2, 1.0, 130),
        (NOV, 1, 1, 2, 0.5, 220),
    ]


def test_tied_values_get_equal_rfm_scores(report):
    assert report("customer_rfm_scores") == [
        (1, date(2024, 12, 1), 2, 1020, 1, 1, 3),
        (2, date(2024, 12, 7), 2, 250, 3, 1, 1),
    ]


def test_spend_by_customer_group(report):
    assert report("spend_by_customer_group") == [
        ("F", 20, True, 2, 2, 4, 1270),
        ("M", -10, False, 1, 1, 1, 1000),
        ("M", 30, False, 1, 0, 0, 0),
    ]


def test_rankings_break_ties_by_product_id_and_rank_null_units_worst(report):
    lines = [
        (n, 2, n, units, 1) for n, units in enumerate([None, 9, 4, 4, -1], start=1)
    ]
    assert report(
        "best_and_worst_by_units", "side", "place", "product_id", sale_items=lines
    ) == [
        ("best", 1, 2),
        ("best", 2, 3),
        ("best", 3, 4),
        ("best", 4, 5),
        ("best", 5, 1),
        ("worst", 1, 1),
        ("worst", 2, 5),
        ("worst", 3, 3),
        ("worst", 4, 4),
        ("worst", 5, 2),
    ]
    assert report("monthly_best_products", sale_items=lines) == [
        (DEC, "Peixe", 1, 3, "C", 4, 4),
        (DEC, "Peixe", 2, 4, "D", 4, 4),
        (DEC, "Peixe", 3, 1, "A", 0, 0),
        (DEC, "Planta", 1, 2, "B", 9, 9),
    ]


def test_top_seller_per_product(report):
    assert report("top_seller_per_product") == [
        (1, 1, "Rui", 11, 3),
        (2, 1, "Rui", -2, 2),
        (77, 2, None, 1, 1),
    ]


def test_tied_sellers_get_same_rank(report):
    assert report("seller_monthly_ranking") == [
        (DEC_2023, 1, 1, 500, 1, 1.0),
        (NOV, 2, 1, 30, 1, 1.0),
        (DEC, 1, 1, 520, 1, 520 / 960),
        (DEC, 2, 1, 220, 2, 220 / 960),
        (DEC, 3, 1, 220, 2, 220 / 960),
    ]


def test_monthly_raffle_draws_three_winners_from_distinct_customers(report):
    headers = [
        (n, customer_id, None, "2024-12-31")
        for n, customer_id in enumerate([1, 1, 2, 3, 4, 9, None])
    ]
    ids_by_hash = sorted(
        range(1, 5),
        key=lambda customer_id: md5(b"42:2024-12:%d" % customer_id).hexdigest(),
    )
    assert report("monthly_raffle", sale_headers=[*headers, (9, 1, None, None)]) == [
        (DEC, rank, customer_id, 200 if customer_id in (1, 2) else 100)
        for rank, customer_id in enumerate(ids_by_hash[:3], start=1)
    ]


def test_description_normalization_ignores_case_and_accents_but_not_whitespace(report):
    assert report("description_counts_folded") == [
        (1, "Acará", 2, 9),
        (3, "acará ", 1, 1),
        (4, None, 1, 0),
        (5, "", 1, 0),
    ]
    assert report("top_description_by_count") == [("Acará", 6)]
    assert report("top_description_by_count", options={"folded": True}) == [
        ("Acará", 9)
    ]
    assert report("top_description_by_id_match", options={"folded": True}) == [
        ("Acará", 2)
    ]


def test_abc_class_ends_exactly_at_cumulative_share_threshold(report):
    lines = [
        (n, 1, n, 1, price) for n, price in enumerate([5, 40, 40, 15, 0, 999], start=1)
    ]
    assert report("product_abc_classes", sale_items=lines) == [
        (1, 4, 5, 100, "C"),
        (2, 1, 40, 40, "A"),
        (3, 2, 40, 80, "A"),
        (4, 3, 15, 95, "B"),
    ]


def test_price_gap_uses_lower_median(report):
    assert report(
        "catalogue_price_gap", sale_items=[*TABLES["sale_items"], (12, 1, 3, 1, 4)]
    ) == [
        (1, 100, 5, 1, 2, 100, -20),
        (2, 10, 1, 0, 0, 10, 0),
        (3, 5, 2, 1, 0, 4, -1),
    ]


def test_stock_cover_uses_90_day_lookback(report):
    days = ["2024-10-02", "2024-10-03", "2024-12-31", "2025-01-01"]
    headers = [(n, None, None, day) for n, day in enumerate(days)]
    lines = [
        *((n, n, 1, units, 1) for n, units in enumerate([50, 3, 4, 50])),
        (4, 0, 3, 1, 1),
    ]
    lines.append((5, 3, 4, 1, 1))
    assert report("stock_cover", sale_headers=headers, sale_items=lines)[:4] == [
        (1, 10, 1000, 7, date(2024, 12, 31), 128, "selling"),
        (2, 0, 0, 0, None, None, "out"),
        (3, 4, 20, 0, date(2024, 10, 2), None, "idle"),
        (4, 3, 6, 0, None, None, "never_sold"),
    ]


def test_duplicate_sale_detection_ignores_line_order_and_is_null_safe(report):
    headers = [(n, 1, None, "2024-01-01") for n in (1, 2, 3)] + [
        (n, 1, None, None) for n in (4, 5)
    ]
    pairs = [(2, 1), (2, 2), (1, 2), (1, 1), (3, 1), (4, 1), (5, 1)]
    lines = [
        (n, sale_id, product_id, 2, 5 if product_id == 1 else None)
        for n, (sale_id, product_id) in enumerate(pairs)
    ]
    assert report("repeated_sales", sale_headers=headers, sale_items=lines) == [
        (2, 1, 2, 10)
    ]


def test_lookup_employees(report):
    requests = [
        {"seq": n, "employee_id": raw_id}
        for n, raw_id in enumerate(["\u00a0+001", "2", "9", "1.0"])
    ]
    feeds = {"product_requests": requests * 2, "sale_requests": requests[:1]}
    assert report("lookup_employees", **feeds) == [
        ("product_requests", 0, 1, True, "Rui", "VENDEDOR", False),
        ("product_requests", 1, 2, True, None, "GERENTE", True),
        ("product_requests", 2, 9, False, None, None, False),
        ("product_requests", 3, None, False, None, None, False),
        ("sale_requests", 0, 1, True, "Rui", "VENDEDOR", True),
    ]


def test_product_request_status_reports_first_failed_validation(report):
    requests = [
        (1, "9", None, None, "x", "x"),
        (2, "1", None, None, "x", "x"),
        (3, "2", None, None, "2147483648", "x"),
        (4, "2", None, None, "1", "1,50"),
        (5, "2", " ", None, "1", "1"),
        (6, "2", "", " Neon\t", "-1", "1.005"),
    ]
    rows = report("register_products", product_requests=requests)
    assert [row[1] for row in rows[:5]] == [
        "unknown_employee",
        "forbidden",
        "bad_stock",
        "bad_price",
        "bad_name",
    ]
    assert rows[5] == (6, "accepted", 6, "Neon", "Peixe", D("1.01"), -1, "Neon")


def test_sale_request_status_reports_first_failed_validation(report):
    requests = [
        (1, None, "", None, ""),
        (2, "1", "", None, ""),
        (3, "1", "9", None, "0999-01-01"),
        (4, "1", "9", None, None),
        (5, "2", None, "x", " 2024-02-29"),
    ]
    rows = report("register_sales", sale_requests=requests)
    assert [row[1] for row in rows[:4]] == [
        "unknown_employee",
        "bad_customer",
        "bad_date",
        "unknown_customer",
    ]
    assert rows[4] == (5, "accepted", 9, None, 2, date(2024, 2, 29))
