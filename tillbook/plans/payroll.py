"""Salary reviews and payroll cost."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.operators import payroll, rewards
from tillbook.operators.lines import resolve_sale_parties
from tillbook.operators.payroll import SalaryAdjustment
from tillbook.sources.shop import Change, Shop
from tillbook.sources.tables import SALES_TABLES, read_tables

REVIEW_LOG = "salary_review_log"

STANDARD_REVIEW = (
    SalaryAdjustment("vendedor", Decimal("5.00")),
    SalaryAdjustment("GERENTE", Decimal("-2.50")),
    SalaryAdjustment("Vendedor", Decimal("3.25")),
    SalaryAdjustment("caixa", Decimal("10.00")),
)


def adjust_salaries(
    spark: SparkSession,
    data_dir: str,
    shop_dir: str | None = None,
    adjustments: Sequence[SalaryAdjustment] = STANDARD_REVIEW,
    review: str | None = None,
) -> DataFrame:
    """Apply a salary review (a series of raises or cuts by role) and return new and old salaries.

    The job is idempotent per review. A review is identified by its adjustments unless ``review``
    names it; pass a new name to apply the same adjustments again, for example a year later.
    """
    shop = Shop.open(spark, data_dir, shop_dir)
    adjustment_labels = (
        f"{role.lower()} {percent.normalize():zf}%" for role, percent in adjustments
    )
    review = review or ", ".join(adjustment_labels)
    idempotency_key = f"salary review {review}"
    if not shop.mark(idempotency_key):
        employees = shop.table("employees").withColumn("old_salary", col("salary"))
        adjusted = payroll.adjust_salaries(employees, adjustments)
        shop.commit(
            Change(
                replace={"employees": adjusted.drop("old_salary")},
                append={REVIEW_LOG: adjusted.withColumn("review", lit(review))},
                marks={idempotency_key: 1},
            )
        )
    return shop.table(REVIEW_LOG).where(col("review") == review).drop("review")


def payroll_by_role(
    spark: SparkSession, data_dir: str, percent: Decimal = Decimal(5)
) -> DataFrame:
    """Compute payroll cost per role after a general raise, with bonuses awarded and now due."""
    employee_tables = read_tables(spark, data_dir, "employees", "special_employees")
    lines = resolve_sale_parties(*read_tables(spark, data_dir, *SALES_TABLES))
    return payroll.payroll_by_role(
        *employee_tables, rewards.compute_bonuses_due(lines, *employee_tables), percent
    )
