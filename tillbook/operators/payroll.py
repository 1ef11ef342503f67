"""Salary adjustments and payroll cost."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lower, when

from tillbook.functions.money import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    scale_amount,
    total_or_zero,
)

logger = logging.getLogger(__name__)


class SalaryAdjustment(NamedTuple):
    """A raise by ``percent``, or a cut if negative, for a role matched case-insensitively."""

    role: str
    percent: Decimal


def adjust_salaries(
    employees: DataFrame, adjustments: Iterable[SalaryAdjustment]
) -> DataFrame:
    """Apply the adjustments in order, rounding to cents after each.

    An adjustment that would overflow the salary column for any employee is skipped entirely.
    """
    for role, percent in adjustments:
        matches_role = lower("role") == role.lower()
        new_salary = _adjusted_salary(percent).try_cast(PRICE_TYPE)
        if employees.where(matches_role & new_salary.isNull()).isEmpty():
            salary = when(matches_role, new_salary).otherwise(col("salary"))
            employees = employees.withColumn("salary", salary)
        else:
            logger.warning(
                "skipped %s%% for %s: a salary would be out of range", percent, role
            )
    return employees


def payroll_by_role(
    employees: DataFrame,
    special_employees: DataFrame,
    bonuses_due: DataFrame,
    percent: Decimal,
) -> DataFrame:
    """Return each role's cost after a raise by ``percent``, including awarded and due bonuses."""
    stored_bonuses = special_employees.select("employee_id", "bonus").toDF("id", "paid")
    new_bonuses = bonuses_due.select("employee_id", "bonus").toDF("id", "due")
    total_cost = col("raised_salaries") + col("stored_bonus") + col("new_bonus")
    return (
        employees.join(stored_bonuses, "id", "left")
        .join(new_bonuses, "id", "left")
        .groupBy("role")
        .agg(
            count("*").alias("headcount"),
            total_or_zero("salary").alias("salaries"),
            total_or_zero(_adjusted_salary(percent)).alias("raised_salaries"),
            total_or_zero("paid").alias("stored_bonus"),
            total_or_zero("due").alias("new_bonus"),
        )
        .withColumn("total_cost", total_cost.cast(AMOUNT_TYPE))
    )


def _adjusted_salary(percent: Decimal) -> Column:
    return scale_amount(col("salary"), 1 + Decimal(str(percent)) / 100)
