"""Seller bonuses and customer cashback.

Both rewards use a party's lifetime running total after each sale line, in ``seq`` order. A line
that leaves the total above the threshold raises an *alert*. A seller's first alert determines their
one-time bonus; a customer's latest alert determines their cashback. Returns can reduce a total, so
neither reward can be derived from the final total alone.

``lines`` are sale lines as returned by :func:`tillbook.operators.lines.resolve_sale_parties`.
``opening_totals`` holds (party, total) before the first of those lines; totals default to 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
)

from tillbook.functions.dates import month_start
from tillbook.functions.money import (
    AMOUNT_TYPE,
    coalesce_zero,
    scale_amount,
    total_or_zero,
)
from tillbook.operators.ordered import OrderedGroups, add_running_total
from tillbook.session import checkpoint


@dataclass(frozen=True)
class RewardRule:
    """A reward of ``rate`` times the full total, due when the total exceeds ``threshold``."""

    name: str
    party: str
    threshold: Decimal
    rate: Decimal
    notice: str

    def is_due(self, total: Column) -> Column:
        """Return whether the total is strictly above the threshold."""
        return total > lit(self.threshold)

    def reward(self, total: Column) -> Column:
        """Return the reward for a total, rounded to cents."""
        return scale_amount(total, self.rate)


# The shop's two reward rules, each with the exact prefix for the amount in its alert message.
BONUS = RewardRule(
    "bonus", "seller_id", Decimal(1000), Decimal("0.05"), "Total bônus necessário: R$"
)
CASHBACK = RewardRule(
    "cashback",
    "customer_id",
    Decimal(500),
    Decimal("0.02"),
    "Total cashback necessário: R$ ",
)


def build_alerts(
    lines: DataFrame, rule: RewardRule, opening_totals: DataFrame | None = None
) -> DataFrame:
    """Return (seq, party, total, reward, message) for lines with a total above the threshold."""
    message = concat(lit(rule.notice), col(rule.name).cast("string"))
    return _compute_line_rewards(lines, rule, opening_totals).select(
        "seq", rule.party, "total", rule.name, message.alias("message")
    )


def unpivot_amounts_by_party(lines: DataFrame) -> DataFrame:
    """Unpivot each line into a seller row and a customer row, with ``kind`` and ``party_id``."""
    parties = (
        struct(lit(rule.name).alias("kind"), col(rule.party).alias("party_id"))
        for rule in (BONUS, CASHBACK)
    )
    return lines.select(inline(array(*parties)), "*").dropna(subset="party_id")


def compute_closing_totals(
    lines: DataFrame, rule: RewardRule, opening_totals: DataFrame | None = None
) -> DataFrame:
    """Return (party, total) after the lines, for use as the next batch's opening totals."""
    amounts = _union_opening_and_line_amounts(lines, rule, opening_totals)
    return amounts.groupBy(rule.party).agg(total_or_zero("amount").alias("total"))


def new_bonuses(
    bonus_alerts: DataFrame, employees: DataFrame, special_employees: DataFrame
) -> DataFrame:
    """Build ``special_employees`` rows for new sellers, plus their first alert's seq and total."""
    first_alerts = bonus_alerts.groupBy(col("seller_id").alias("employee_id")).agg(
        min_by("bonus", "seq").alias("bonus"),
        F.min("seq").alias("seq"),
        min_by("total", "seq").alias("total"),
    )
    return (
        employees.select(col("id").alias("employee_id"), "name", "role")
        .join(special_employees, "employee_id", "left_anti")
        .join(first_alerts, "employee_id")
    )


def compute_bonuses_due(
    lines: DataFrame,
    employees: DataFrame,
    special_employees: DataFrame,
    rule: RewardRule = BONUS,
    opening_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`new_bonuses` from sale lines, filtering out awarded sellers before sorting."""
    awarded_sellers = special_employees.select(col("employee_id").alias("seller_id"))
    eligible_lines = lines.join(awarded_sellers, "seller_id", "left_anti")
    return new_bonuses(
        build_alerts(eligible_lines, rule, opening_totals), employees, special_employees
    )


def compute_cashback_due(cashback_alerts: DataFrame) -> DataFrame:
    """Return each customer's latest alert as (cashback, seq, total), plus their ``first_seq``."""
    return cashback_alerts.groupBy("customer_id").agg(
        max_by("cashback", "seq").alias("cashback"),
        F.max("seq").alias("seq"),
        max_by("total", "seq").alias("total"),
        F.min("seq").alias("first_seq"),
    )


def monthly_reward_cost(
    lines: DataFrame, bonus: RewardRule = BONUS, cashback: RewardRule = CASHBACK
) -> DataFrame:
    """Replay the rules from zero totals and return the cost and new qualifiers per sale month."""
    month = month_start("sale_date").alias("month")
    lines = checkpoint(
        lines.select("seq", bonus.party, cashback.party, "amount", month)
    )
    bonuses = (
        _compute_line_rewards(lines, bonus, keep=["month"])
        .groupBy(bonus.party)
        .agg(
            min_by("month", "seq").alias("month"),
            min_by(bonus.name, "seq").alias("bonus"),
        )
        .drop(bonus.party)
    )
    cashback_balances = _compute_line_rewards(lines, cashback, keep=["month"])
    cashback_deltas = (
        OrderedGroups.of(cashback_balances, [cashback.party], ["seq"])
        .lag("previous", col(cashback.name))
        .rows.select(
            "month",
            col("previous").isNull().alias("joins"),
            (col(cashback.name) - coalesce_zero("previous")).alias("top_up"),
        )
    )
    return (
        lines.select("month")
        .distinct()
        .unionByName(bonuses, allowMissingColumns=True)
        .unionByName(cashback_deltas, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            count("bonus").alias("new_bonuses"),
            total_or_zero("bonus").alias("bonus_cost"),
            count_if("joins").alias("new_members"),
            total_or_zero("top_up").alias("cashback_cost"),
        )
    )


def _union_opening_and_line_amounts(
    lines: DataFrame,
    rule: RewardRule,
    opening_totals: DataFrame | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union the line amounts with the opening totals, which have a null ``seq`` and sort first."""
    amounts = lines.select(
        rule.party, "seq", coalesce_zero("amount").alias("amount"), *keep
    )
    if opening_totals is not None:
        opening_amounts = opening_totals.select(
            rule.party, coalesce_zero("total").alias("amount")
        )
        amounts = amounts.unionByName(opening_amounts, allowMissingColumns=True)
    return amounts.where(col(rule.party).isNotNull())


def _compute_line_rewards(
    lines: DataFrame,
    rule: RewardRule,
    opening_totals: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    total = col("total").cast(AMOUNT_TYPE)
    return (
        add_running_total(
            _union_opening_and_line_amounts(lines, rule, opening_totals, keep),
            rule.party,
            col("amount"),
            "total",
        )
        .where(col("seq").isNotNull() & rule.is_due(col("total")))
        .withColumns({"total": total, rule.name: rule.reward(total)})
    )
