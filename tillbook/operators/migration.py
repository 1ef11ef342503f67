"""Enforce key constraints on exported shop data and reconcile row counts and amounts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tillbook.functions.money import AMOUNT_TYPE, line_amount, coalesce_zero, total
from tillbook.operators.constraints import (
    ConstraintType,
    check_foreign_keys,
    check_unique,
    violates,
)
from tillbook.session import checkpoint
from tillbook.sources.schemas import SALE_ITEM_KEY


def with_reasons(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the three tables with foreign keys, adding a rejection ``reason`` (null if valid)."""
    headers, lines, members = map(
        tables.get, ("sale_headers", "sale_items", "special_customers")
    )
    customer_fk = {"customer_id": tables["customers"]}
    unknown_customer = when(
        violates(ConstraintType.FOREIGN_KEY, "customer_id"), "unknown_customer"
    )

    def add_reason(
        original: DataFrame, checked: DataFrame, reason: Column
    ) -> DataFrame:
        return checkpoint(checked.select(*original.columns, reason.alias("reason")))

    headers = add_reason(
        headers,
        check_foreign_keys(headers, {**customer_fk, "seller_id": tables["employees"]}),
        unknown_customer.when(
            violates(ConstraintType.FOREIGN_KEY, "seller_id"), "unknown_seller"
        ),
    )
    sale_statuses = headers.select(
        col("id").alias("sale_id"), isnull("reason").alias("sale_is_kept")
    )
    # Rows with the same key share their foreign keys, so uniqueness can be checked first.
    lines = add_reason(
        lines,
        check_unique(lines, lines.limit(0), SALE_ITEM_KEY, "seq")
        .transform(check_foreign_keys, {"product_id": tables["products"]})
        .join(sale_statuses, "sale_id", "left"),
        when(isnull("sale_is_kept"), "unknown_sale")
        .when(~col("sale_is_kept"), "rejected_sale")
        .when(violates(ConstraintType.FOREIGN_KEY), "unknown_product")
        .when(violates(ConstraintType.UNIQUE), "duplicate"),
    )
    members = add_reason(
        members,
        check_foreign_keys(
            check_unique(members, members.limit(0), ["customer_id"], "id"), customer_fk
        ),
        unknown_customer.when(violates(ConstraintType.UNIQUE), "duplicate"),
    )
    return {"sale_headers": headers, "sale_items": lines, "special_customers": members}


def compute_control_totals(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Compute n_rows, first_row and amount per table and status (``reason``, else ``kept``)."""
    amount_columns = {
        "sale_items": line_amount(),
        "special_customers": "cashback",
        "special_employees": "bonus",
    }

    def to_common_schema(name: str, rows: DataFrame) -> DataFrame:
        return rows.select(
            lit(name).alias("table_name"),
            (col("reason") if "reason" in rows.columns else lit("kept")).alias(
                "status"
            ),
            col(rows.columns[0]).alias("key"),
            (
                coalesce_zero(amount_columns[name])
                if name in amount_columns
                else lit(None).cast(AMOUNT_TYPE)
            ).alias("amount"),
        )

    combined = reduce(
        DataFrame.union, (to_common_schema(name, rows) for name, rows in tables)
    )
    return combined.groupBy("table_name", "status").agg(
        count("*").alias("n_rows"),
        F.min("key").alias("first_row"),
        total("amount").alias("amount"),
    )


def diff_control_totals(written: DataFrame, exported: DataFrame) -> DataFrame:
    """Return nonzero per-table differences between two :func:`compute_control_totals` results."""
    negated = exported.withColumns({name: -col(name) for name in ("n_rows", "amount")})
    return (
        written.union(negated)
        .groupBy("table_name")
        .agg(F.sum("n_rows").alias("n_rows"), total("amount").alias("amount"))
        .where((col("n_rows") != 0) | (col("amount") != 0))
    )
