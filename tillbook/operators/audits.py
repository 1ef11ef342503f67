"""Read-only data quality reports on the input feeds and stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    day,
    inline,
    lit,
    month,
    struct,
    to_json,
    when,
    xxhash64,
    year,
)

from tillbook.functions.money import line_amount, total
from tillbook.functions.parsing import parse_enum
from tillbook.functions.predicates import all_not_null
from tillbook.operators import constraints
from tillbook.operators.intake import is_omitted, deduplicate_requests
from tillbook.operators.joins import join_aggregate
from tillbook.session import checkpoint
from tillbook.sources.schemas import (
    ENUMS,
    FOREIGN_KEYS,
    MASTER_TABLES,
    MAX_LENGTHS,
    SALE_ITEM_KEY,
    SCHEMAS,
    TEXT,
)


def find_missing_values(import_rows: DataFrame) -> DataFrame:
    """Return one row per bulk-load row and required column that has no value and no default."""

    def build_finding(table: str, column: str) -> Column:
        is_missing = col(column).isNull()
        if column in ENUMS[table]:
            is_missing &= ~is_omitted(column)
        return when(
            (col("target_table") == table) & is_missing,
            struct(
                lit(column).alias("column_name"),
                "target_table",
                is_omitted(column).alias("omitted"),
            ),
        )

    findings = [
        build_finding(table, field.name)
        for table in MASTER_TABLES
        for field in SCHEMAS[table]
        if not field.nullable and field.name != "id"
    ]
    return _explode_findings(import_rows, findings)


def resolve_enum_values(import_rows: DataFrame) -> DataFrame:
    """Return the resolved value and outcome for each bulk-load row and enum column."""

    def build_finding(table: str, column: str) -> Column:
        members = ENUMS[table][column]
        raw_value = col(column)
        parsed_value = parse_enum(column, members)
        outcome = (
            when(is_omitted(column), "defaulted")
            .when(raw_value.isNull(), "missing")
            .when(raw_value.isin(*members), "exact")
            .when(parsed_value.isNotNull(), "respelled")
            .otherwise("unknown")
        )
        return when(
            col("target_table") == table,
            struct(
                lit(column).alias("column_name"),
                raw_value.alias("raw_value"),
                when(is_omitted(column), members[0])
                .otherwise(parsed_value)
                .alias("clean_value"),
                outcome.alias("outcome"),
            ),
        )

    findings = [
        build_finding(table, column) for table in ENUMS for column in ENUMS[table]
    ]
    return _explode_findings(import_rows, findings)


def parse_typed_values(import_rows: DataFrame) -> DataFrame:
    """Parse the numbers and dates of each bulk-load row and list the columns that are invalid."""
    fields = {
        field.name: field
        for table in MASTER_TABLES
        for field in SCHEMAS[table]
        if field.dataType != TEXT and field.name != "id"
    }
    checked = constraints.coerce_types(
        constraints.check_lengths(import_rows, MAX_LENGTHS), fields.values()
    )
    violations = constraints.failing_columns().alias("violations")
    return checked.select("seq", *sorted(fields), violations).distinct()


def find_key_collisions(item_requests: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Return item requests with a duplicate (sale, product) key and the row each conflicts with."""
    value_cols = ["quantity", "unit_price"]
    checked = constraints.check_unique(
        deduplicate_requests(item_requests),
        sale_items,
        SALE_ITEM_KEY,
        "seq",
        show=value_cols,
    )
    same_quantity, same_price = (
        col(name).eqNullSafe(col("holder")[name]) for name in value_cols
    )
    return checked.where(
        constraints.violates(constraints.ConstraintType.UNIQUE)
    ).select(
        "seq",
        *SALE_ITEM_KEY,
        when(col("holder.is_new"), "request").otherwise("stored").alias("holder"),
        col("holder.seq").alias("holder_seq"),
        (same_quantity & same_price).alias("same_values"),
    )


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each orphaned foreign key value with its row count and first referencing row."""

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        row_key = SCHEMAS[child].names[0]
        return (
            tables[child]
            .where(col(column).isNotNull())
            .groupBy(col(column).alias("missing_id"))
            .agg(count("*").alias("n_rows"), F.min(row_key).alias("first_row"))
            .join(
                tables[parent].select(col("id").alias("missing_id")),
                "missing_id",
                "left_anti",
            )
            .select(lit(f"{child}.{column}").alias("foreign_key"), "*")
        )

    reports = (
        find_orphans(*foreign_key, parent)
        for foreign_key, parent in FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.unionByName, reports)


def find_age_mismatches(customers: DataFrame, as_of: date) -> DataFrame:
    """Return customers whose stored age differs from their age in full years on ``as_of``."""
    is_before_birthday = (
        month("birth_date") * 100 + day("birth_date") > as_of.month * 100 + as_of.day
    )
    actual_age = as_of.year - year("birth_date") - is_before_birthday.cast("int")
    return (
        customers.select("id", "age", "birth_date", actual_age.alias("actual_age"))
        .withColumn("gap", col("age").cast("bigint") - col("actual_age"))
        .where(col("gap") != 0)
    )


def repeated_sales(sale_headers: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Return sales that duplicate a lower-id sale's customer, seller, date and set of line items.

    Only sales that share a customer, seller and date are candidates. Each set of line items is
    reduced to an order-independent 128-bit fingerprint, which avoids both collecting a sale's
    lines in one task and comparing sales pairwise.
    """
    headers = sale_headers.where(all_not_null("customer_id", "sale_date")).select(
        col("id").alias("sale_id"),
        struct("customer_id", "seller_id", "sale_date").alias("visit"),
    )
    multi_sale_visits = headers.groupBy("visit").count().where(col("count") > 1)
    candidates = join_aggregate(headers, multi_sale_visits, "visit", "left_semi")

    line_json = to_json(struct("product_id", "quantity", "unit_price"))
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "line")) for seed in (0, 1)))
    sales = checkpoint(
        sale_items.join(candidates, "sale_id")
        .hint("rebalance")
        .groupBy("sale_id", "visit", line_json.alias("line"))
        .agg(count("*").alias("n_lines"), total(line_amount()).alias("amount"))
        .groupBy("sale_id", "visit")
        .agg(
            fingerprint.alias("lines"),
            F.sum("n_lines").alias("n_lines"),
            total("amount").alias("amount"),
        )
    )
    first_sales = sales.groupBy("visit", "lines").agg(
        F.min("sale_id").alias("first_sale_id")
    )
    return (
        join_aggregate(sales, first_sales, ["visit", "lines"])
        .where(col("sale_id") > col("first_sale_id"))
        .select("sale_id", "first_sale_id", "n_lines", "amount")
    )


def _explode_findings(import_rows: DataFrame, findings: list[Column]) -> DataFrame:
    """Explode non-null findings into rows. Deduplication runs last, when the rows are narrow."""
    exploded = import_rows.select("seq", inline(array(*findings)))
    return exploded.where(col("column_name").isNotNull()).distinct()
