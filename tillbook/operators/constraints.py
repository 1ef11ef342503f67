"""Table constraints as data quality checks.

Parquet does not enforce constraints, and one bad row must not fail a bulk job. Each check therefore
keeps all rows and appends to ``violations``, an array of (column, rule). Checks can be chained.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField

from tillbook.functions.parsing import parse, parse_enum
from tillbook.functions.predicates import all_not_null
from tillbook.operators.joins import broadcast_if_small, apply_bloom_filter
from tillbook.session import checkpoint

VIOLATIONS_COLUMN = "violations"


class ConstraintType(StrEnum):
    """The types of constraint that a value can violate."""

    REQUIRED = "required"
    ENUM = "enum"
    TYPE = "type"
    LENGTH = "length"
    SIGN = "sign"
    UNIQUE = "unique"
    FOREIGN_KEY = "foreign_key"


def violates(rule: ConstraintType, column: str | None = None) -> Column:
    """Return whether a checked row violates ``rule`` in ``column``, or in any column if omitted."""
    if column is None:
        return array_contains(col(VIOLATIONS_COLUMN)["rule"], rule.value)
    return array_contains(VIOLATIONS_COLUMN, _violation_struct(column, rule))


def failing_columns() -> Column:
    """Return the columns with violations in a checked row as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(col(VIOLATIONS_COLUMN)["column"])), ",")


def check_not_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Flag null values."""
    return _add_violations(
        rows, ConstraintType.REQUIRED, {name: col(name).isNull() for name in columns}
    )


def check_not_negative(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Flag negative values."""
    return _add_violations(
        rows, ConstraintType.SIGN, {name: col(name) < 0 for name in columns}
    )


def check_lengths(rows: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Flag strings that exceed their column's maximum length in code points."""
    too_long = {name: length(name) > limit for name, limit in limits.items()}
    return _add_violations(rows, ConstraintType.LENGTH, too_long)


def normalize_enums(rows: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Normalize enum columns to their canonical values; flag unknown ones and set them to null."""
    normalized = {name: parse_enum(name, members) for name, members in domains.items()}
    return _cast_and_flag(rows, ConstraintType.ENUM, normalized)


def coerce_types(rows: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Parse string columns into the fields' types; flag invalid values and set them to null."""
    parsed = {
        field.name: parse(field.name, field.dataType)
        for field in fields
        if field.dataType != StringType()
    }
    return _cast_and_flag(rows, ConstraintType.TYPE, parsed)


def check_foreign_keys(
    rows: DataFrame,
    parents: Mapping[str, DataFrame],
    references: DataFrame | None = None,
) -> DataFrame:
    """Flag foreign key values with no matching ``id`` in the parent table. Nulls are not flagged.

    ``references`` is an optional, cheap-to-scan table with all values of the foreign key columns
    under the same names. If provided, each distinct value is looked up once, and ``rows`` is only
    shuffled when there are too many orphaned values to broadcast.
    """
    orphan_conditions = {}
    for name, parent in parents.items():
        ids = parent.select(col("id").alias(name))
        match_col = f"_matched_{name}"
        if references is None:
            orphan_conditions[name] = col(name).isNotNull() & col(match_col).isNull()
        else:
            orphan_ids = references.select(name).distinct().join(ids, name, "left_anti")
            ids, orphan_conditions[name] = broadcast_if_small(
                checkpoint(orphan_ids)
            ), isnotnull(match_col)
        rows = rows.join(ids.withColumn(match_col, lit(True)), name, "left")
    return _add_violations(rows, ConstraintType.FOREIGN_KEY, orphan_conditions).drop(
        *(f"_matched_{name}" for name in parents)
    )


def check_unique(
    rows: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: str,
    show: Sequence[str] = (),
) -> DataFrame:
    """Flag rows whose key duplicates that of an existing row or an earlier valid row.

    Rows flagged by earlier checks do not reserve their key, and keys containing a null never
    conflict. The added ``holder`` struct describes the row that owns the key: ``is_new`` (false
    for an existing row), its ``order_by`` value and the columns in ``show``.
    """
    rows = checkpoint(rows)
    columns = list(dict.fromkeys([*key, order_by, *show]))
    is_valid = all_not_null(*key)
    if VIOLATIONS_COLUMN in rows.columns:
        is_valid &= size(VIOLATIONS_COLUMN) == 0

    def get_first_holder(is_new: bool) -> Column:
        is_eligible = col("_is_new") == is_new
        sort_key = when(is_eligible, col(order_by))
        detail_cols = (min_by(name, sort_key).alias(name) for name in show)
        holder = struct(
            lit(is_new).alias("is_new"), F.min(sort_key).alias(order_by), *detail_cols
        )
        return when(bool_or(is_eligible), holder)

    incoming = rows.where(all_not_null(*key)).select(
        *columns, when(is_valid, True).alias("_is_new")
    )
    stored = apply_bloom_filter(existing, incoming.select(*key)).select(
        *columns, lit(False).alias("_is_new")
    )
    # Most keys are unique, making the row its own holder, so only duplicate keys are joined back.
    duplicate_keys = checkpoint(
        incoming.union(stored)
        .groupBy(*key)
        .agg(
            coalesce(
                get_first_holder(is_new=False), get_first_holder(is_new=True)
            ).alias("holder"),
            ((count("*") > 1) & bool_or("_is_new")).alias("_contested"),
        )
        .where("_contested")
        .drop("_contested")
    )
    default_holder = when(is_valid, struct(lit(True).alias("is_new"), order_by, *show))
    with_holder = rows.join(broadcast_if_small(duplicate_keys), list(key), "left")
    with_holder = with_holder.withColumn("holder", coalesce("holder", default_holder))
    is_duplicate = ~col("holder.is_new") | (col("holder")[order_by] < col(order_by))
    return _add_violations(
        with_holder, ConstraintType.UNIQUE, {",".join(key): is_duplicate}
    )


def _cast_and_flag(
    rows: DataFrame, rule: ConstraintType, converted: Mapping[str, Column]
) -> DataFrame:
    """Replace columns with their converted values, flagging non-null values that became null."""
    raw_cols = {name: f"_given_{name}" for name in converted}
    rows = rows.withColumns(
        {**{raw_col: col(name) for name, raw_col in raw_cols.items()}, **converted}
    )
    failures = {
        name: col(raw_col).isNotNull() & col(name).isNull()
        for name, raw_col in raw_cols.items()
    }
    return _add_violations(rows, rule, failures).drop(*raw_cols.values())


def _add_violations(
    rows: DataFrame, rule: ConstraintType, failures: Mapping[str, Column]
) -> DataFrame:
    violations = [col(VIOLATIONS_COLUMN)] if VIOLATIONS_COLUMN in rows.columns else []
    empty_array = array().cast("array<struct<column: string, rule: string>>")
    for name, failed in failures.items():
        violations.append(
            when(failed, array(_violation_struct(name, rule))).otherwise(empty_array)
        )
    return rows.withColumn(VIOLATIONS_COLUMN, concat(empty_array, *violations))


def _violation_struct(column: str, rule: ConstraintType) -> Column:
    return struct(lit(column).alias("column"), lit(rule.value).alias("rule"))
