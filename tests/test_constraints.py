"""Tests for individual and chained constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tests.support import make_df, collect_sorted_rows
from tillbook.operators import constraints
from tillbook.sources.schemas import SCHEMAS


def violations(checked_df: DataFrame) -> dict[int, list[tuple[str, str]]]:
    return {
        row.seq: [tuple(violation) for violation in row.violations]
        for row in checked_df.collect()
    }


def test_chained_checks_accumulate_violations_without_dropping_rows(spark):
    df = make_df(
        spark,
        "seq int, name string, sex string, age string",
        [(1, "Eva", " f", "30"), (2, None, "o", "3.5"), (3, "Ivone", None, None)],
    )
    checked_df = (
        df.transform(constraints.check_not_null, ["name"])
        .transform(constraints.check_lengths, {"name": 3})
        .transform(constraints.normalize_enums, {"sex": ["M", "F"]})
        .transform(constraints.coerce_types, [SCHEMAS["customers"]["age"]])
    )
    assert violations(checked_df) == {
        1: [],
        2: [("name", "required"), ("sex", "enum"), ("age", "type")],
        3: [("name", "length")],
    }
    assert collect_sorted_rows(
        checked_df.select("seq", "sex", "age", constraints.failing_columns())
    ) == [
        (1, "F", 30, ""),
        (2, None, None, "age,name,sex"),
        (3, None, None, "name"),
    ]


def test_null_foreign_key_is_valid(spark):
    df = make_df(spark, "seq int, customer_id bigint", [(1, 7), (2, 99), (3, None)])
    customers_df = make_df(spark, "id bigint", [(7,)])
    checked_df = constraints.check_foreign_keys(df, {"customer_id": customers_df})
    assert violations(checked_df) == {1: [], 2: [("customer_id", "foreign_key")], 3: []}


def test_check_unique_accepts_first_valid_row_per_key_and_ignores_nulls(spark):
    schema = "seq int, key int, units int"
    existing_df = make_df(spark, schema, [(90, 1, 0), (91, 1, 0)])
    df = make_df(
        spark,
        schema,
        [(1, 1, 0), (2, 2, -1), (3, 2, 0), (4, 2, 0), (5, None, 0), (6, None, 0)],
    )
    sign_checked_df = constraints.check_not_negative(df, ["units"])
    assert violations(
        constraints.check_unique(sign_checked_df, existing_df, ["key"], "seq")
    ) == {
        1: [("key", "unique")],
        2: [("units", "sign")],
        3: [],
        4: [("key", "unique")],
        5: [],
        6: [],
    }
