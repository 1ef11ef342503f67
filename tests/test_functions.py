"""Tests for parsing and text normalization, using synthetic and deliberately malformed input."""

from __future__ import annotations

import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Column

from tests.odd_shop import DESCRIPTIONS, NBSP, PEOPLE
from tests.support import make_df, settings
from tillbook.functions.dates import shift_month
from tillbook.functions.money import PRICE_TYPE
from tillbook.functions.parsing import parse, parse_enum
from tillbook.functions.text import fold_case_and_accents, strip
from tillbook.sources.schemas import DATE, ID, INT

PARSE_CASES = [
    (
        INT,
        {
            "+007": 7,
            f"\t-3{NBSP}\n": -3,
            "2147483647": 2**31 - 1,
            "2147483648": None,
            "1.0": None,
            "1e3": None,
            "\N{ARABIC-INDIC DIGIT THREE}": None,
            "": None,
            None: None,
        },
    ),
    (
        ID,
        {
            "2147483648": 2**31,
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
        },
    ),
    (
        PRICE_TYPE,
        {
            "2.675": Decimal("2.68"),
            "-0.005": Decimal("-0.01"),
            "0.004" + "9" * 50: Decimal(0),
            "99999999.994": Decimal("99999999.99"),
            "99999999.995": None,
            "0" * 50 + "1": Decimal(1),
            "1,50": None,
            ".5": None,
            "5.": None,
            "1e2": None,
            "R$ 4": None,
        },
    ),
    (
        DATE,
        {
            " 2024-02-29 ": date(2024, 2, 29),
            "1582-10-10": date(1582, 10, 10),
            "2023-02-29": None,
            "0999-12-31": None,
            "2024-1-5": None,
            "2024": None,
            "2024-01-05T10": None,
        },
    ),
]


def evaluate_expression(spark, expression: Column, texts) -> dict:
    return dict(
        make_df(spark, "text string", zip(texts)).select("text", expression).collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("data_type", "expected"), PARSE_CASES)
def test_parse_is_strict_and_returns_null_for_invalid_input(
    spark, data_type, expected, ansi
):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_expression(spark, parse("text", data_type), expected) == expected
        )


def test_parse_enum_is_case_insensitive_but_accent_sensitive(spark):
    expected = {
        " ceo\n": "CEO",
        "ACESSORIO": "Acessorio",
        "Acessório": None,
        "": None,
        None: None,
    }
    assert (
        evaluate_expression(spark, parse_enum("text", ["CEO", "Acessorio"]), expected)
        == expected
    )


def test_strip_removes_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    characters = [chr(code) for code in range(1, 0x3100)]
    expected = {
        f"{c}a b{c}": "a b" if c.isspace() and c not in separators else f"{c}a b{c}"
        for c in characters
    }
    assert evaluate_expression(spark, strip("text"), expected) == expected


def test_fold_case_and_accents_matches_unicodedata(spark):
    def reference_fold(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            c for c in decomposed if unicodedata.category(c)[0] != "M"
        ).lower()

    texts = [
        *DESCRIPTIONS,
        *PEOPLE,
        "İstanbul",
        "ΟΔΌΣ",
        "한글",
        "Ångström",
        "ﬁm",
        "é" * 20_000,
    ]
    assert evaluate_expression(spark, fold_case_and_accents("text"), texts) == {
        text: text and reference_fold(text) for text in texts
    }


def test_shift_month_crosses_year_boundaries():
    assert shift_month(date(2024, 7, 31), 6) == date(2025, 1, 1)
    assert shift_month(date(2024, 1, 1), -13) == date(2022, 12, 1)
