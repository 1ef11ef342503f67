"""Strict parsers for user input. Each trims surrounding whitespace and returns null on failure.

A plain cast is too lenient for ingestion: it accepts ``1e3`` as a price and ``2024`` as a date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, map_from_arrays, try_element_at, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType

from tillbook.functions.text import strip

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_PATTERNS_BY_TYPE = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: _INTEGER_PATTERN + r"(\.[0-9]+)?",
    DateType: r"[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}",
}


def parse(text: Column | str, data_type: DataType) -> Column:
    """Parse an integer, a decimal (rounded half away from zero) or a yyyy-MM-dd date."""
    stripped = strip(text)
    is_well_formed = stripped.rlike(rf"\A{_PATTERNS_BY_TYPE[type(data_type)]}\z")
    return when(is_well_formed, stripped.try_cast(data_type))


def parse_enum(text: Column | str, members: Sequence[str]) -> Column:
    """Match the text case-insensitively against ``members`` and return the canonical value."""
    members_by_lowercase = map_from_arrays(
        lit([member.lower() for member in members]), lit(list(members))
    )
    return try_element_at(members_by_lowercase, lower(strip(text)))
