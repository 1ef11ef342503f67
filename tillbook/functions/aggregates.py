"""Aggregate functions with explicit null handling and deterministic tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, struct


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def leader(value: Column | str, measure: Column, tie_break: str) -> Column:
    """Return ``value`` from the row with the largest ``measure``.

    Null measures sort last, and ties are broken by the smallest ``tie_break``.
    """
    return min_by(value, struct(measure.isNull(), -measure, tie_break))
