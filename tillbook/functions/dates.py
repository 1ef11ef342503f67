"""Calendar month arithmetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return months since year 0, so consecutive months differ by one across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def shift_month(start_date: date, months: int) -> date:
    """Add ``months`` to ``start_date`` and return the first day of the resulting month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(year, month + 1, 1)
