"""DuckDB SQL that states what a job returns, for checking the job on data that fits one machine."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_equivalent_sql(job: Callable) -> str | None:
    """The SQL for a job's first run with default arguments; None if SQL cannot state its result.

    It reads the tables and feeds as views under their own names.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
