"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.shop import Shop
from tillbook.sql import get_equivalent_sql

# Disable AQE coalescing so small inputs spread across shuffle partitions like a large table would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def retry_until_complete(run_job: Callable[[], DataFrame]) -> DataFrame:
    """Retry a job after each test-injected failure; propagate any other error."""
    while True:
        try:
            return run_job()
        except (InterruptedError, StreamingQueryException) as error:
            if "stopped by the test" not in str(error):
                raise


def make_arrow_table(schema: StructType, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts, coercing decimals and ISO date strings."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(data_type, DateType):
            return date.fromisoformat(value)
        return value

    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return pa.Table.from_pylist(
        [
            {f.name: coerce_value(record.get(f.name), f.dataType) for f in schema}
            for record in records
        ],
        to_arrow_schema(schema.toNullable()),
    )


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame using a shop table's schema or a DDL schema string."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all twelve tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def read_all_tables(store: Shop) -> dict[str, list[tuple]]:
    """Return each table's sorted rows. Plain Parquet tables are read without Spark."""

    def read_rows(name: str) -> list[tuple]:
        if store.updates(name):
            return collect_sorted_rows(store.table(name))
        tables = [
            pq.read_table(path, partitioning=None)
            for path in _to_local_paths(store.paths(name))
        ]
        return sort_rows(row.values() for table in tables for row in table.to_pylist())

    return {name: read_rows(name) for name in store.table_names()}


def _to_local_paths(paths: Iterable[str]) -> list[str]:
    return [path.removeprefix("file:") for path in paths]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within 1e-9 (relative), other values exactly."""

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9) if both_floats else a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Callable, data_dir: str) -> None:
    """Assert that the result's schema and rows match the job's equivalent SQL run in DuckDB."""
    expected = connect_duckdb(data_dir).sql(get_equivalent_sql(job))
    expected_types = [
        _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types)), result.dtypes
    assert_same_rows(result.collect(), expected.fetchall())
