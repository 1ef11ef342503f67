"""Tests for copying the point-of-sale database, with JDBC reads mocked by synthetic temp views."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrameReader

from tests.support import make_df, collect_sorted_rows
from tillbook.sources.database import copy_database
from tillbook.sources.schemas import STORED_TABLES

PERSON_SCHEMA = "id int, nome string, sexo string, idade int"
SOURCE_TABLES = {
    "cliente": (f"{PERSON_SCHEMA}, nascimento date", [(4, "Eva", "F", 30, None)]),
    "funcionario": (
        f"{PERSON_SCHEMA}, cargo string, salario decimal(10,2), nascimento date",
        [],
    ),
    "clienteespecial": (
        f"{PERSON_SCHEMA}, id_cliente int, cashback decimal(10,2)",
        [(1, "Eva", "F", 30, 4, 10)],
    ),
    "produto": (
        "id int, nome string, tipo string, valor decimal(10,2), quantidade int, descricao string",
        [(3, "Musgo", "Planta", 2, 15, None)],
    ),
    "venda": (
        "id int, id_cliente int, id_vendedor int, data date",
        [(9, 4, 2, "2024-05-06")],
    ),
    "venda_produto": (
        "id_venda int, id_produto int, quantidade int, valor_unitario decimal(10,2)",
        [(9, 3, 5, 2), (7, 8, 1, 6)],
    ),
}


def test_copy_database_maps_schemas_and_partitions_reads_by_id_range(
    spark, tmp_path, monkeypatch
):
    for table, (ddl, rows) in SOURCE_TABLES.items():
        make_df(spark, ddl, rows).createOrReplaceTempView(table)
    partition_args_by_table = {}

    def mock_jdbc(reader, url, table, *partition_args, properties):
        partition_args_by_table[table] = partition_args
        return spark.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    copy_database(spark, "jdbc:made-up", str(tmp_path), {}, connections=3)

    copied_tables = {
        name: spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        for name in STORED_TABLES
    }
    assert {name: df.schema for name, df in copied_tables.items()} == {
        name: schema.toNullable() for name, schema in STORED_TABLES.items()
    }
    assert {name: collect_sorted_rows(df) for name, df in copied_tables.items()} == {
        "customers": [(4, "Eva", "F", 30, None)],
        "products": [(3, "Musgo", "Planta", Decimal(2), 15, None)],
        "employees": [],
        "sale_headers": [(9, 4, 2, date(2024, 5, 6))],
        "sale_items": [(1, 7, 8, 1, Decimal(6)), (2, 9, 3, 5, Decimal(2))],
        "special_customers": [(1, "Eva", "F", 30, 4, Decimal(10))],
        "special_employees": [],
    }
    assert partition_args_by_table["venda_produto"] == ("id_venda", 7, 9, 3)
