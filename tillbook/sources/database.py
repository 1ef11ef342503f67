"""Copy tables from a shop's point-of-sale database into a data directory over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators.ordered import add_row_numbers
from tillbook.session import checkpoint, create_empty_df
from tillbook.sources.schemas import SALE_ITEM_KEY, STORED_TABLES

# Maps stored table names to source table names. The source has no table for seller bonuses.
TABLE_NAMES = {
    "customers": "cliente",
    "products": "produto",
    "employees": "funcionario",
    "sale_headers": "venda",
    "sale_items": "venda_produto",
    "special_customers": "clienteespecial",
}

# Maps target column names to source column names, where they differ.
COLUMN_NAMES = {
    "name": "nome",
    "sex": "sexo",
    "age": "idade",
    "birth_date": "nascimento",
    "type": "tipo",
    "price": "valor",
    "stock": "quantidade",
    "description": "descricao",
    "role": "cargo",
    "salary": "salario",
    "customer_id": "id_cliente",
    "seller_id": "id_vendedor",
    "sale_date": "data",
    "sale_id": "id_venda",
    "product_id": "id_produto",
    "quantity": "quantidade",
    "unit_price": "valor_unitario",
}


def read_database_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str],
    connections: int = 8,
) -> DataFrame:
    """Read a table with its declared schema, partitioned by ID range across JDBC connections.

    The source does not record the arrival order of sale lines, so ``seq`` is assigned in sale
    and product order.
    """
    schema = STORED_TABLES[name]
    if name not in TABLE_NAMES:
        return create_empty_df(spark, schema)
    column_mapping = {
        target_col: COLUMN_NAMES.get(target_col, target_col)
        for target_col in schema.names
        if target_col != "seq"
    }
    source_table = TABLE_NAMES[name]
    partition_col = next(iter(column_mapping.values()))

    bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {source_table}) id_range"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=dict(properties)
    ).first()
    if lower_bound is None:
        return create_empty_df(spark, schema)
    df = spark.read.jdbc(
        url,
        source_table,
        partition_col,
        lower_bound,
        upper_bound,
        connections,
        properties=dict(properties),
    )
    df = df.select(
        *(
            col(source_col).cast(schema[target_col].dataType).alias(target_col)
            for target_col, source_col in column_mapping.items()
        )
    )
    if name == "sale_items":
        df = add_row_numbers(checkpoint(df), "seq", SALE_ITEM_KEY)
    return df.select(schema.names)


def copy_database(
    spark: SparkSession,
    url: str,
    data_dir: str,
    properties: Mapping[str, str],
    connections: int = 8,
) -> None:
    """Copy all stored tables to ``data_dir`` as Parquet, failing if a table already exists."""
    for name in STORED_TABLES:
        df = read_database_table(spark, url, name, properties, connections)
        df.write.parquet(f"{data_dir}/{name}.parquet")
