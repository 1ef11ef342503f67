"""Read tables and feeds with their declared schemas, and export results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tillbook.sources.schemas import SCHEMAS, STORED_TABLES
from tillbook.sources.shop import Shop

# The two tables that together describe what was sold, in the order in which operators take them.
SALES_TABLES = ("sale_items", "sale_headers")

# The formats that read back exactly what was written. CSV cannot tell null from empty text.
EXPORT_FORMATS = ("parquet", "orc", "json")

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; see :func:`read_tables`."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables from a folder of ``<name>.parquet``, a shop folder or ``catalog:<database>``."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        return [
            spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
            for name in names
        ]
    shop = Shop(spark, data_dir)
    return [
        (
            shop.table(name)
            if shop.has(name)
            else spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
        )
        for name in names
    ]


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<name>.parquet``, a file or a folder that keeps receiving files, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single file only when it is named by a pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def export_table(
    rows: DataFrame, out_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write rows to a folder that must not exist yet, and return them as read back from it."""
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; use one of {', '.join(EXPORT_FORMATS)}"
        )
    rows.write.save(out_dir, file_format)
    return rows.sparkSession.read.load(out_dir, file_format, rows.schema)


def publish_to_catalog(
    spark: SparkSession, data_dir: str, database: str, buckets: int
) -> str:
    """Copy the stored tables into an empty catalog database; returns the ``data_dir`` for it.

    Lines and headers are bucketed by sale. Their join, the one large shuffle that most reports
    share, is thereby paid once here instead of in every report. A bucket is then read by one task,
    so this does not suit data in which a single sale holds a large share of the lines.
    """
    bucket_keys = {"sale_items": "sale_id", "sale_headers": "id"}
    for name, rows in zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES)):
        writer = rows.write
        if key := bucket_keys.get(name):
            # Gathering by bucket keeps the files few, and rebalancing splits an oversized bucket.
            by_bucket = rows.withColumn("bucket", pmod(F.hash(key), buckets))
            gathered = by_bucket.hint("rebalance", "bucket").drop("bucket")
            writer = gathered.write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}", format="parquet")
    return CATALOG_PREFIX + database
