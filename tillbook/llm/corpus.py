"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tillbook.operators.joins import broadcast_if_small
from tillbook.session import checkpoint
from tillbook.sources.files import ship_package

# Tasks allocate tens of bytes of arrays per byte of text, so Arrow batches are capped in bytes.
BATCH_BYTES = 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """Return the column as a non-null string, replacing invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a document key that handles duplicate and null IDs. It sorts by ID, nulls last."""
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one arbitrary row per (doc_id, text); return ``docs`` itself if all IDs are unique.

    Only texts with a duplicate ID are shuffled, provided those IDs are few enough to broadcast.
    """
    join_key = unique_column_name(docs, "boxed_id")
    keyed_docs = docs.withColumn(join_key, struct("doc_id"))
    duplicate_ids = checkpoint(
        keyed_docs.groupBy(join_key).count().where(col("count") > 1).select(join_key)
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    deduplicated = keyed_docs.join(duplicate_ids, join_key, "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        keyed_docs.join(duplicate_ids, join_key, "left_anti")
        .union(deduplicated)
        .drop(join_key)
    )


def hash_sample(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Deterministically sample the ``size`` rows with the smallest 64-bit hashes, in hash order.

    Prefiltering avoids sending ``size`` rows from every task to the final top-k selection.
    """
    fraction = Fraction(2 * (size + 16), max(df.count(), 1))
    candidates = (
        df.where(row_hash < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(row_hash).limit(size)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it only once even if they are filtered on."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, explode(array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and cap the Arrow batch size unless already set."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
