"""Join helpers that stay parallel under key skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillbook.session import checkpoint

# Tens of megabytes for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000
MAX_ID_RANGES = 16

# Sorting or aggregating this many narrow rows takes about 100 MB of memory.
ROWS_PER_TASK = 1_000_000
_SHARDS_PER_TASK = 4

# 64-bit words per Bloom filter row, and target keys per row until the row limit is reached.
_BLOOM_FILTER_WORDS = 5
_KEYS_PER_BLOOM_ROW = 12


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a checkpointed table of a few numeric columns, and broadcast it only if it is small.

    Broadcasting avoids shuffling the other side of the join. A larger table falls back to a
    shuffle join, where adaptive query execution (AQE) splits the skewed partitions.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a DataFrame that was aggregated by the join key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. An
    aggregate is already partitioned by its key and would be joined without one, so it is
    rebalanced first. This shuffles one row per key.
    """
    return rows.join(
        aggregated.hint("rebalance"), key if isinstance(key, str) else list(key), how
    )


def in_tasks(rows: DataFrame, work: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if ``work``, the next step's row count, is too large for one task.

    AQE sizes tasks by compressed bytes, which is a poor estimate of the memory that narrow rows
    use and ignores rows that are exploded after the shuffle.
    """
    if work <= ROWS_PER_TASK:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * math.ceil(work / ROWS_PER_TASK / cores), *keys)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a table with few rows per key, salting hot keys to bound task size.

    The rows of a hot key are hashed into shards, and the lookup rows for that key are replicated
    to each shard. Both sides are counted first, so they should be stored or checkpointed.
    """
    total_rows = rows.count() + lookup.count()
    if total_rows <= ROWS_PER_TASK:
        return rows.join(lookup, key, how)
    required_shards = ceil(count("*") * _SHARDS_PER_TASK / ROWS_PER_TASK).alias(
        "_shards"
    )
    hot_keys = broadcast(
        checkpoint(rows.groupBy(key).agg(required_shards).where(col("_shards") > 1))
    )
    num_shards = coalesce("_shards", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(hot_keys, key, "left").withColumn("_shard", salt).drop("_shards")
        )
        return in_tasks(salted, total_rows, key, "_shard")

    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_shards))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_shards - 1)))
    return salted_rows.join(
        replicated_lookup.hint("shuffle_hash"), [key, "_shard"], how
    ).drop("_shard")


def having_id_in(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the rows whose ``column`` matches an ``id`` in the parent table.

    Ids are unique, so an inner join is safe. A semi join would be pushed below any aggregation of
    ``rows`` and then process every input row rather than one per key.
    """
    return rows.join(parent.select(col("id").alias(column)), column).select(
        rows.columns
    )


def get_referenced_ids(parent: DataFrame, rows: DataFrame, key: Column) -> DataFrame:
    """Return the parent ids that ``rows`` references through ``key``.

    An outer join cannot broadcast its preserved side, so looking up a small batch in a large
    parent would shuffle the entire parent. This filters the parent during the scan instead. If
    ``rows`` is too large to broadcast, filtering would only add shuffles, so all ids are returned.
    """
    if rows.count() > MAX_BROADCAST_ROWS:
        return parent.select("id")
    referenced_ids = broadcast(rows.select(key.alias("id")))
    return parent.select("id").join(referenced_ids, "id", "left_semi").hint("rebalance")


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match the checkpointed ``keys``, plus a few false positives.

    Prefiltering with a broadcast Bloom filter of bounded size avoids shuffling most of a large
    table into an exact join or aggregation. The filter is skipped unless each key has the same
    integral type on both sides, since other values can be equal yet hash differently.
    """
    key_types = [
        (field.dataType, df.schema[field.name].dataType) for field in keys.schema
    ]
    if not all(
        key_type == df_type and isinstance(key_type, IntegralType)
        for key_type, df_type in key_types
    ):
        return df
    num_buckets = min(keys.count() // _KEYS_PER_BLOOM_ROW, MAX_BROADCAST_ROWS) + 1
    key_hash = xxhash64(*keys.columns)
    bucket = pmod(shiftright(key_hash, 6 * _BLOOM_FILTER_WORDS), lit(num_buckets))

    def bit_mask(word: int) -> Column:
        position = shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    masks = {f"_word{word}": bit_mask(word) for word in range(_BLOOM_FILTER_WORDS)}
    bloom_filter = keys.groupBy(bucket.alias("_row")).agg(
        *(bit_or(masks[x]).alias(x) for x in masks)
    )
    join_condition = [
        bucket == col("_row"),
        *(col(x).bitwiseAND(masks[x]) != 0 for x in masks),
    ]
    return df.join(broadcast(bloom_filter), join_condition, "left_semi")


def build_id_range_filter(batch: DataFrame, column: str) -> Callable[[str], Column]:
    """Return a function that builds, for a column name, a range predicate covering the batch's ids.

    Predicate pushdown then uses Parquet statistics to skip data the batch cannot reference.
    Several ranges are used so that one late-arriving row does not force a scan of years of data.
    """
    ids = batch.select(col(column).alias("id")).dropna()
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    ranges = []
    if min_id is not None:
        bucket = floor(col("id") / ((max_id - min_id) // MAX_ID_RANGES + 1))
        ranges = sorted(
            ids.groupBy(bucket).agg(F.min("id"), F.max("id")).collect(), reverse=True
        )
    return lambda name: reduce(
        or_, (col(name).between(lower, upper) for _, lower, upper in ranges), lit(False)
    )


def mark_presence(rows: DataFrame, others: DataFrame, key: str, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's key exists in ``others``."""
    existing_keys = others.select(key).distinct().withColumn(name, lit(True))
    return rows.join(existing_keys, key, "left").fillna({name: False})
