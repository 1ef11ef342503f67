"""Apply each micro-batch of a stream to a shop exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.files import scratch_folder
from tillbook.sources.shop import Change, Shop

_STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_shop_sink(
    shop: Shop,
    name: str,
    stream: DataFrame,
    change_for: Callable[[DataFrame], Change],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits ``change_for(batch)`` for each micro-batch of ``stream``.

    The batch's number is committed with its change, so a batch that Spark delivers again after a
    stop is recognised. With ``every``, such as ``"1 minute"``, the query runs until it is stopped;
    without, it ends once it has caught up. Queries that are given the same ``shop`` take turns.
    """
    batches_applied = f"stream {name}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        with _stage_batch(shop.spark, batch) as rows, shop.turn:
            if batch_id >= shop.mark(batches_applied):
                counted = Change(marks={batches_applied: batch_id + 1})
                shop.commit(change_for(rows) | counted, rewrite=False)

    writer = (
        stream.writeStream.foreachBatch(apply)
        .outputMode("update")
        .option("checkpointLocation", f"{shop.path}/_streams/{name}-{shop.generation}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _default_to_rocksdb(stream.sparkSession):
        return writer.start()


@contextmanager
def _stage_batch(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Write a micro-batch to a scratch folder of its own and yield it as an ordinary table.

    That runs a stateful plan exactly once, and gives the batch a known size and adaptive
    execution, which a stream's own session lacks, for its joins with the large tables.
    """
    with scratch_folder(spark) as folder:
        batch.write.parquet(folder)
        yield spark.read.schema(batch.schema).parquet(folder)


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a store was chosen, since state that never expires outgrows the heap."""
    if spark.conf.get(_STATE_STORE_CONF_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_CONF_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_CONF_KEY)
