"""Allocate stock to requests on a first-come, first-served basis.

A request is granted only if the remaining stock covers it, and a refused request consumes nothing:
stock 10 with requests 7, 5, 2 ends at 1. If the stock covers a product's total demand, a running
sum is enough. Requests for the other products are scanned in order, vectorized over consecutive
grants.

To avoid skew from best-selling products, all requests are range-partitioned into slices that are
processed in parallel. When a product spans slices, each depends on the closing stock of the one
before. This is resolved by fixed-point iteration: opening stocks are estimated, simulated and
corrected until each equals the previous slice's closing stock. Estimates affect only the number of
passes, which is usually two or three and never more than the number of slices.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    when,
)

from tillbook.functions.aggregates import sum_or_zero
from tillbook.functions.money import AMOUNT_TYPE, line_amount
from tillbook.operators.joins import join_aggregate
from tillbook.operators.ordered import SLICE_ID_COL, OrderedGroups, range_partition
from tillbook.sources.files import scratch_folder, ship_package

logger = logging.getLogger(__name__)

# The largest stock value that the ``products`` table can store.
MAX_STOCK = 2**31 - 1

# Minimum and maximum number of requests per product examined in one step of the scan.
_LOOKAHEAD_BOUNDS = (8, 512)

# Key for one product's requests within one slice: (product_id, slice_id).
Run = tuple[int, int]


class _SimulationResult(NamedTuple):
    """A run's closing stock and the smallest shortfall among its refused requests, if any."""

    closing: int
    near_miss: int | None


def allocate_stock(
    products: DataFrame, requests: DataFrame, ceiling: int = MAX_STOCK
) -> DataFrame:
    """Add ``granted`` and ``stock_after`` to the distinct requests for known products.

    Negative quantities add stock, and are refused if the result would exceed ``ceiling``.
    A null quantity leaves the stock unchanged and yields a null ``granted``.
    """
    requested_qty = coalesce(col("quantity").cast("bigint"), lit(0))
    demand = requests.groupBy("product_id").agg(
        F.sum(greatest(requested_qty, lit(0))).alias("wanted"),
        F.sum(greatest(-requested_qty, lit(0))).alias("returned"),
    )
    stock = col("_stock")
    is_covered = (col("wanted") <= stock) & (stock + col("returned") <= ceiling)
    stock_coverage = (
        products.select(col("id").alias("product_id"), col("stock").alias("_stock"))
        .join(demand, "product_id")
        .select("product_id", "_stock", is_covered.alias("_covered"))
    )
    sliced = range_partition(
        join_aggregate(requests, stock_coverage, "product_id"), ["product_id", "seq"]
    )

    covered_allocations = (
        OrderedGroups(sliced.where("_covered"), ("product_id",), ("seq",))
        .running_sum("taken", requested_qty)
        .rows.withColumn("granted", when(isnotnull("quantity"), True))
        .withColumn("stock_after", stock - col("taken"))
    )
    constrained_requests = sliced.where(~col("_covered"))
    constrained_allocations = _walk(
        constrained_requests,
        _resolve_opening_stocks(constrained_requests, ceiling),
        ceiling,
    )
    columns = [*requests.columns, "granted", "stock_after"]
    return covered_allocations.select(columns).union(
        constrained_allocations.select(columns)
    )


def aggregate_stock_movements(allocations: DataFrame) -> DataFrame:
    """Aggregate allocations by product into remaining stock, grants and refusals."""
    is_refused = ~col("granted")
    return allocations.groupBy(col("product_id").alias("id")).agg(
        max_by("stock_after", "seq").alias("stock_left"),
        count_if("granted").alias("granted"),
        count_if(is_refused).alias("refused"),
        sum_or_zero(when(is_refused, col("quantity"))).alias("units_refused"),
        F.min(when(is_refused, col("seq"))).alias("first_refused_seq"),
    )


def decrement_stock(products: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the products in ``allocations`` with their remaining stock, capped at ``MAX_STOCK``."""
    return (
        products.join(aggregate_stock_movements(allocations), "id")
        .withColumn("stock", least("stock_left", lit(MAX_STOCK)).cast("int"))
        .select(products.columns)
    )


def add_fulfilment_outcomes(allocations: DataFrame) -> DataFrame:
    """Return the allocated sale lines with their outcome and the revenue lost on refused lines."""
    outcome = (
        when(col("granted"), "served")
        .when(~col("granted"), "short")
        .otherwise("no_quantity")
    )
    lost_revenue = when(~col("granted"), line_amount()).otherwise(0).cast(AMOUNT_TYPE)
    return allocations.select(
        "seq",
        "sale_id",
        "product_id",
        "quantity",
        outcome.alias("outcome"),
        col("stock_after").cast("int"),
        lost_revenue.alias("lost_revenue"),
    )


def compute_allocated_units(
    quantities: np.ndarray, run_starts: np.ndarray, stock: np.ndarray, ceiling: int
) -> np.ndarray:
    """Return the units allocated per request, given consecutive runs' offsets and opening stocks.

    Each step advances all runs together: it skips the requests refused at the current stock level,
    then grants consecutive requests while the running sum keeps the stock within bounds.
    """

    def is_in_bounds(level: np.ndarray) -> np.ndarray:
        return (level >= 0) & (level <= ceiling)

    allocated, cursors, run_ends = (
        np.zeros_like(quantities),
        run_starts,
        np.append(run_starts[1:], len(quantities)),
    )
    while len(cursors):
        indices = cursors[:, None] + np.arange(
            np.clip(len(quantities) // len(cursors), *_LOOKAHEAD_BOUNDS)
        )
        requested = quantities.take(indices, mode="clip")
        grant_mask = np.logical_or.accumulate(
            is_in_bounds(stock[:, None] - requested), axis=1
        )
        requested *= grant_mask
        valid_mask = ~grant_mask | is_in_bounds(
            stock[:, None] - requested.cumsum(axis=1)
        )
        resolved_mask = np.logical_and.accumulate(
            valid_mask & (indices < run_ends[:, None]), axis=1
        )
        allocated[indices[resolved_mask]] = requested[resolved_mask]
        cursors, stock = cursors + resolved_mask.sum(axis=1), stock - requested.sum(
            axis=1, where=resolved_mask
        )
        cursors, run_ends, stock = (
            values[cursors < run_ends] for values in (cursors, run_ends, stock)
        )
    return allocated


def _walk(sliced: DataFrame, openings: Mapping[Run, int], ceiling: int) -> DataFrame:
    """Allocate each run from its opening stock, defaulting to the product's initial stock."""

    def allocate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stock_by_run = dict(openings)
        for batch in batches:
            product_ids, slice_ids, initial_stocks, quantities = (
                batch[name].fill_null(0).to_numpy().astype(np.int64)
                for name in ("product_id", SLICE_ID_COL, "_stock", "quantity")
            )
            is_same_run = (product_ids[1:] == product_ids[:-1]) & (
                slice_ids[1:] == slice_ids[:-1]
            )
            run_starts = np.flatnonzero(np.append(True, ~is_same_run))
            runs = list(
                zip(product_ids[run_starts].tolist(), slice_ids[run_starts].tolist())
            )
            stock = np.array(
                list(map(stock_by_run.get, runs, initial_stocks[run_starts]))
            )
            allocated = compute_allocated_units(quantities, run_starts, stock, ceiling)
            running_total = allocated.cumsum()
            run_lengths = np.diff(run_starts, append=len(allocated))
            stock_after = (
                np.repeat(stock + (running_total - allocated)[run_starts], run_lengths)
                - running_total
            )
            stock_by_run[runs[-1]] = stock_after[-1]
            yield batch.append_column("taken", allocated).append_column(
                "stock_after", stock_after
            )

    ship_package(sliced.sparkSession)
    added_columns = dict.fromkeys(["taken", "stock_after"], lit(None).cast("bigint"))
    stock_if_granted = col("stock_after") + col("taken") - col("quantity")
    return (
        sliced.sortWithinPartitions("product_id", "seq")
        .mapInArrow(allocate_batches, sliced.withColumns(added_columns).schema)
        .withColumn("granted", stock_if_granted.between(0, ceiling))
    )


def _resolve_opening_stocks(sliced: DataFrame, ceiling: int) -> dict[Run, int]:
    """Compute the exact opening stock of each run for the products that span multiple slices.

    At most one product crosses each slice boundary, so anything collected or broadcast here has at
    most one row per slice. Those products' requests are written partitioned by slice, so that
    partition pruning limits each pass to the slices that it has to simulate.
    """
    spark = sliced.sparkSession
    split_products = (
        sliced.groupBy("product_id", "_stock")
        .agg(F.min(SLICE_ID_COL).alias("first"), F.max(SLICE_ID_COL).alias("last"))
        .where(col("first") < col("last"))
        .toArrow()
    )
    if not split_products:
        return {}
    last_slices = broadcast(
        spark.createDataFrame(split_products.select(["product_id", "last"]))
    )
    non_final_runs = sliced.join(last_slices, "product_id").where(
        col(SLICE_ID_COL) < col("last")
    )
    non_final_runs = non_final_runs.select(
        "product_id", "seq", "quantity", "_stock", SLICE_ID_COL
    )
    simulations: dict[Run, dict[int, _SimulationResult]] = defaultdict(dict)
    with scratch_folder(spark) as temp_dir:
        non_final_runs.write.partitionBy(SLICE_ID_COL).parquet(temp_dir)
        partitioned_requests = spark.read.schema(non_final_runs.schema).parquet(
            temp_dir
        )
        while True:
            openings, pending = _propagate_opening_stocks(split_products, simulations)
            if not pending:
                return openings
            results = _simulate_runs(partitioned_requests, pending, ceiling)
            for run, opening in pending.items():
                simulations[run][opening] = results.get(
                    run, _SimulationResult(opening, None)
                )


def _propagate_opening_stocks(
    split_products: pa.Table, simulations: Mapping[Run, Mapping[int, _SimulationResult]]
) -> tuple[dict[Run, int], dict[Run, int]]:
    """Return the runs' estimated opening stocks, and the openings that still need simulating."""
    openings, pending = {}, {}
    for product_id, stock, first_slice, last_slice in zip(
        *split_products.to_pydict().values()
    ):
        for slice_id in range(first_slice, last_slice):
            if stock not in simulations[product_id, slice_id]:
                pending[product_id, slice_id] = stock
            stock = _estimate_closing_stock(simulations[product_id, slice_id], stock)
            openings[product_id, slice_id + 1] = stock
    return openings, pending


def _simulate_runs(
    partitioned_requests: DataFrame, openings: Mapping[Run, int], ceiling: int
) -> dict[Run, _SimulationResult]:
    selected_requests = partitioned_requests.where(
        col(SLICE_ID_COL).isin([slice_id for _, slice_id in openings])
    )
    shortfall = col("quantity") - col("stock_after")
    refused_shortfall = when(~col("granted") & (shortfall > 0), shortfall)
    results = (
        _walk(selected_requests.repartition(SLICE_ID_COL), openings, ceiling)
        .groupBy("product_id", SLICE_ID_COL)
        .agg(max_by("stock_after", "seq"), F.min(refused_shortfall), count("*"))
        .collect()
    )
    logger.debug(
        "tried %d slices of %d requests", len(openings), sum(row[-1] for row in results)
    )
    return {
        (product_id, slice_id): _SimulationResult(*fields)
        for product_id, slice_id, *fields, _ in results
    }


def _estimate_closing_stock(
    simulations: Mapping[int, _SimulationResult], opening: int
) -> int:
    """Return a run's closing stock: exact if this opening was simulated, otherwise extrapolated."""
    if opening in simulations:
        return simulations[opening].closing

    def extrapolate(stock_delta: int, result: _SimulationResult) -> int:
        # Assume refused requests consume any extra stock, except a remainder too small for them.
        if stock_delta > 0 and result.near_miss:
            stock_delta %= result.near_miss
        return max(result.closing + stock_delta, 0)

    return max(
        (
            extrapolate(opening - simulated_opening, result)
            for simulated_opening, result in simulations.items()
        ),
        default=opening,
    )
