"""Partition documents into balanced shards while co-locating linked documents.

Implements balanced label propagation (Ugander and Backstrom, "Balanced label propagation for
partitioning massive graphs", 2013). Linked documents start evenly distributed. In each round,
every document proposes a move to the shard containing most of its neighbours. The moves that most
reduce the edge cut are accepted, subject to quotas that keep each shard within capacity. Unlinked
documents can go in any shard, so they are assigned last to balance the load.

Only aggregates per shard and per shard pair are collected to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.graphs import to_bidirectional_edges
from tillbook.operators.joins import join_aggregate
from tillbook.operators.ordered import OrderedGroups, add_row_numbers
from tillbook.session import checkpoint

IMBALANCE_TOLERANCE = 0.005
MAX_ROUNDS = 12


def build_equality_edges(docs: DataFrame, key: Column) -> DataFrame:
    """Return edges (a, b) from each document to the smallest id with the same non-null key."""
    keyed = docs.select(col("doc_id").alias("a"), key.alias("value")).dropna()
    min_ids = keyed.groupBy("value").agg(F.min("a").alias("b"))
    return (
        join_aggregate(keyed, min_ids, "value")
        .where(col("a") != col("b"))
        .select("a", "b")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    tolerance: float = IMBALANCE_TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns to rows with a ``doc_id`` and a ``size``.

    ``links`` (a, b) are undirected edges between ids. They are deduplicated, and self-loops and
    edges to null or unknown ids are ignored. Move quotas cap each shard at ``1 + tolerance`` times
    the mean shard size, so larger groups are split. Documents are indivisible, so a shard may
    exceed the cap by a few documents. ``slot`` is a consecutive row number per shard, ordered by id.

    A null or negative size counts as 0. Rows with a null id are treated as unlinked. Rows that
    share a linked id move together, and every row gets its own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = checkpoint(
        docs.select(
            col("doc_id").alias("node"),
            greatest(col("size").cast("long"), lit(0)).alias("size"),
            monotonically_increasing_id().alias("serial"),
            struct("*").alias("row"),
        )
    )
    total_size, mean_size = (
        value or 0 for value in rows.agg(F.sum("size"), avg("size")).first()
    )
    edges = checkpoint(
        to_bidirectional_edges(
            links.select("a", "b").where(col("a") != col("b"))
        ).distinct()
    )
    degrees = edges.groupBy("node").agg(count("*").alias("degree"))
    nodes = rows.groupBy("node").agg(
        F.sum("size").alias("size"), F.min("serial").alias("serial")
    )
    assignments = _assign_to_least_loaded(
        checkpoint(nodes.join(degrees, "node")), np.zeros(num_shards)
    )
    assignments = _propagate_labels(
        assignments,
        edges,
        num_shards,
        total_size / num_shards * (1 + tolerance),
        max_rounds,
    )

    with_shard = checkpoint(
        rows.join(assignments.select("node", "shard"), "node", "left")
    )
    assigned = with_shard.dropna(subset="shard")
    unassigned = with_shard.where(col("shard").isNull())
    # Assign small documents last to offset the skew from large ones that straddle a shard boundary.
    for size_filter in (col("size") > mean_size, col("size") <= mean_size):
        assigned = assigned.unionByName(
            _assign_to_least_loaded(
                unassigned.where(size_filter),
                _totals(assigned, num_shards, F.sum("size")),
            )
        )

    row_counts = _totals(assigned, num_shards, count("*"))
    shard_offset = lit((np.cumsum(row_counts) - row_counts).tolist())[col("shard")]
    row = col("row").withField("shard", col("shard"))
    numbered = add_row_numbers(
        assigned, "position", ["shard", "node", "serial"], first=0
    )
    with_slot = numbered.select(
        row.withField("slot", col("position") - shard_offset).alias("row")
    )
    return with_slot.select("row.*")


def compute_move_quotas(
    requested: np.ndarray, loads: np.ndarray, capacity: float
) -> np.ndarray:
    """Return the size allowed to move from each source shard (row) to each target shard (column).

    Opposing requests are swapped, which leaves loads unchanged. The remaining requests share the
    target's spare capacity proportionally.
    """
    swapped = np.minimum(requested, requested.T)
    remaining = requested - swapped
    spare_capacity = np.maximum(capacity - loads, 0)
    return swapped + remaining * np.minimum(
        spare_capacity / np.maximum(remaining.sum(axis=0), 1), 1
    )


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    max_rounds: int,
) -> DataFrame:
    """Run label propagation until it converges, stalls for two rounds or reaches ``max_rounds``."""
    stalled_rounds = 0
    for round_number in range(max_rounds):
        proposals = checkpoint(_propose_moves(assignments, edges, round_number))
        if proposals.isEmpty():
            break
        loads = _totals(assignments, num_shards, F.sum("size"))
        moves = _select_moves_within_quota(
            proposals.where("may_move"), loads, capacity
        ).select("node", "target")
        stalled_rounds = stalled_rounds + 1 if moves.isEmpty() else 0
        if stalled_rounds == 2:
            break
        with_target = assignments.join(moves, "node", "left")
        assignments = checkpoint(
            with_target.withColumn("shard", coalesce("target", "shard")).drop("target")
        )
    return assignments


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, round_number: int
) -> DataFrame:
    """Propose a move for each node that has more neighbours in another shard than in its own.

    Returns (node, size, shard, target, gain, may_move). Two neighbours moving at once would just
    swap shards, so nodes are ranked and may only move towards a higher-ranked neighbour.
    High-degree nodes rank high in even rounds and low in odd rounds.
    """
    tie_breaker = pmod(xxhash64("node", lit(round_number // 2)), lit(2**24))
    ranked = assignments.withColumn(
        "rank", (col("degree") * 2**24 + tie_breaker) * (-1) ** round_number
    )
    neighbours = ranked.select("node", "shard", "rank").toDF(
        "neighbour", "target", "other_rank"
    )
    votes = (
        edges.join(neighbours, "neighbour")
        .groupBy("node", "target")
        .agg(count("*").alias("votes"), F.max("other_rank").alias("other_rank"))
    )
    current_shard_votes = F.sum(
        when(col("target") == col("shard"), col("votes")).otherwise(0)
    )
    best = F.max(struct("votes", "other_rank", "target"))
    return (
        votes.join(ranked, "node")
        .groupBy("node", "size", "shard")
        .agg(
            best.target.alias("target"),
            (best.votes - current_shard_votes).alias("gain"),
            (best.other_rank > F.max("rank")).alias("may_move"),
        )
        .where(col("gain") > 0)
    )


def _select_moves_within_quota(
    proposals: DataFrame, loads: np.ndarray, capacity: float
) -> DataFrame:
    """Return the proposed moves that fit the quotas, prioritised by gain per unit of size."""
    requested = np.zeros((len(loads), len(loads)))
    for shard, target, size in (
        proposals.groupBy("shard", "target").sum("size").collect()
    ):
        requested[shard, target] = size
    quotas = compute_move_quotas(requested, loads, capacity)
    if (quotas >= requested).all():
        return proposals
    shard_pairs = np.indices(quotas.shape, np.int32).reshape(2, -1)
    quotas = pa.table([*shard_pairs, quotas.ravel()], ["shard", "target", "quota"])
    with_cost = proposals.withColumn("price", col("size") / col("gain"))
    return checkpoint(
        OrderedGroups.of(with_cost, ["shard", "target"], ["price", "node"])
        .running_sum("reached", col("size"))
        .rows.join(
            broadcast(proposals.sparkSession.createDataFrame(quotas)),
            ["shard", "target"],
        )
        .where(col("reached") <= col("quota"))
    )


def _assign_to_least_loaded(df: DataFrame, loads: np.ndarray) -> DataFrame:
    """Assign rows, in hash order, to the least-loaded shards to equalise loads (water-filling)."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    target_load = (
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    ).min()
    upper_bounds = lit(np.cumsum(np.maximum(target_load - loads, 0)).tolist())
    midpoint = col("reached") - col("size") / 2
    shard = least(
        F.size(F.filter(upper_bounds, lambda bound: bound <= midpoint)),
        lit(len(loads) - 1),
    )
    hashed = df.withColumn("lot", xxhash64("node"))
    ordered = OrderedGroups.of(hashed, [], ["lot", "size", "serial"])
    with_running_sum = ordered.running_sum("reached", col("size")).rows
    return checkpoint(
        with_running_sum.withColumn("shard", shard).drop("lot", "reached")
    )


def _totals(df: DataFrame, num_shards: int, agg_expr: Column) -> np.ndarray:
    totals = dict(df.groupBy("shard").agg(agg_expr).collect())
    return np.array([totals.get(shard, 0) for shard in range(num_shards)])
