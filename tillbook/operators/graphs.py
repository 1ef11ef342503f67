"""Graph algorithms on DataFrames. ``edges`` holds each undirected edge as columns (a, b)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import join_aggregate, in_tasks, salted_join
from tillbook.session import checkpoint

# Nodes with a higher degree are sharded across several shuffle keys to limit skew.
LINKS_PER_SHARD = 4096
STEPS_PER_CHECKPOINT = 5
PASSES_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) per node with an edge; ``component`` is its smallest node id.

    Each iteration contracts every node into the first of itself and its neighbours under some node
    ordering. With a random ordering the graph shrinks by a constant factor regardless of topology,
    so a long path takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Each ordering is reused for a few iterations, which fully
    contracts star graphs of any size. The first ordering is by id, which contracts a star centred
    on its smallest node in a single iteration.
    """
    links = checkpoint(to_bidirectional_edges(edges.select("a", "b")).distinct())
    contractions: list[DataFrame] = []
    while not (contractions and links.isEmpty()):
        contractions.append(
            checkpoint(
                _select_representatives(
                    links, seed=len(contractions) // PASSES_PER_ORDER
                )
            )
        )
        links = checkpoint(_contract_edges(links, contractions[-1]))

    roots = contractions.pop()
    for representatives in reversed(contractions):
        roots = representatives.join(
            roots.toDF("leader", "root"), "leader", "left"
        ).select("node", coalesce("root", "leader").alias("leader"))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_aggregate(roots, components, "leader").drop("leader")


def page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return (node, strength, score) from PageRank weighted by ``weight``, with a uniform start.

    Edges are collected once into adjacency lists of bounded length, sharded for high-degree nodes,
    so each iteration joins scores to a few rows per node instead of to every edge. The partition
    count scales with the edge count, which bounds the data held by each task.
    """
    links = checkpoint(to_bidirectional_edges(edges.select("a", "b", "weight")))
    nodes = checkpoint(
        links.groupBy("node").agg(
            F.sum("weight").alias("strength"),
            ceil(count("*") / LINKS_PER_SHARD).alias("shards"),
        )
    )
    transition_prob = col("weight") / col("strength")
    n_links = links.count()
    partition_keys = ["node", "shard"]
    shard = pmod(xxhash64("neighbour"), col("shards"))
    adjacency_lists = checkpoint(
        salted_join(links, nodes, "node")
        .withColumn("shard", shard)
        .transform(in_tasks, n_links, *partition_keys)
        .groupBy(partition_keys)
        .agg(
            collect_list(struct("neighbour", transition_prob.alias("share"))).alias(
                "links"
            )
        )
    ).transform(in_tasks, n_links, *partition_keys)
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    incoming_score = F.sum(col("score") * col("share"))
    for step in range(1, steps + 1):
        scores = (
            scores.join(nodes, "node")
            .withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
            .transform(in_tasks, n_links, *partition_keys)
            .join(adjacency_lists, partition_keys)
            .select("score", inline("links"))
            .groupBy(col("neighbour").alias("node"))
            .agg(
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                )
            )
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "node").select("node", "strength", "score")


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed (node, neighbour) rows, keeping its other columns."""

    def build_directed_edge(source: str, target: str) -> Column:
        return struct(col(source).alias("node"), col(target).alias("neighbour"))

    both_directions = inline(
        array(build_directed_edge("a", "b"), build_directed_edge("b", "a"))
    )
    return edges.select(both_directions, *edges.drop("a", "b").columns)


def _select_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Return (node, leader), choosing the node or neighbour with the lowest hash (id if seed 0)."""
    if seed == 0:
        return links.groupBy("node").agg(
            least("node", F.min("neighbour")).alias("leader")
        )

    def hash_node(node: Column | str) -> Column:
        return xxhash64(lit(seed), node)

    min_neighbour = min_by("neighbour", hash_node("neighbour"))
    representative = when(
        hash_node(min_neighbour) < hash_node("node"), min_neighbour
    ).otherwise(col("node"))
    return links.groupBy("node").agg(representative.alias("leader"))


def _contract_edges(links: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each node with its representative, dropping self-loops and duplicate edges."""
    return (
        links.join(representatives.toDF("node", "source"), "node")
        .join(representatives.toDF("neighbour", "target"), "neighbour")
        .where(col("source") != col("target"))
        .select(col("source").alias("node"), col("target").alias("neighbour"))
        .distinct()
    )
