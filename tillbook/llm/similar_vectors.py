"""Find near-duplicate embeddings with a product-quantised index and exact verification.

Every distinct vector is indexed and probes its nearest inverted lists. The asymmetric distance to
an encoded list member, minus that member's quantisation error, is a lower bound on the true
distance, so candidate filtering has no false negatives. Candidates are then verified by exact
cosine similarity. Links can only be missed in lists that are not probed. The probe count is
calibrated to the target recall against a brute-force search of the full table for sampled vectors.

Each list's members and queries are partitioned into tiles of bounded size. A tile emits link counts
and a spanning forest instead of pairs, so output stays linear for large near-duplicate clusters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.corpus import hash_sample, prepare_workers, with_struct_fields
from tillbook.llm.quantizer import SUBSPACE_DIMENSIONS, Quantizer
from tillbook.llm.texts import lengths_to_bounds, owners
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import join_aggregate
from tillbook.session import checkpoint, create_empty_df

MIN_COSINE = 0.93
TARGET_RECALL = 0.99
SAMPLE_SIZE = 100_000
LIST_SIZE = 256
TILE_SIZE = 1024

_SAMPLES_PER_LIST = 32
_CALIBRATION_SIZE = 4096
_MAX_COSINES_PER_BATCH = 2**21
# Allow for float32 rounding error in the distance lower bound.
_ROUNDING_TOLERANCE = 5e-3
_LINKS_SCHEMA = "node long, n_links long, root long"


def embedding_duplicate_groups(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding, label) row.

    Two rows are linked if they have the same label and dimension and a double-precision cosine
    similarity of at least ``min_cosine``. ``recall`` is the target for pairs exactly at that
    threshold; closer pairs have higher recall. The index is fitted on at most ``sample_size``
    vectors.

    ``n_links`` is the number of other rows directly linked, ``component_id`` is the smallest id in
    the connected component, and ``kept`` flags the row with that id. A row has no links if its id
    or label is null, or if its vector is null, zero or contains null or non-finite values.
    Duplicate rows are linked to each other, and are all kept if their id is the smallest.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    node = when(is_valid & exists(vector, lambda x: x != 0), xxhash64("label", vector))
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", vector, node.alias("node")
    )
    distinct_vectors = checkpoint(
        rows.dropna(subset="node")
        .groupBy(
            "node", struct("label", F.size(vector).alias("size")).alias("space"), vector
        )
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
    )
    links = _search_neighbours(distinct_vectors, min_cosine, recall, sample_size)

    forest_edges = (
        links.where(col("node") != col("root")).select("node", "root").toDF("a", "b")
    )
    components = checkpoint(
        distinct_vectors.join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(connected_components(forest_edges), "node", "left")
        .select(
            "node",
            "first",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    min_ids = components.groupBy("component").agg(F.min("first").alias("smallest"))
    component_id = coalesce("smallest", "vec_id")
    return rows.join(
        join_aggregate(components, min_ids, "component"), "node", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _search_neighbours(
    distinct_vectors: DataFrame, min_cosine: float, recall: float, sample_size: int
) -> DataFrame:
    """Return the link count and component root of each linked vector within each tile."""
    spark = distinct_vectors.sparkSession
    max_space_size = (
        distinct_vectors.groupBy("space").count().agg(F.max("count")).first()[0]
    )
    if max_space_size is None:
        return create_empty_df(spark, _LINKS_SCHEMA)
    n_lists = max(
        min(math.ceil(max_space_size / LIST_SIZE), sample_size // _SAMPLES_PER_LIST), 1
    )
    required_samples = n_lists * _SAMPLES_PER_LIST + 2 * _CALIBRATION_SIZE
    sample = _sample_unit_vectors(distinct_vectors, min(required_samples, sample_size))
    quantizer = Quantizer.fit(sample, n_lists)
    probes = quantizer.sufficient_probes(
        sample[-_CALIBRATION_SIZE:], min_cosine, recall
    )

    prepare_workers(spark)
    quantizer_bc = spark.sparkContext.broadcast(quantizer)
    if probes < len(quantizer.centroids):
        probes = max(
            probes,
            _calibrate_probe_count(distinct_vectors, quantizer_bc, min_cosine, recall),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, quantizer_bc.value, min_cosine)

    tiles = _assign_tiles(
        checkpoint(_index_vectors(distinct_vectors, quantizer_bc, probes))
    )
    return checkpoint(
        tiles.groupBy("space", "list", "tile").applyInArrow(search_tile, _LINKS_SCHEMA)
    )


def _sample_unit_vectors(distinct_vectors: DataFrame, size: int) -> np.ndarray:
    """Sample unit vectors in random order.

    They are resized to the most common dimension, rounded up to a whole number of subspaces.
    """
    vectors = (
        hash_sample(distinct_vectors, col("node"), size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    [(dimensions, _)] = Counter(vectors.value_lengths().to_pylist()).most_common(1)
    return _normalize_and_resize(
        vectors, dimensions + -dimensions % SUBSPACE_DIMENSIONS
    ).astype(np.float32)


def _calibrate_probe_count(
    distinct_vectors: DataFrame,
    quantizer_bc: Broadcast,
    min_cosine: float,
    recall: float,
) -> int:
    """Return the probe count at which a ``recall`` fraction of samples find all their neighbours.

    Only sampled vectors with neighbours count. The fraction holds both unweighted and weighted by
    link count.
    """
    rows = distinct_vectors.select(
        "node", xxhash64("space").alias("space"), "embedding"
    )
    sample = hash_sample(rows, xxhash64("node"), _CALIBRATION_SIZE).toArrow()
    points = _to_quantizer_input(
        sample["embedding"].combine_chunks(), quantizer_bc.value
    )
    sample_bc = rows.sparkSession.sparkContext.broadcast(
        (sample, quantizer_bc.value.list_ranks(points))
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        quantizer, (queries, ranks) = quantizer_bc.value, sample_bc.value
        query_nodes = queries["node"].to_numpy()
        query_spaces = queries["space"].to_numpy()
        query_vectors = queries["embedding"].combine_chunks()
        for batch in batches:
            nodes, spaces = batch["node"].to_numpy(), batch["space"].to_numpy()
            probes, link_counts = np.zeros((2, len(queries)), np.int64)
            for space in np.intersect1d(spaces, query_spaces):
                member_idx, query_idx = (
                    np.flatnonzero(x == space) for x in (spaces, query_spaces)
                )
                vectors = batch["embedding"].take(member_idx)
                list_ids = quantizer.nearest_lists(
                    _to_quantizer_input(vectors, quantizer), 1
                )[:, 0]
                member_matrix = _normalize_and_resize(vectors, len(vectors[0])).T
                for chunk in np.array_split(
                    query_idx,
                    len(query_idx) * len(list_ids) // _MAX_COSINES_PER_BATCH + 1,
                ):
                    cosines = (
                        _normalize_and_resize(
                            query_vectors.take(chunk), len(member_matrix)
                        )
                        @ member_matrix
                    )
                    is_linked = (cosines >= min_cosine) & (
                        query_nodes[chunk, None] != nodes[member_idx]
                    )
                    probes[chunk] = (ranks[np.ix_(chunk, list_ids)] * is_linked).max(
                        axis=1
                    )
                    link_counts[chunk] = is_linked.sum(axis=1)
            result = pa.record_batch(
                {"node": query_nodes, "probes": probes, "links": link_counts}
            )
            yield result.filter(link_counts > 0)

    query_stats = rows.mapInArrow(
        brute_force_search, "node long, probes long, links long"
    ).groupBy("node")
    query_stats = (
        query_stats.agg(F.max("probes"), F.sum("links")).drop("node").collect()
    )
    sample_bc.unpersist()
    if not query_stats:
        return 1
    probes, link_counts = np.array(query_stats).T
    quantiles = (
        np.quantile(probes, recall, method="inverted_cdf", weights=x)
        for x in (None, link_counts)
    )
    return int(max(quantiles))


def _to_quantizer_input(vectors: pa.ListArray, quantizer: Quantizer) -> np.ndarray:
    return _normalize_and_resize(vectors, quantizer.centroids.shape[1]).astype(
        np.float32
    )


def _index_vectors(
    distinct_vectors: DataFrame, quantizer_bc: Broadcast, probes: int
) -> DataFrame:
    """Add each vector's ``lists`` to probe (its own first), ``codes`` and quantisation ``error``."""

    @arrow_udf("lists array<int>, codes binary, error float")
    def index(vectors: pa.Array) -> pa.Array:
        quantizer = quantizer_bc.value
        points = _to_quantizer_input(vectors, quantizer)
        lists = quantizer.nearest_lists(points, probes)
        codes, errors = quantizer.encode(points, lists[:, 0])
        bounds = np.arange(len(lists) + 1) * lists.shape[1]
        fields = {
            "lists": pa.ListArray.from_arrays(bounds, lists.ravel().astype(np.int32)),
            "codes": pa.array(map(bytes, codes), pa.binary()),
            "error": errors,
        }
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(distinct_vectors.drop("first"), index("embedding"))


def _assign_tiles(indexed: DataFrame) -> DataFrame:
    """Replicate each vector to tiles, as a member of its own list and a query of its probed lists.

    Only member rows retain ``lists``, which is used to deduplicate pairs found in both directions.
    """
    indexed = indexed.withColumn("home", col("lists")[0])
    members = indexed.withColumns({"list": col("home"), "is_member": lit(True)})
    queries = indexed.withColumn("list", explode("lists")).withColumn(
        "is_member", lit(False)
    )
    list_entries = members.unionByName(queries.drop("lists"), allowMissingColumns=True)
    is_member = col("is_member")
    grid_shapes = list_entries.groupBy("space", "list").agg(
        ceil(count_if(is_member) / TILE_SIZE).alias("rows"),
        ceil(count_if(~is_member) / TILE_SIZE).alias("columns"),
    )

    def explode_buckets(count_col: str, is_single_bucket: Column) -> Column:
        hash_bucket = array(pmod("node", col(count_col)))
        return explode(
            when(is_single_bucket, hash_bucket).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    return (
        join_aggregate(
            list_entries, grid_shapes.where(col("rows") > 0), ["space", "list"]
        )
        .withColumn("row", explode_buckets("rows", is_member))
        .withColumn("column", explode_buckets("columns", ~is_member))
        .select(
            *list_entries.columns,
            (col("row") * col("columns") + col("column")).alias("tile"),
        )
    )


def _find_links_in_tile(
    tile: pa.Table, quantizer: Quantizer, min_cosine: float
) -> pa.Table:
    def get_column(name: str) -> np.ndarray:
        return tile[name].to_numpy()

    vectors = tile["embedding"].combine_chunks()
    nodes = get_column("node")
    member_idx, query_idx = np.flatnonzero(get_column("is_member")), np.flatnonzero(
        ~get_column("is_member")
    )
    if not len(member_idx):
        return pa.table(dict.fromkeys(("node", "n_links", "root"), nodes[:0]))
    codes = np.frombuffer(b"".join(get_column("codes")[member_idx]), np.uint8)
    points = _to_quantizer_input(vectors.take(query_idx), quantizer)
    distances = quantizer.asymmetric_distances(
        codes.reshape(-1, len(quantizer.codebooks)), get_column("list")[0], points
    )
    max_distance = (
        math.sqrt(2 - 2 * min_cosine)
        + get_column("error")[member_idx]
        + _ROUNDING_TOLERANCE
    )
    is_candidate = distances <= max_distance[:, None]
    # Drop self-pairs, and deduplicate pairs found twice because each probes the other's list.
    lists = tile["lists"].combine_chunks().take(member_idx).flatten().to_numpy()
    is_probed = np.zeros((len(member_idx), len(quantizer.centroids)), bool)
    np.put_along_axis(is_probed, lists.reshape(len(member_idx), -1), True, axis=1)
    is_candidate &= ~is_probed[:, get_column("home")[query_idx]] | (
        nodes[member_idx, None] < nodes[query_idx]
    )

    member_mask = is_candidate.any(axis=1)
    query_mask = is_candidate.any(axis=0)
    member_idx, query_idx = member_idx[member_mask], query_idx[query_mask]
    a, b = (
        _normalize_and_resize(vectors.take(idx), len(vectors[0]))
        for idx in (member_idx, query_idx)
    )
    is_linked = is_candidate[np.ix_(member_mask, query_mask)] & (a @ b.T >= min_cosine)

    copies = get_column("copies")
    n_links = np.concatenate(
        [is_linked @ copies[query_idx], copies[member_idx] @ is_linked]
    )
    node_ids, inverse = np.unique(
        nodes[np.concatenate([member_idx, query_idx])], return_inverse=True
    )
    link_rows, link_cols = np.nonzero(is_linked)
    roots = _find_component_roots(
        len(node_ids), inverse[link_rows], inverse[len(member_idx) + link_cols]
    )
    links = pa.table(
        {
            "node": node_ids[inverse],
            "n_links": n_links,
            "root": node_ids[roots[inverse]],
        }
    )
    return links.filter(n_links > 0)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges (src, dst)."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _normalize_and_resize(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """L2-normalise non-zero vectors, then zero-pad or truncate them to ``dimensions``.

    Resizing never increases the distance between two vectors.
    """
    bounds = lengths_to_bounds(vectors.value_lengths().to_numpy())
    row_idx = owners(bounds)
    values = vectors.flatten().to_numpy().astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), bounds[:-1])[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, bounds[:-1]))[row_idx]
    col_idx = np.arange(len(values)) - bounds[row_idx]
    matrix = np.zeros((len(vectors), dimensions))
    in_range = col_idx < dimensions
    matrix[row_idx[in_range], col_idx[in_range]] = values[in_range]
    return matrix
