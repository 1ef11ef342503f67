from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import lit

from tests.llm.support import CONFLICTING_COLUMN_NAMES, connected_components
from tests.support import make_df, sort_rows, collect_sorted_rows
from tillbook.llm import similar_vectors
from tillbook.llm.quantizer import Quantizer
from tillbook.llm.similar_vectors import embedding_duplicate_groups

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_neighbours(
    rng: np.random.Generator, vectors: np.ndarray, min_cosine: float, max_cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    cosine = rng.uniform(min_cosine, max_cosine, (len(vectors), 1))
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_groups(
    spark, vectors: np.ndarray, labels: np.ndarray
) -> tuple[list, list]:
    vectors = vectors.astype(np.float32)
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    groups = connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (x, adjacency[x].sum(), min(group), x == min(group))
        for x, group in groups.items()
    ]
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(unit_vectors)), vectors.tolist(), labels.tolist()),
    )
    return collect_sorted_rows(embedding_duplicate_groups(embeddings_df)), expected


def test_recall_of_pairs_just_above_threshold(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "LIST_SIZE", 32)
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(1500, 64)))
    vectors = np.concatenate(
        [originals, 3 * generate_neighbours(rng, originals, 0.925, 0.94)]
    )
    actual, expected = get_actual_and_expected_groups(
        spark, vectors, np.zeros(3000, int)
    )
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 1500
    )


def test_recall_of_correlated_vectors_across_many_inverted_lists(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "LIST_SIZE", 16)
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(128, 6))).Q.T
    vectors = normalize_vectors(rng.normal(size=(4000, 6))) @ basis + rng.normal(
        0, 0.002, (4000, 128)
    )
    actual, expected = get_actual_and_expected_groups(
        spark, vectors, np.zeros(4000, int)
    )
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected, strict=True)
    )
    n_actual, n_expected = (sum(row[1] for row in rows) for rows in (actual, expected))
    assert n_actual >= 0.99 * n_expected > 10_000


def test_neighbour_counts_are_exact_for_dense_cluster_spanning_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(similar_vectors, "TILE_SIZE", 40)
    rng = np.random.default_rng(2)
    centres = normalize_vectors(rng.normal(size=(30, 20)))
    neighbours = generate_neighbours(
        rng, centres[rng.choice([0, 0, 0, 1, 2], 200)], 0.9, 0.99
    )
    vectors = np.concatenate([centres, neighbours, neighbours[:40]])
    actual, expected = get_actual_and_expected_groups(
        spark, vectors, rng.choice([0, 0, 1], len(vectors))
    )
    assert actual == expected


def test_asymmetric_distance_error_is_bounded_by_quantization_error():
    points = normalize_vectors(np.random.default_rng(3).normal(size=(900, 32))).astype(
        np.float32
    )
    quantizer = Quantizer.fit(points[:600], n_lists=4)
    codes, errors = quantizer.encode(points, np.full(len(points), 2))
    exact_distances = np.linalg.norm(points[:, None] - points[-50:], axis=2)
    approx_distances = quantizer.asymmetric_distances(codes, 2, points[-50:])
    assert codes.shape == (900, 4) and errors.mean() < 0.6
    assert (abs(approx_distances - exact_distances) <= errors[:, None] + 1e-3).all()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    invalid_rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons = [(4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    singletons.append((7, [1.0] + [0.0] * 20, 1))
    duplicates = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (3, [1e-30, -0.0], 1),
        (8, [1.0, -0.0], 1),
    ]
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*invalid_rows, *singletons, *duplicates, (None, [1.0, 0.0], 1)],
    )
    result = embedding_duplicate_groups(
        embeddings_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit(0)))
    )
    expected = [(x, 0, x, True) for x, *_ in [*invalid_rows, *singletons, (None,)]]
    assert collect_sorted_rows(result) == sort_rows(
        expected + [(x, 3, 2, x == 2) for x, *_ in duplicates]
    )
