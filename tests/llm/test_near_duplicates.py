from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    connected_components,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import make_df, sort_rows, collect_sorted_rows
from tillbook.llm import fingerprints
from tillbook.llm.near_duplicates import (
    drop_near_duplicates,
    fingerprint_groups,
    manhattan_distance,
    near_duplicate_groups,
    segment_counts,
)


def to_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 4] for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(x), 42) for x in shingles], np.uint64
    )
    return to_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def build_corpus() -> list:
    rng = random.Random(1)
    texts = [
        random_text(rng, n_words)
        for n_words in (1, 3, 4, 5, 11, 12, 130, 131, 132, 400, 400, 900)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts[-3:]), rng.randint(1, 4))
        for _ in range(40)
    ]
    texts += [
        texts[4].upper(),
        texts[4].replace(" ", "\x0b\t"),
        "a " * 130,
        "a " * 33_000,
    ]
    return [*enumerate(texts), *EDGE_CASE_DOCS]


def test_groups_match_all_pairs_comparison(spark):
    docs = build_corpus()
    simhashes = [fingerprint(text) for _, text in docs]
    indices = range(len(docs))
    edges = (
        (a, b)
        for a, b in combinations(indices, 2)
        if reference_hamming_distance(simhashes[a], simhashes[b]) <= 4
    )
    groups = connected_components(indices, edges)
    member_ids = [{docs[member][0] for member in groups[i]} - {None} for i in indices]
    expected = [
        (docs[i][0], simhashes[i], min(member_ids[i], default=None)) for i in indices
    ]
    assert any(len({simhashes[i] for i in group}) > 3 for group in groups.values())
    assert collect_sorted_rows(
        near_duplicate_groups(documents(spark, docs))
    ) == sort_rows(expected)


@pytest.mark.parametrize("load", [16, 0.01])
def test_dense_clusters_and_chains_are_exact_regardless_of_tiling_and_bucketing(
    spark, monkeypatch, load
):
    monkeypatch.setattr(fingerprints, "TILE_SIZE", 4)
    monkeypatch.setattr(fingerprints, "BUCKET_LOAD", load)
    rng = random.Random(2)

    def flip_random_bits(bits: int, count: int) -> int:
        return to_int64(bits ^ sum(1 << bit for bit in rng.sample(range(64), count)))

    chain = [0]
    for _ in range(120):
        chain.append(flip_random_bits(chain[-1], rng.choice([4, 4, 4, 5])))
    values = {*chain, *(flip_random_bits(-1, rng.randint(1, 4)) for _ in range(200))}
    groups = connected_components(
        values,
        (x for x in combinations(values, 2) if reference_hamming_distance(*x) <= 4),
    )
    result = fingerprint_groups(make_df(spark, "fingerprint long", zip(values)), 4)
    assert collect_sorted_rows(result) == sort_rows(
        (x, min(group)) for x, group in groups.items() if len(group) > 1
    )


def test_manhattan_distance_of_segment_counts_matches_reference(spark):
    rng = random.Random(3)
    pairs = [
        (to_int64(rng.getrandbits(64)), to_int64(rng.getrandbits(64)))
        for _ in range(50)
    ]
    distance_col = manhattan_distance(
        segment_counts(col("a")), segment_counts(col("b"))
    )
    for a, b, actual in (
        make_df(spark, "a long, b long", pairs).select("*", distance_col).collect()
    ):
        segments = [(a >> shift & 3, b >> shift & 3) for shift in range(0, 64, 2)]
        differences = [abs(x.bit_count() - y.bit_count()) for x, y in segments]
        assert actual == sum(differences) <= reference_hamming_distance(a, b)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = [
        (2, "one two three"),
        (1, "ONE two\nthree"),
        (None, "one two three"),
        *EDGE_CASE_DOCS,
    ]
    deduplicated_rows = drop_near_duplicates(documents(spark, docs)).collect()
    expected = [None, -7, 1, 9000, 9003, 9004, 9005, 9005]
    assert sort_rows(row[:1] for row in deduplicated_rows) == list(zip(expected))
    assert_extra_columns_preserved(deduplicated_rows)
