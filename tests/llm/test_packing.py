from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)
from tests.support import sort_rows
from tillbook.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from tillbook.llm.packing_plan import (
    fit_patterns,
    non_negative_least_squares,
    plan_layouts,
)
from tillbook.llm.queries import WORD_TOKENIZER
from tillbook.llm.tokenizer import resolve_tokenizer_path


def count_planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    layouts = plan_layouts(histogram, capacity)
    packed_counts = Counter()
    for layout in layouts:
        assert (
            0
            <= layout.room
            == capacity - sum(length * count for length, count in layout.runs)
        )
        for length, count in layout.runs:
            packed_counts[length] += count * layout.repeats
    assert packed_counts == histogram
    return sum(layout.repeats for layout in layouts)


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 40))
    target = rng.integers(0, 1000, 12)
    solution = non_negative_least_squares(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (solution >= 0).all() and gradient.max() < 1e-4
    assert gradient[solution > 0] == pytest.approx(0, abs=1e-4)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12)))
def test_every_chunk_is_packed_exactly_once(histogram):
    count_planned_sequences(histogram, 30)


def test_pattern_fitting_finds_optimum_missed_by_best_fit():
    # Best-fit packing pairs 51 + 27 first and uses 11 sequences for every 9 in the optimal plan.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(repeats for _, repeats in fit_patterns(histogram, 100)) == 9000
    assert count_planned_sequences(histogram, 100) == 9000


@pytest.mark.parametrize("copies", [1, 10**6])
def test_long_tailed_corpus_is_packed_near_optimally(copies):
    lengths = (
        np.random.default_rng(1).lognormal(6.6, 1.1, 100_000).astype(int) % 4096 + 1
    )
    histogram = {length: n * copies for length, n in Counter(lengths.tolist()).items()}
    assert count_planned_sequences(histogram, 4096) <= 1.001 * math.ceil(
        lengths.sum() * copies / 4096
    )


def test_rejects_chunk_larger_than_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_layouts({9: 1}, 8)


def test_sequences_contain_every_document_exactly_once(
    spark, many_slices, small_batches
):
    rng = random.Random(1)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    docs = [
        *enumerate(random_text(rng, rng.randint(0, 40)) for _ in range(150)),
        *EDGE_CASE_DOCS,
    ]
    docs += [(200, "a " * 63), (201, "a " * 64)]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, chunk in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected.append(
                (doc_id, chunk_index, 64 * chunk_index, len(chunk), chunk.tobytes())
            )

    chunks_df = split_into_chunks(
        documents(spark, docs), tokenizer_path, end_id=1, capacity=64
    )
    packed_df = pack_chunks(
        chunks_df.withColumns(
            {x: lit(x) for x in (*CONFLICTING_COLUMN_NAMES, "offset")}
        ),
        64,
    )
    rows = sorted(packed_df.collect(), key=lambda row: row.offset)
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    assert_extra_columns_preserved(rows)

    sequences = sorted(assemble_sequences(packed_df).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    rows_by_sequence = {sequence.sequence_id: [] for sequence in sequences}
    for row in rows:
        rows_by_sequence[row.sequence_id].append(row)
    for sequence_id, ids, doc_ids, offsets in sequences:
        sequence_rows = rows_by_sequence[sequence_id]
        assert ids == b"".join(row.ids for row in sequence_rows) and len(ids) <= 4 * 64
        assert doc_ids == [row.doc_id for row in sequence_rows]
        assert offsets == list(
            accumulate((row.length for row in sequence_rows[:-1]), initial=0)
        )
