from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)
from tests.support import make_df, sort_rows, collect_sorted_rows
from tillbook.llm import decontamination
from tillbook.llm.automaton import SuffixAutomaton
from tillbook.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from tillbook.llm.texts import Words, tokenize_words
from tillbook.llm.window_filter import WindowFilter

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=14)
QUESTION = "one two three four five six seven eight nine ten eleven twelve"


def words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_matching_windows(text: list, item: list, size: int) -> list[tuple[int, int]]:
    windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
    return [
        (i, i + size) for i in range(len(text)) if tuple(text[i : i + size]) in windows
    ]


@given(st.lists(st.tuples(SEQUENCES, st.integers(1, 5)), max_size=5), SEQUENCES)
def test_automaton_finds_longest_matches_and_all_windows(items, text):
    automaton = SuffixAutomaton(
        [item for item, _ in items], [size for _, size in items]
    )
    matches = [
        span
        for item, _ in items
        for n in range(1, 15)
        for span in find_matching_windows(text, item, n)
    ]
    ends = range(1, len(text) + 1)
    expected_lengths = [
        max((b - a for a, b in matches if b == end), default=0) for end in ends
    ]
    assert [length for _, length in automaton.longest_matches(text)] == expected_lengths

    spans_by_item = [find_matching_windows(text, item, size) for item, size in items]
    min_start_by_end = {
        end: start for start, end in sorted(sum(spans_by_item, []), reverse=True)
    }
    spans, matched_items = automaton.find_windows(text)
    assert spans == [(min_start_by_end[end], end) for end in sorted(min_start_by_end)]
    assert matched_items == {
        i for i, item_spans in enumerate(spans_by_item) if item_spans
    }


@settings(deadline=None)
@given(
    st.lists(st.tuples(SEQUENCES, st.integers(1, 5)), max_size=5), st.lists(SEQUENCES)
)
def test_window_filter_has_no_false_negatives_and_is_exact_when_large(items, texts):
    def to_words(sequences: list) -> Words:
        strings = [" ".join("abc"[word] for word in sequence) for sequence in sequences]
        return tokenize_words(pa.array(strings, pa.string()))

    large_filter = WindowFilter(2**16)
    small_filter = WindowFilter(8)
    for item, size in items:
        large_filter.add(to_words([item]), [size])
        small_filter.add(to_words([item]), [size])
    has_match = [
        any(find_matching_windows(text, *item) for item in items) for text in texts
    ]
    assert large_filter.suspects(to_words(texts)).tolist() == has_match
    assert (small_filter.suspects(to_words(texts)) >= has_match).all()


@pytest.mark.parametrize("block_bytes", [10_000, 400])
def test_contamination_matches_brute_force_search(spark, small_batches, block_bytes):
    rng = random.Random(1)
    items = list(
        enumerate(
            random_text(rng, n) for n in (2, 3, 9, 10, 11, 25, 25, 40, 12, 12, 12)
        )
    )
    items += [
        (11, items[7][1][40:]),
        (12, None),
        (13, "--"),
        (2, "ÉtÉ İstanbul"),
        (None, "twice"),
    ]

    def generate_passage() -> str:
        _, item = rng.choice(items[:12])
        excerpt = item.upper().split()[rng.randint(0, 1) :][: rng.randint(8, 30)]
        return rng.choice([random_text(rng, 5), ", ".join(excerpt)])

    docs = [
        *enumerate(" ".join(generate_passage() for _ in range(4)) for _ in range(60)),
        *EDGE_CASE_DOCS,
    ]
    expected = []
    for doc_id, doc_words in ((doc_id, words(text)) for doc_id, text in docs):
        matches = [
            (x, find_matching_windows(doc_words, words(y), min(len(words(y)), 10)))
            for x, y in items
        ]
        matched_positions = {
            i for _, spans in matches for span in spans for i in range(*span)
        }
        matched_ids = {
            str(item_id) for item_id, spans in matches if spans and item_id is not None
        }
        expected.append(
            (doc_id, len(doc_words), len(matched_positions), sorted(matched_ids))
        )
    items_df = make_df(spark, ITEMS_SCHEMA, items + items[:2])
    result = find_contamination(
        documents(spark, docs), items_df, block_bytes=block_bytes
    )
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "items"
    ) == sort_rows(expected)


def test_spans_include_word_and_character_offsets(spark):
    docs_df = documents(
        spark, [(1, "é"), (2, "Ça va? One two, THREE four! ñ one two")]
    ).coalesce(1)
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "one two three four five")])
    result = find_contamination(
        docs_df, items_df, ContaminationThresholds(item_coverage=0.6)
    )
    assert collect_sorted_rows(result, "spans", "cleaned") == [
        ([], None),
        ([(2, 6, 7, 26)], "Ça va? \n! ñ one two"),
    ]


def test_removes_spans_and_drops_documents_over_coverage_limit(spark):
    filler = "lorem " * 30
    first_half = QUESTION[:27]
    second_half = QUESTION[27:]
    docs = [
        (1, f"{filler}{QUESTION}. End"),
        (2, f"Q: {QUESTION}"),
        (3, f"{filler}{first_half}"),
    ]
    docs.append((4, f"{filler}{first_half} {QUESTION}{second_half}"))
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, QUESTION)])
    rows = decontaminate(documents(spark, docs + EDGE_CASE_DOCS), items_df).collect()
    expected = [(1, f"{filler}\n. End"), docs[2], (4, filler), *EDGE_CASE_DOCS]
    assert sort_rows(row[:2] for row in rows) == sort_rows(expected)
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize(
    "block_bytes, filter_bytes", [(10_000, 1000), (100, 1000), (100, 1)]
)
def test_removes_matches_created_by_span_removal_across_blocks(
    spark, monkeypatch, block_bytes, filter_bytes
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", filter_bytes)
    other_question = " ".join(reversed(QUESTION.split()))
    filler = "lorem " * 30

    def nest(outer: str, inner: str) -> str:
        return " ".join([*outer.split()[:6], inner, *outer.split()[6:]])

    nested_texts = [
        nest(QUESTION, nest(other_question, QUESTION)),
        nest(other_question, nest(QUESTION, other_question)),
    ]
    docs_df = documents(
        spark, [*enumerate(filler + text for text in nested_texts), *EDGE_CASE_DOCS]
    )
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, QUESTION), (2, other_question)])
    rows = decontaminate(docs_df, items_df, block_bytes=block_bytes).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        [(0, filler), (1, filler), *EDGE_CASE_DOCS]
    )
    assert_extra_columns_preserved(rows)


def test_scans_corpus_twice_regardless_of_block_count(spark):
    rng = random.Random(1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(item_id, random_text(rng, 20)) for item_id in range(5)]
    docs_df = make_df(spark, "doc_id long, text string", [items[0], (1, QUESTION)])
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    result = find_contamination(
        docs_df, make_df(spark, ITEMS_SCHEMA, items), block_bytes=50
    )
    assert collect_sorted_rows(result, "doc_id", "n_hit") == [(0, 20), (1, 0)]
    assert rows_read.value == 2 * 2


def test_multi_block_benchmark_is_indexed_only_on_executors(spark, monkeypatch):
    indexed_on_driver = []
    original_normalise = decontamination._normalised_words
    monkeypatch.setattr(
        decontamination,
        "_normalised_words",
        lambda x: indexed_on_driver.extend(x) or original_normalise(x),
    )
    monkeypatch.setattr(decontamination, "_BUNDLE_BYTES", 200, raising=False)
    rng = random.Random(1)
    items = [(item_id, random_text(rng, 20)) for item_id in range(5)]
    items_df = make_df(spark, ITEMS_SCHEMA, items)
    result = find_contamination(documents(spark, items), items_df, block_bytes=200)
    assert collect_sorted_rows(result, "doc_id", "n_hit", "items") == [
        (x, 20, [str(x)]) for x in range(5)
    ]
    assert not indexed_on_driver


def test_empty_benchmark_leaves_documents_unchanged(spark):
    result = decontaminate(
        documents(spark, EDGE_CASE_DOCS), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(EDGE_CASE_DOCS)
