"""Tests that compare the encoder, token files and token counts with the reference tokenizer."""

from __future__ import annotations

import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import EDGE_CASE_DOCS, documents, random_text
from tests.support import make_df, sort_rows, collect_sorted_rows
from tillbook.llm import tokenizer as tokenizer_module
from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillbook.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens_by_field,
    count_tokens_by_section,
    line_sections,
)
from tillbook.llm.token_files import TokenFile, read_token_documents, write_token_files
from tillbook.llm.tokenizer import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    *"ab zAİΣé1.,'!<\n\t\r\x1c\x85  　́漢🐟",
    " ",
    " ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=5
)


@cache
def loaded(name: str) -> tuple[Tokenizer, Encoder]:
    definition = Path(resolve_tokenizer_path(name)).read_bytes()
    return Tokenizer.from_buffer(definition), Encoder(definition, with_spans=True)


def reference_encode(text: str | None, name: str = BYTE_TOKENIZER):
    return loaded(name)[0].encode(text or "", add_special_tokens=False)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_reference_ids_and_offsets(name, texts):
    tokens = loaded(name)[1].encode(pa.array(texts, pa.string()))
    text_offsets = accumulate(map(len, texts), initial=0)
    for text, text_offset, start, end in zip(
        texts, text_offsets, tokens.bounds, tokens.bounds[1:]
    ):
        assert tokens.ids[start:end].tolist() == reference_encode(text, name).ids
        assert (
            list(map(tuple, tokens.spans[start:end] - text_offset))
            == reference_encode(text, name).offsets
        )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "REMEMBERED_BYTES", 20)
    for text in (random_text(random.Random(seed), 30) for seed in range(4)):
        assert (
            loaded(BYTE_TOKENIZER)[1].encode(pa.array([text])).ids.tolist()
            == reference_encode(text).ids
        )


def test_encodes_whole_texts_when_splitting_would_change_tokens():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str().encode())
    text = "one, two.\nthree"
    assert encoder.encode(pa.array([text])).ids.tolist() == tokenizer.encode(text).ids


def test_token_files_round_trip(spark, tmp_path, many_slices, small_batches):
    rng = random.Random(1)
    output_dir = str(tmp_path / "token files")
    docs = [
        (doc_id, random_text(rng, rng.randint(0, 300)))
        for doc_id in rng.sample(range(500), 60)
    ]
    docs += EDGE_CASE_DOCS
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    manifest = write_token_files(
        documents(spark, docs), output_dir, tokenizer_path, end_id=2, sequence_length=4
    )
    Path(output_dir, "part-000000-left-by-a-lost-executor.arrow").write_bytes(b"ARROW1")

    rows = sorted(
        read_token_documents(spark, output_dir).collect(), key=lambda row: row.start
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert sort_rows(zip((row.doc_id for row in rows), ids)) == sort_rows(
        (doc_id, [*reference_encode(text).ids, 2]) for doc_id, text in docs
    )
    doc_ids_nulls_last = sorted(
        (doc_id for doc_id, _ in docs), key=lambda x: (x is None, x)
    )
    assert [row.doc_id for row in rows] == doc_ids_nulls_last
    assert [row.n_tokens for row in rows] == list(map(len, ids))
    assert [row.start for row in rows] == list(
        accumulate(map(len, ids[:-1]), initial=0)
    )

    token_stream = sum(ids, [])
    manifest_entries = manifest.collect()
    assert len(manifest_entries) > 3
    for entry in manifest_entries:
        token_file = TokenFile(f"{output_dir}/{entry.file}")
        assert len(token_file) == entry.n_sequences
        for sequence_index in (len(token_file) - 1, 0, rng.randrange(len(token_file))):
            sequence, mask = token_file[sequence_index]
            expected = token_stream[entry.start :][: entry.n_tokens][
                4 * sequence_index :
            ][:4]
            assert sequence.tolist() == expected + [0] * (4 - len(expected))
            assert mask.tolist() == [i < len(expected) for i in range(4)]
            assert sequence.dtype == np.uint16 and not sequence.flags.owndata
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, docs), output_dir, tokenizer_path, end_id=2)


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocates_tokens_to_sections_by_rule(spark, small_batches, rule):
    rng, rows, expected = random.Random(2), [], []
    for doc_id in range(20):
        text = random_text(rng, 12, "inter nation al é 🐟 \n")
        boundaries = [0, *sorted(rng.choices(range(len(text) + 1), k=25)), len(text)]
        spans = list(zip(boundaries, boundaries[1:]))
        rows.append((doc_id, text, [("part", end - start) for start, end in spans]))
        section_by_char = [
            section_index
            for section_index, span in enumerate(spans)
            for _ in range(*span)
        ]
        sections_by_token = [
            section_by_char[start:end] for start, end in reference_encode(text).offsets
        ]
        select_section = {
            "first": min,
            "last": max,
            "largest": lambda x: max(x, key=x.count),
        }[rule]
        for section_index, span in enumerate(spans):
            allocated = [
                x for x in sections_by_token if select_section(x) == section_index
            ]
            counts = (
                len(allocated),
                sum(len(set(x)) > 1 for x in allocated),
                len(sections_by_token),
            )
            expected.append((doc_id, section_index, "part", *span, *counts))
    docs_df = make_df(
        spark, "doc_id long, text string, parts array<struct<a: string, b: int>>", rows
    )
    result = count_tokens_by_section(
        docs_df, col("parts"), resolve_tokenizer_path(BYTE_TOKENIZER), rule
    )
    assert collect_sorted_rows(result) == expected


def test_line_token_counts_sum_to_document_totals_for_edge_case_rows(spark):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    counts = count_tokens_by_section(
        documents(spark, EDGE_CASE_DOCS), line_sections(), tokenizer_path
    ).collect()
    totals = [
        (doc_id, len(reference_encode(text, WORD_TOKENIZER)))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    title_rows = [row for row in counts if row.name == "title"]
    assert sort_rows(
        (row.doc_id, row.document_tokens) for row in title_rows
    ) == sort_rows(totals)
    assert sum(row.n_tokens for row in counts) == sum(total for _, total in totals)


def test_handles_edge_case_sections_and_fields(spark):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    malformed_sections = [("a", None), None, ("b", -3), ("c", 99), ("d", 1)]
    rows = [
        (1, "one two", None),
        (2, "one two", []),
        (3, "one two", malformed_sections),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, sections array<struct<a: string, b: int>>",
        rows,
    )
    counts = collect_sorted_rows(
        count_tokens_by_section(docs_df, col("sections"), tokenizer_path)
    )
    assert [row[5] for row in counts] == [2, 2, 0, 0, 0, 2, 0]

    schema = "doc_id long, title string, note string, text string"
    fields_df = make_df(spark, schema, [(1, "one", None, "two")])
    counts = count_tokens_by_field(
        fields_df, ["note", "title", "text"], tokenizer_path, separator=" "
    )
    assert collect_sorted_rows(counts, "section", "name", "n_tokens", "n_crossing") == [
        (0, "note", 0, 0),
        (1, "title", 1, 1),
        (2, "text", 1, 1),
    ]
