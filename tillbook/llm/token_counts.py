"""Count a document's tokens by section or field.

Tokens can cross section boundaries, so encoding each section separately would give wrong counts.
Instead, each document is encoded once in full, and the character spans of its tokens are
interval-joined to the sections. Both sides of the join are in the same row, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.corpus import whole_text
from tillbook.llm.texts import lengths_to_bounds, owners, expand_ranges
from tillbook.llm.tokenizer import shared_encoder

# A token that crosses a boundary is allocated to the section containing its first character, its
# last character, or the largest overlap (ties go to the earlier section).
ALLOCATION_RULES = ("first", "last", "largest")

_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, n_crossing long, document_tokens long"
)


def line_sections() -> Column:
    """Return one section per line of ``text``, newline included: ``title`` first, then ``body``."""

    def to_section(line: Column, index: Column) -> Column:
        return _section_struct(
            when(index == 0, "title").otherwise("body"), F.length(line) + 1
        )

    return transform(split(whole_text(), "\n"), to_section)


def count_tokens_by_field(
    docs: DataFrame,
    fields: Sequence[str],
    tokenizer_path: str,
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Concatenate ``fields`` and count the tokens in each with :func:`count_tokens_by_section`.

    Nulls are treated as empty strings. Each separator counts towards the preceding field.
    """
    sections = (
        _section_struct(lit(x), F.length(whole_text(x)) + len(separator))
        for x in fields
    )
    text = concat_ws(separator, *map(whole_text, fields))
    concatenated = docs.select(
        "doc_id", text.alias("text"), array(*sections).alias("sections")
    )
    return count_tokens_by_section(concatenated, col("sections"), tokenizer_path, rule)


def count_tokens_by_section(
    docs: DataFrame, sections: Column, tokenizer_path: str, rule: str = "largest"
) -> DataFrame:
    """Return (doc_id, section, name, start, end, n_tokens, n_crossing, document_tokens) per section.

    ``sections`` is an array of (name, length in characters) describing consecutive sections from
    the start of the text. Sections are clipped to the text, and the last one extends to its end. A
    null or negative length counts as 0. A document with no sections gets a single unnamed one.

    Each token is counted once, so ``n_tokens`` sums to ``document_tokens``. ``n_crossing`` is the
    number of boundary-crossing tokens allocated to the section by ``rule``; see
    ``ALLOCATION_RULES``. A null or empty text yields sections with zero tokens, and duplicate rows
    are counted separately.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(
            f"unknown rule {rule!r}; use one of {', '.join(ALLOCATION_RULES)}"
        )
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path, with_spans=True)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = get_encoder().encode(batch["text"])
            names, lengths = batch["sections"].flatten().flatten()
            bounds = lengths_to_bounds(batch["sections"].value_lengths().to_numpy())
            text_bounds = lengths_to_bounds(pc.utf8_length(batch["text"]).to_numpy())
            section_offsets = _section_boundaries(
                lengths.fill_null(0).to_numpy(), bounds, text_bounds
            )
            section_idx, crossing_idx = _assign_tokens_to_sections(
                tokens.spans, section_offsets, rule
            )
            row_idx = owners(bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "section": (np.arange(len(row_idx)) - bounds[row_idx]).astype(
                        np.int32
                    ),
                    "name": names,
                    "start": section_offsets[:-1] - text_bounds[row_idx],
                    "end": section_offsets[1:] - text_bounds[row_idx],
                    "n_tokens": np.bincount(section_idx, minlength=len(row_idx)),
                    "n_crossing": np.bincount(
                        section_idx[crossing_idx], minlength=len(row_idx)
                    ),
                    "document_tokens": np.diff(tokens.bounds)[row_idx],
                }
            )

    typed_sections = sections.cast("array<struct<name: string, length: long>>").alias(
        "sections"
    )
    default_sections = array(_section_struct(lit(None), lit(0)))
    return (
        docs.select(
            col("doc_id").cast("long"), whole_text().alias("text"), typed_sections
        )
        .withColumn(
            "sections",
            when(size("sections") > 0, col("sections")).otherwise(default_sections),
        )
        .mapInArrow(count_tokens, _COUNTS_SCHEMA)
    )


def _section_struct(name: Column, length: Column) -> Column:
    return struct(
        name.cast("string").alias("name"), length.cast("long").alias("length")
    )


def _section_boundaries(
    lengths: np.ndarray, bounds: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return the section boundaries as character offsets from the start of the batch."""
    row_idx = owners(bounds)
    cum_lengths = lengths_to_bounds(np.clip(lengths, 0, np.diff(text_bounds)[row_idx]))
    ends = np.minimum(
        text_bounds[row_idx] + cum_lengths[1:] - cum_lengths[bounds[row_idx]],
        text_bounds[row_idx + 1],
    )
    ends[bounds[1:] - 1] = text_bounds[1:]
    return np.append(0, ends)


def _assign_tokens_to_sections(
    spans: np.ndarray, section_offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index, and the indices of tokens that cross a boundary."""
    starts, ends = spans.T
    first_section = np.searchsorted(section_offsets, starts, side="right") - 1
    crossing_idx = np.flatnonzero(ends > section_offsets[first_section + 1])
    last_section = (
        np.searchsorted(section_offsets, ends[crossing_idx] - 1, side="right") - 1
    )
    section_idx = first_section.copy()
    if rule == "last":
        section_idx[crossing_idx] = last_section
    elif rule == "largest":
        candidates, bounds = expand_ranges(
            first_section[crossing_idx], last_section + 1
        )
        token_idx = crossing_idx[owners(bounds)]
        overlap_end = np.minimum(ends[token_idx], section_offsets[candidates + 1])
        overlap = overlap_end - np.maximum(
            starts[token_idx], section_offsets[candidates]
        )
        section_idx[crossing_idx] = candidates[
            np.lexsort((candidates, -overlap, token_idx))[bounds[:-1]]
        ]
    return section_idx, crossing_idx
