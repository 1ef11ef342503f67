"""Detect and remove benchmark contamination in training documents.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Documents are streamed through a suffix automaton of the benchmark items, so the corpus
is never shuffled. A match counts once it reaches a minimum length or covers enough of an item; an
item n-gram of that length is called a *window*.

The benchmark is split into blocks of bounded size. If it fits in one block, the automaton is
broadcast. Otherwise the automata are built in tasks and checkpointed. A prefilter over all blocks
then skips documents that cannot contain a window, and the remaining candidates are bundled and
cross joined with the automata. Both strategies give the same result and scan the corpus at most
twice.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.automaton import SuffixAutomaton
from tillbook.llm.corpus import (
    BATCH_BYTES,
    prepare_workers,
    unique_column_name,
    whole_text,
    with_struct_fields,
)
from tillbook.llm.texts import (
    Words,
    lengths_to_bounds,
    byte_to_char_offsets,
    owners,
    lookup_indices,
    runs,
    to_utf8_buffers,
)
from tillbook.llm.window_filter import FILTER_PARTS_SCHEMA, WindowFilter, merged_parts
from tillbook.operators.ordered import OrderedGroups
from tillbook.session import checkpoint

BLOCK_BYTES = 4 * 2**20
# The filter grows with the benchmark up to this cap, and stays selective to about twice that size.
MAX_FILTER_BYTES = 64 * 2**20

_BUNDLE_BYTES = 8 * 2**20
_MAX_FILTER_TASKS = 256
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_HITS_SCHEMA = f"spans array<struct<{', '.join(f'{x} long' for x in _SPAN_FIELDS)}>>, items array<string>"
_MATCH_RESULT_SCHEMA = f"n_words long, n_hit long, {_HITS_SCHEMA}, cleaned string"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for counting a match and for dropping a document.

    A match counts at ``min_words`` words, or fewer if it covers ``item_coverage`` of an item. A
    document is dropped if matches cover more than ``document_coverage`` of its words.
    """

    min_words: int = 10
    item_coverage: float = 1.0
    document_coverage: float = 0.5

    def window_size(self, n_item_words: int) -> int:
        """Return the minimum match length for an item of ``n_item_words`` words."""
        return max(min(self.min_words, math.ceil(self.item_coverage * n_item_words)), 1)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the ``items`` (item_id, text).

    * ``n_words`` and ``n_hit``: the word count, and the number of words in any matched window;
    * ``spans``: runs of matched words, as (first_word, end_word) and in characters (start, end);
    * ``items``: the IDs of items with a matched window, as sorted distinct strings;
    * ``cleaned``: the text with each span replaced by a newline; null if nothing matched.

    Null texts have no words. Items without words match nothing, and rows with the same ID count as
    one item. An item with a null ID still matches but is not listed in ``items``.
    """
    annotated_docs, result_col = _with_match_results(
        docs, items, thresholds, block_bytes
    )
    return with_struct_fields(annotated_docs, col(result_col)).drop(result_col)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, or drop the document.

    Documents with no match, including null and empty ones, are returned unchanged.
    """
    annotated_docs, result_col = _with_match_results(
        docs, items, thresholds, block_bytes
    )
    result = col(result_col)
    retained_docs = annotated_docs.where(
        result.n_hit <= result.n_words * thresholds.document_coverage
    )
    return retained_docs.withColumn("text", coalesce(result.cleaned, "text")).drop(
        result_col
    )


class _BlockMatcher:
    """Matches texts against one block of items.

    ``alone`` means this is the only block. Only then can the matcher verify that a text is clean
    after span removal.
    """

    def __init__(
        self, items: pa.Table, thresholds: ContaminationThresholds, alone: bool
    ):
        words, window_sizes = _words_and_window_sizes(items, thresholds)
        sequences = [
            words.codes[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._automaton = SuffixAutomaton(sequences, window_sizes)
        self._alone = alone
        self._shortest = min(
            (size for size, seq in zip(window_sizes, sequences) if seq), default=1
        )
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].to_pylist()

    def examine(self, texts: pa.Array, prior_hits: pa.Array) -> pa.StructArray:
        """Return match results for a batch of texts, merged with other blocks' ``prior_hits``."""
        words, hit_mask, items = self._scan(texts)
        for row, hits_by_block in enumerate(prior_hits.to_pylist()):
            for hits in hits_by_block or ():
                items[row].update(hits["items"])
                for span in hits["spans"]:
                    hit_mask[words.bounds[row] :][
                        span["first_word"] : span["end_word"]
                    ] = True

        starts, ends = runs(hit_mask, words.bounds)
        span_bounds = np.searchsorted(starts, words.bounds)
        row, (data, text_bounds) = owners(span_bounds), to_utf8_buffers(texts)
        byte_offsets = np.stack(
            [text_bounds[row], words.starts[starts], words.ends[ends - 1]]
        )
        text_starts, *char_offsets = byte_to_char_offsets(data, byte_offsets)
        fields = [*([starts, ends] - words.bounds[row]), *(char_offsets - text_starts)]
        results = {
            "n_words": np.diff(words.bounds),
            "n_hit": np.diff(lengths_to_bounds(ends - starts)[span_bounds]),
            "spans": pa.ListArray.from_arrays(
                span_bounds, pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
            ),
            "items": pa.array(
                [sorted(items[row] - {None}) for row in range(len(texts))],
                pa.list_(pa.string()),
            ),
            "cleaned": pa.array(self._cleaned(texts, words, hit_mask), pa.string()),
        }
        return pa.record_batch(results).to_struct_array()

    def _scan(self, texts: pa.Array) -> tuple[Words, np.ndarray, dict[int, set[str]]]:
        """Return the tokenised texts, a mask of matched words and the matched item IDs per text.

        An out-of-vocabulary word resets the automaton, so only runs of in-vocabulary words that
        are long enough to contain a window are scanned.
        """
        words = _normalised_words(texts)
        codes = lookup_indices(words.vocabulary, self._vocabulary)[words.codes]
        starts, ends = runs(codes >= 0, words.bounds)
        long_enough = ends - starts >= self._shortest
        starts = starts[long_enough]
        ends = ends[long_enough]
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        hit_mask = np.zeros(len(codes), bool)
        items = defaultdict(set)
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
            windows, item_indices = self._automaton.find_windows(
                codes[start:end].tolist()
            )
            items[row].update(self._item_ids[item_idx] for item_idx in item_indices)
            for window_start, window_end in windows:
                hit_mask[start + window_start : start + window_end] = True
        return words, hit_mask, items

    def _cleaned(
        self, texts: pa.Array, words: Words, hit_mask: np.ndarray
    ) -> list[str | None]:
        """Remove matched words. If this is the only block, repeat while new matches appear."""
        cleaned: list[str | None] = [None] * len(texts)
        rows = range(len(texts))
        while remaining := _remove_matched_spans(texts, words, hit_mask):
            rows, texts = [rows[row] for row in remaining], pa.array(remaining.values())
            for row, text in zip(rows, remaining.values()):
                cleaned[row] = text
            if not self._alone:
                break
            words, hit_mask, _ = self._scan(texts)
        return cleaned


def _normalised_words(texts: pa.Array) -> Words:
    data, bounds = to_utf8_buffers(pc.ascii_lower(texts))
    return Words.where(data, bounds, _IS_WORD_BYTE[data])


def _words_and_window_sizes(
    items: pa.Table, thresholds: ContaminationThresholds
) -> tuple[Words, list[int]]:
    words = _normalised_words(items["text"].combine_chunks())
    return words, [
        thresholds.window_size(count) for count in np.diff(words.bounds).tolist()
    ]


def _remove_matched_spans(
    texts: pa.Array, words: Words, hit_mask: np.ndarray
) -> dict[int, str]:
    """Map the row index of each matched text to its unmatched segments, joined by newlines."""
    data, bounds = to_utf8_buffers(texts)
    starts, ends = runs(hit_mask, words.bounds)
    span_offsets = defaultdict(list)
    for row, start, end in zip(
        np.searchsorted(words.bounds, starts, "right") - 1, starts, ends
    ):
        span_offsets[int(row)] += [words.starts[start], words.ends[end - 1]]

    def join_segments(offsets: Sequence[int]) -> str:
        segments = (
            data[start:end].tobytes().decode()
            for start, end in zip(offsets[::2], offsets[1::2])
        )
        return "\n".join(filter(None, segments))

    return {
        row: join_segments([bounds[row], *offsets, bounds[row + 1]])
        for row, offsets in span_offsets.items()
    }


def _with_match_results(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds,
    block_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with a struct column of match results, and that column's name."""
    prepare_workers(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    result_col = unique_column_name(docs, "findings")
    blocks, n_blocks = _assign_item_blocks(items, block_bytes)
    if n_blocks == 1:
        matcher = broadcast(_BlockMatcher(blocks.toArrow(), thresholds, alone=True))
        return docs.withColumn(result_col, _match_block(matcher)), result_col

    window_filter = _build_window_filter(
        blocks, thresholds, min(n_blocks * block_bytes, MAX_FILTER_BYTES)
    )
    matchers = _build_serialized_matchers(blocks, thresholds)
    prefiltered = docs.withColumn(
        result_col, _prefilter_match_result(broadcast(window_filter))
    )
    is_clean = col(result_col).isNotNull()
    row_id_col = unique_column_name(docs, "serial")
    candidates = prefiltered.where(~is_clean).drop(result_col)
    candidates = checkpoint(
        candidates.withColumn(row_id_col, monotonically_increasing_id())
    )
    results = _match_until_clean(
        candidates.select(col(row_id_col).alias("serial"), "text"), matchers
    )
    annotated_candidates = candidates.join(
        results.toDF(row_id_col, result_col), row_id_col
    ).drop(row_id_col)
    return prefiltered.where(is_clean).union(annotated_candidates), result_col


def _build_window_filter(
    items: DataFrame, thresholds: ContaminationThresholds, n_bytes: int
) -> WindowFilter:
    """Build the prefilter for all items, populating and merging partial filters on executors."""

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_filter = WindowFilter(n_bytes)
        for batch in batches:
            partial_filter.add(*_words_and_window_sizes(pa.table(batch), thresholds))
        yield partial_filter.parts()

    parts = (
        items.select("text")
        .coalesce(_MAX_FILTER_TASKS)
        .mapInArrow(build_partial_filter, FILTER_PARTS_SCHEMA)
    )
    window_filter = WindowFilter(n_bytes)
    for part in (
        parts.groupBy("start").applyInArrow(merged_parts, FILTER_PARTS_SCHEMA).collect()
    ):
        window_filter.add_part(*part)
    return window_filter


def _build_serialized_matchers(
    blocks: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Return one row per block, containing its pickled ``matcher``."""

    def build_matcher(items: pa.Table) -> pa.Table:
        return pa.table(
            {"matcher": [pickle.dumps(_BlockMatcher(items, thresholds, alone=False))]}
        )

    return checkpoint(
        blocks.groupBy("block").applyInArrow(build_matcher, "matcher binary")
    )


def _match_block(matcher: Broadcast, prior_hits: Column | None = None) -> Column:
    """Match ``text`` against one block and merge in the ``prior_hits`` from other blocks."""

    @arrow_udf(_MATCH_RESULT_SCHEMA)
    def match_texts(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return matcher.value.examine(texts, hits)

    return explode(
        array(
            match_texts(
                whole_text(), lit(prior_hits).cast(f"array<struct<{_HITS_SCHEMA}>>")
            )
        )
    )


def _prefilter_match_result(window_filter: Broadcast) -> Column:
    """Return a no-match result if ``text`` cannot contain a window, otherwise null."""

    @arrow_udf("long")
    def count_words_if_clean(texts: pa.Array) -> pa.Array:
        words = _normalised_words(texts)
        return pa.array(np.diff(words.bounds), mask=window_filter.value.suspects(words))

    def build_empty_result(n_words: Column) -> Column:
        result = struct(n_words, lit(0), array(), array(), lit(None))
        return when(n_words.isNotNull(), result.cast(f"struct<{_MATCH_RESULT_SCHEMA}>"))

    return explode(
        transform(array(count_words_if_clean(whole_text())), build_empty_result)
    )


def _match_until_clean(texts: DataFrame, matchers: DataFrame) -> DataFrame:
    """Map (serial, text) to (serial, found), repeating while span removal creates new matches.

    Every removal reduces the word count, so ``n_words`` identifies a text's first and last pass.
    """
    passes = [_match_all_blocks(texts, matchers)]
    while not (contaminated := passes[-1].where("found.n_hit > 0")).isEmpty():
        remaining_texts = contaminated.select(
            "serial", col("found.cleaned").alias("text")
        )
        passes.append(
            _match_all_blocks(remaining_texts, matchers).where("found.n_hit > 0")
        )
    final_text = min_by("found.cleaned", "found.n_words")
    result = max_by("found", "found.n_words").withField("cleaned", final_text)
    return reduce(DataFrame.union, passes).groupBy("serial").agg(result.alias("found"))


def _match_all_blocks(texts: DataFrame, matchers: DataFrame) -> DataFrame:
    """Map (serial, text) to (serial, found), merging all blocks' hits in a single removal pass."""

    def match_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pickled, bundle in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            matcher = pickle.loads(pickled.as_buffer())
            rows = bundle.values
            chunk_size = math.ceil(len(rows) / (rows.nbytes // BATCH_BYTES + 1))
            for start in range(0, len(rows), chunk_size):
                row_ids, chunk_texts = rows.slice(start, chunk_size).flatten()
                result = matcher.examine(chunk_texts, pa.nulls(len(chunk_texts)))
                hits = {
                    "serial": row_ids,
                    **{name: result.field(name) for name in ("spans", "items")},
                }
                yield pa.record_batch(hits).filter(pc.greater(result.field("n_hit"), 0))

    n_bundles = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BUNDLE_BYTES + 1
    bundles = checkpoint(
        texts.groupBy(pmod(xxhash64("serial"), n_bundles).alias("number"))
        .agg(collect_list(struct("serial", whole_text().alias("text"))).alias("bundle"))
        .repartition(n_bundles, "number")
        .select("bundle")
    )
    matcher_bundle_pairs = matchers.crossJoin(bundles.hint("shuffle_replicate_nl"))
    hits = matcher_bundle_pairs.mapInArrow(
        match_bundles, f"serial long, {_HITS_SCHEMA}"
    ).groupBy("serial")
    prior_hits = hits.agg(collect_list(struct("spans", "items")).alias("earlier"))
    # A matcher with no items only merges the hits passed to it.
    empty_items = pa.table(
        dict.fromkeys(("item_id", "text"), pa.array([], pa.string()))
    )
    merger = texts.sparkSession.sparkContext.broadcast(
        _BlockMatcher(empty_items, ContaminationThresholds(), alone=False)
    )
    result = _match_block(merger, col("earlier")).alias("found")
    return checkpoint(texts.join(prior_hits, "serial", "left").select("serial", result))


def _assign_item_blocks(items: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the distinct items and the block count, adding ``block`` if there are several.

    A block may exceed ``block_bytes``, but by less than the size of one item.
    """
    items = items.select(
        col("item_id").cast("string"), whole_text().alias("text")
    ).distinct()
    item_bytes = octet_length("text") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return items, 1
    with_offsets = (
        OrderedGroups.of(items, [], ["item_id", "text"])
        .running_sum("end", item_bytes)
        .rows
    )
    with_blocks = checkpoint(
        with_offsets.withColumn("block", floor((col("end") - 1) / block_bytes))
    )
    return with_blocks, math.ceil(total_bytes / block_bytes)
