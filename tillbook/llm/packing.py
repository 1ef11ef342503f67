"""Pack documents into bounded-length sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from tillbook.llm.corpus import whole_text
from tillbook.llm.packing_plan import plan_layouts
from tillbook.llm.texts import lengths_to_bounds, owners
from tillbook.llm.tokenizer import ids_as_bytes, shared_encoder
from tillbook.operators.ordered import add_row_numbers
from tillbook.session import checkpoint

SEQUENCE_CAPACITY = 4096

_RUN_COLUMNS = (
    "length",
    "first",
    "count",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids), where ``piece`` is the chunk index and ``ids``
    holds little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing
    only ``end_id``. Every row is chunked, including those with a null or duplicate id.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = get_encoder().encode(batch["text"]).ended_with(end_id)
            chunk_offsets = lengths_to_bounds(-(-np.diff(tokens.bounds) // capacity))
            doc_indices = owners(chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
            bounds = np.append(
                tokens.bounds[doc_indices] + chunk_indices * capacity, len(tokens.ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": ids_as_bytes(tokens.ids, bounds),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to (doc_id, piece, length) rows.

    Only the length histogram is collected to the driver, and only the resulting packing plan is
    broadcast; the size of both is bounded by the capacity. Chunks of equal length are assigned to
    slots in (doc_id, piece) order, and duplicate rows each get their own slot. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    length = coalesce(col("length").cast("long"), lit(0)).alias("length")
    keyed_chunks = checkpoint(
        chunks.select(length, "doc_id", "piece", struct("*").alias("row"))
    )
    runs = _runs(dict(keyed_chunks.groupBy("length").count().collect()), capacity)
    runs = spark.createDataFrame(pa.table(list(runs.T), _RUN_COLUMNS))

    rank = col("position") - col("first")
    sequence_id = col("first_sequence") + call_function(
        "div", rank, col("per_sequence")
    )
    offset = col("first_offset") + rank % col("per_sequence") * col("length")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        add_row_numbers(
            keyed_chunks, "position", ["length", "doc_id", "piece"], first=0
        )
        .join(broadcast(runs), "length")
        .where((rank >= 0) & (rank < col("count")))
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's chunks, returning (sequence_id, ids, doc_ids, offsets).

    ``offsets`` holds the start position of each chunk within the sequence.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
            "pieces.doc_id",
            "pieces.offset",
        )
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _runs(histogram: Mapping[int, int], capacity: int) -> np.ndarray:
    """Return the packing plan as rows of ``_RUN_COLUMNS``.

    Each row maps a run of equal-length chunks, numbered in length order, to sequences and offsets.
    """
    lengths = sorted(histogram)
    next_position = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=0))
    )
    runs, sequence_id = [], 0
    for layout in plan_layouts(histogram, capacity):
        offset = 0
        for length, per_sequence in layout.runs:
            count = per_sequence * layout.repeats
            runs.append(
                (
                    length,
                    next_position[length],
                    count,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_position[length] += count
            offset += per_sequence * length
        sequence_id += layout.repeats
    return np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS))
