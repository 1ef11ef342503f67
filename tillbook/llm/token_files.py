"""Store token ids in Arrow files that a trainer can memory-map for random access.

A token directory contains files in the Arrow IPC file format (a stream of record batches with a
footer) and a Parquet ``manifest``. Each row of a file is one sequence:

* ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for larger vocabularies;
* ``attention_mask``: a fixed-size list of booleans, false only for padding at the end of a file;
* ``documents``: the ``doc_id`` of each document that ends in the sequence, and its ``end`` as a
  token offset in the file. The end-of-document token alone cannot delimit documents, because it
  can also occur within a text.

Each task attempt writes to a unique file name, and only successful attempts are recorded in the
manifest. A lost executor therefore leaves at most an orphaned file that readers never open.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillbook.llm.corpus import prepare_workers, whole_text
from tillbook.llm.tokenizer import Tokens, ids_as_bytes, shared_encoder
from tillbook.operators.ordered import OrderedGroups
from tillbook.session import checkpoint
from tillbook.sources.files import HadoopDirectory, stored

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 512

_MANIFEST_SCHEMA = (
    "part long, file string, n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENT_TYPE = pa.struct([("doc_id", pa.int64()), ("end", pa.int64())])


class TokenFile:
    """Random-access reader for the sequences in one file. Zero-copy for local files."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_uri(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        source = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._batch_size = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return last_batch_idx * self._batch_size + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views into the file."""
        batch_idx, row_idx = divmod(index, self._batch_size)
        if not 0 <= batch_idx < self._reader.num_record_batches:
            raise IndexError(index)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def documents(self, start: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield (doc_id, start, n_tokens, ids) batches, with token offsets counted from ``start``."""
        buffer, buffer_offset = np.empty(0, np.uint32), 0
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            unpadded = (
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            buffer = np.append(buffer, unpadded.to_numpy())
            doc_ids, ends = batch["documents"].flatten().flatten()
            bounds = np.append(buffer_offset, ends.to_numpy())
            ids = ids_as_bytes(buffer, bounds - buffer_offset)
            columns = [doc_ids, start + bounds[:-1], np.diff(bounds), ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            buffer = buffer[bounds[-1] - buffer_offset :]
            buffer_offset = bounds[-1]


def write_token_files(
    docs: DataFrame,
    directory: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    Returns the manifest, with one row per file: (part, file, n_documents, n_tokens, n_sequences,
    start), where ``start`` is the number of tokens in all preceding files. ``directory`` must not
    already contain a manifest, and must be accessible to executors through ``pyarrow.fs``.

    A null or empty text is written as just ``end_id``. Null document ids sort last, ties are broken
    by a hash of the text, and duplicate rows are preserved. Empty input produces no token files.
    """
    spark = docs.sparkSession
    output_dir = HadoopDirectory(spark, directory)
    if output_dir.has("manifest"):
        raise FileExistsError(f"{output_dir.path} already holds token files")
    directory, get_encoder = output_dir.path, shared_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"part-{partition_id:06}-{uuid.uuid4().hex}.arrow"
        encoded_batches = (
            (batch["doc_id"], get_encoder().encode(batch["text"]).ended_with(end_id))
            for batch in chain([first_batch], batches)
        )
        schema = _file_schema(max(get_encoder().largest_id, end_id), sequence_length)
        file_stats = _write_file(f"{directory}/{file_name}", schema, encoded_batches)
        yield pa.RecordBatch.from_pylist(
            [{"part": partition_id, "file": file_name, **file_stats}]
        )

    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    files = checkpoint(
        docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    with_running_sum = (
        OrderedGroups.of(files, [], ["part"]).running_sum("start", col("n_tokens")).rows
    )
    manifest = with_running_sum.withColumn("start", col("start") - col("n_tokens"))
    return stored(manifest, f"{directory}/manifest")


def read_token_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) for every document in a token directory.

    ``start`` is the number of tokens in all preceding documents, excluding padding. ``ids`` holds
    little-endian unsigned 32-bit integers, including the end-of-document token.
    """
    prepare_workers(spark)
    directory = HadoopDirectory(spark, directory).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenFile(f"{directory}/{entry['file']}").documents(
                entry["start"]
            )

    manifest = spark.read.parquet(f"{directory}/manifest")
    partitioned_by_file = manifest.repartitionById(
        max(manifest.count(), 1), col("part").cast("int")
    )
    return partitioned_by_file.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _file_schema(max_token_id: int, sequence_length: int) -> pa.Schema:
    columns = {
        "input_ids": pa.list_(
            pa.uint16() if max_token_id < 2**16 else pa.uint32(), sequence_length
        ),
        "attention_mask": pa.list_(pa.bool_(), sequence_length),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
    return pa.schema(columns, {"sequences_per_batch": str(SEQUENCES_PER_BATCH)})


def _write_file(
    uri: str, schema: pa.Schema, encoded_batches: Iterable[tuple[pa.Array, Tokens]]
) -> dict[str, int]:
    """Pack documents into fixed-size record batches, write them and return the file's counts."""
    sequence_length = schema.field("input_ids").type.list_size
    tokens_per_batch = sequence_length * SEQUENCES_PER_BATCH
    ids = np.empty(0, np.uint32)
    documents = pa.array([], _DOCUMENT_TYPE)
    n_tokens = n_documents = 0
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for doc_ids, tokens in encoded_batches:
            ends = n_tokens + tokens.bounds[1:]
            new_documents = pa.StructArray.from_arrays(
                [doc_ids, ends], type=_DOCUMENT_TYPE
            )
            ids, documents = np.append(ids, tokens.ids), pa.concat_arrays(
                [documents, new_documents]
            )
            n_tokens, n_documents = n_tokens + len(tokens.ids), n_documents + len(
                doc_ids
            )
            while len(ids) > tokens_per_batch:
                batch = _build_sequence_batch(
                    schema, ids[:tokens_per_batch], documents, n_tokens - len(ids)
                )
                writer.write_batch(batch)
                ids, documents = (
                    ids[tokens_per_batch:],
                    documents[len(batch["documents"].flatten()) :],
                )
        writer.write_batch(
            _build_sequence_batch(schema, ids, documents, n_tokens - len(ids))
        )
    return {
        "n_documents": n_documents,
        "n_tokens": n_tokens,
        "n_sequences": -(-n_tokens // sequence_length),
    }


def _build_sequence_batch(
    schema: pa.Schema, ids: np.ndarray, documents: pa.StructArray, start_offset: int
) -> pa.RecordBatch:
    """Build a batch of padded sequences, each listing the ``documents`` that end in it.

    ``start_offset`` is the token offset of ``ids`` within the file.
    """
    ids_type = schema.field("input_ids").type
    sequence_length = ids_type.list_size
    padded_ids = pa.array(
        np.pad(ids, (0, -len(ids) % sequence_length)), ids_type.value_type
    )
    attention_mask = pa.array(np.arange(len(padded_ids)) < len(ids))
    sequence_bounds = start_offset + np.arange(0, len(padded_ids) + 1, sequence_length)
    document_offsets = np.searchsorted(
        documents.field("end").to_numpy(), sequence_bounds, side="right"
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(values, sequence_length)
        for values in (padded_ids, attention_mask)
    ]
    return pa.record_batch(
        [*columns, pa.ListArray.from_arrays(document_offsets, documents)], schema=schema
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a URI's filesystem and path.

    Hadoop does not escape the paths in its URIs, so local paths are used verbatim.
    """
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)
