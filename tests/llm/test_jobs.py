"""Tests for the jobs and the pipeline on sample data, edge cases and empty tables."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tests.llm.support import CONFLICTING_COLUMN_NAMES
from tests.support import make_arrow_table, assert_same_rows, collect_sorted_rows
from tillbook.jobs import discover_jobs
from tillbook.llm import queries
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.tokenizer import resolve_tokenizer_path
from tillbook.sql import get_equivalent_sql

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(
        f"`{name}` string" for name in (*CONFLICTING_COLUMN_NAMES, "score", "n_removed")
    ),
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def write_corpus(output_dir: Path, **tables: list) -> str:
    for name, schema in TABLES.items():
        table = make_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("job", [*discover_jobs([queries]).values()])
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_contamination_matches_equivalent_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(get_equivalent_sql(queries.benchmark_contamination))
    result = queries.benchmark_contamination(spark, sample_dir)
    assert (
        result.columns == expected.columns
        and not result.where("contaminated").isEmpty()
    )
    assert_same_rows(result.collect(), expected.fetchall())


def test_language_accuracy_on_held_out_set(spark, sample_dir):
    held_out_df = queries.language_predictions(spark, sample_dir).where("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert np.mean([row.lang == row.lang_pred for row in labelled_df.collect()]) >= 0.99


def test_toxicity_f1_score_on_held_out_set(spark, sample_dir):
    held_out_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    f1_score = (
        2
        * F.sum(col("toxic") * col("predicted"))
        / (F.sum("toxic") + F.sum("predicted"))
    )
    assert labelled_df.agg(f1_score).first()[0] >= 0.7


def test_token_file_checksums(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(queries.arrow_token_files(spark, tiny_dir)) == expected
