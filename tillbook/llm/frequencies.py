"""Corpus-wide word and character n-gram counts, and bounded-size summaries of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.llm.corpus import prepare_workers, whole_text
from tillbook.llm.texts import character_ngrams, tokenize_words
from tillbook.operators.joins import broadcast_if_small
from tillbook.session import checkpoint


def word_counts(docs: DataFrame, group: Column) -> DataFrame:
    """Count each lowercased word in each document group, returning (group, term, n)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = tokenize_words(batch["text"])
            groups = batch["group"].dictionary_encode()
            shape = len(groups.dictionary), max(len(words.vocabulary), 1)
            pairs = groups.indices.to_numpy()[words.owners], words.codes
            flat_indices, counts = np.unique(
                np.ravel_multi_index(pairs, shape), return_counts=True
            )
            group_codes, word_codes = np.unravel_index(flat_indices, shape)
            columns = groups.dictionary.take(group_codes), words.vocabulary.take(
                word_codes
            )
            yield _make_counts_batch(*columns, counts)

    prepare_workers(docs.sparkSession)
    texts = docs.select(group.cast("string").alias("group"), whole_text().alias("text"))
    return _sum_term_counts(
        texts.mapInArrow(count_words, "group string, term string, n long")
    )


def ngram_counts(words: DataFrame, max_length: int) -> DataFrame:
    """Count character n-grams of length 1 to ``max_length``, returning (group, term, n).

    ``words`` is the output of :func:`word_counts`.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in range(1, max_length + 1):
                ngrams, rows = character_ngrams(batch["term"], size)
                counts = _make_counts_batch(
                    batch["group"].take(rows), ngrams, batch["n"].take(rows)
                )
                grouped = pa.table(counts).group_by(
                    ["group", "term"], use_threads=False
                )
                sums = grouped.aggregate([("n", "sum")])
                yield from sums.rename_columns({"n_sum": "n"}).to_batches()

    return _sum_term_counts(words.mapInArrow(count_ngrams, words.schema))


def relative_term_frequencies(
    counts: DataFrame, kind: Column | None = None
) -> DataFrame:
    """Return (group, term, n, share), where ``share`` is the term's relative frequency per group.

    If ``kind`` is given (e.g. the n-gram length), frequencies are normalised per group and kind.
    """
    counts = counts.withColumn("kind", lit("all") if kind is None else kind)
    totals = checkpoint(counts.groupBy("group", "kind").agg(F.sum("n").alias("total")))
    return counts.join(broadcast_if_small(totals), ["group", "kind"]).select(
        "group", "term", "n", (col("n") / col("total")).alias("share")
    )


def collect_frequent_terms(counts: DataFrame, min_share: float) -> pa.Table:
    """Collect the :func:`relative_term_frequencies` rows with a share of at least ``min_share``.

    At most ``1 / min_share`` terms per group can qualify, regardless of corpus size.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    return relative_term_frequencies(counts).where(col("share") >= min_share).toArrow()


def _make_counts_batch(
    groups: pa.Array, terms: pa.Array, counts: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"group": groups, "term": terms.cast(groups.type), "n": counts}
    )


def _sum_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("group", "term").agg(F.sum("n").alias("n"))
