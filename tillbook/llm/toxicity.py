"""Score documents for toxicity after normalising obfuscated spellings.

Texts are first deobfuscated by :mod:`tillbook.llm.deobfuscation`. Words and stems that are far more
frequent in toxic documents are selected as *markers*, the features of a logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    lit,
    log,
    struct,
    xxhash64,
)

from tillbook.llm.corpus import (
    hash_sample,
    prepare_workers,
    whole_text,
    with_struct_fields,
)
from tillbook.llm.deobfuscation import Decoder, fit_decoder
from tillbook.llm.texts import tokenize_words, owners, lookup_indices, expand_ranges
from tillbook.operators.joins import broadcast_if_small
from tillbook.session import checkpoint
from tillbook.sources.files import scratch_folder, stored

MAX_LABELS = 50_000
MAX_MARKERS = 20_000
STEM_LENGTHS = (4, 5, 6, 7)

# A marker's minimum log-likelihood ratio against chance, and the scale of the prior on the weights.
_MIN_EVIDENCE = 3.0
_WEIGHT_SCALE = 60.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log odds are ``bias + sum(marker weights) / sqrt(n_words + 1)``."""

    decoder: Decoder
    markers: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, marker_indices, scale = _find_marker_occurrences(
            self.decoder.restore(texts), self.markers
        )
        log_odds = (
            self.bias
            + np.bincount(text_indices, self.weights[marker_indices], len(texts))
            * scale
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_markers: int = MAX_MARKERS,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels`` (doc_id, toxic).

    The classifier is trained on at most ``max_labels`` labelled ids, sampled by hash, using the
    ``max_markers`` most significant markers. Labels containing a null are ignored, an id is toxic
    if any of its labels is, and identical texts are deduplicated. If there are no markers, e.g.
    when a class has no examples, every text scores the toxic base rate (0 without any examples).
    """
    decoder = fit_decoder(docs)
    is_toxic = F.max((col("toxic").cast("int") > 0).cast("int")).alias("label")
    doc_labels = labels.groupBy("doc_id").agg(is_toxic).dropna()
    sampled_labels = checkpoint(hash_sample(doc_labels, xxhash64("doc_id"), max_labels))
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("text").agg(F.max("label").alias("label"))
    with scratch_folder(docs.sparkSession) as temp_dir:
        examples = stored(
            deobfuscate_texts(deduplicated, decoder).select("restored", "label"),
            temp_dir,
        )
        toxic_rate = examples.agg(avg("label")).first()[0] or 0.0
        markers = (
            _select_markers(examples, toxic_rate, max_markers)
            if 0 < toxic_rate < 1
            else []
        )
        if markers:
            weights, bias = _fit_logistic_regression(examples, markers)
        else:
            weights, bias = np.empty(0), np.log(
                (toxic_rate + 1e-9) / (1 - toxic_rate + 1e-9)
            )
    return ToxicityModel(decoder, pa.array(markers, pa.string()), weights, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1. Null or empty texts score like texts without markers."""
    broadcast_model = _broadcast_model(docs, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return with_struct_fields(docs, struct(score(whole_text()).alias("score")))


def deobfuscate_texts(docs: DataFrame, decoder: Decoder) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated text (empty for null)."""
    broadcast_decoder = _broadcast_model(docs, decoder)

    @arrow_udf("string")
    def deobfuscate(texts: pa.Array) -> pa.Array:
        return broadcast_decoder.value.restore(texts).cast(texts.type)

    return docs.withColumn("restored", deobfuscate(whole_text()))


def _broadcast_model(docs: DataFrame, model: ToxicityModel | Decoder) -> Broadcast:
    prepare_workers(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(model)


def _select_markers(examples: DataFrame, toxic_rate: float, limit: int) -> list[str]:
    """Select terms that occur mostly in toxic documents, ranked by log-likelihood ratio."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, text_indices, term_indices, _ = _extract_terms(batch["restored"])
            term_indices, text_indices = np.divmod(
                np.unique_counts(term_indices * len(batch) + text_indices).values,
                len(batch),
            )
            toxic_counts = np.bincount(
                term_indices[batch["label"].to_numpy()[text_indices] > 0],
                minlength=len(terms),
            )
            terms = terms.cast(batch["restored"].type)
            yield pa.record_batch(
                {"term": terms, "n": np.bincount(term_indices), "toxic": toxic_counts}
            )

    n_docs, n_toxic = col("n"), col("toxic")
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / (n_docs * prior)), lit(0))
        for observed, prior in (
            (n_toxic, toxic_rate),
            (n_docs - n_toxic, 1 - toxic_rate),
        )
    )
    top_terms = (
        examples.mapInArrow(
            count_document_frequencies, "term string, n long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum(n_docs).alias("n"), F.sum(n_toxic).alias("toxic"))
        .where(
            (n_toxic >= n_docs * (1 + toxic_rate) / 2)
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(limit)
    )
    return [row.term for row in top_terms.collect()]


def _fit_logistic_regression(
    examples: DataFrame, markers: Sequence[str]
) -> tuple[np.ndarray, float]:
    """Fit the classifier and return the marker weights and the bias."""
    vocabulary = pa.array(markers)

    @arrow_udf("found array<string>, scale double")
    def extract_features(texts: pa.Array) -> pa.Array:
        text_indices, marker_indices, scale = _find_marker_occurrences(
            texts, vocabulary
        )
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        matched_markers = pa.ListArray.from_arrays(
            bounds, vocabulary.take(marker_indices)
        )
        return pa.StructArray.from_arrays([matched_markers, scale], ["found", "scale"])

    train_df = checkpoint(
        with_struct_fields(examples, extract_features("restored")).drop("restored")
    )
    train_df = CountVectorizerModel.from_vocabulary(
        list(markers), "found", "counts"
    ).transform(train_df)
    train_df = Interaction(
        inputCols=["counts", "scale"], outputCol="features"
    ).transform(train_df)
    l2_penalty = 1 / (examples.count() * _WEIGHT_SCALE**2)
    model = LogisticRegression(
        regParam=l2_penalty, standardization=False, maxIter=40
    ).fit(train_df)
    return model.coefficients.toArray(), model.intercept


def _extract_terms(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Extract words and their stems (written ``stem-``) from the texts.

    Return the distinct terms, the text and term index of each occurrence, and each text's word
    count.
    """
    words = tokenize_words(texts)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    stemmable_indices = [np.flatnonzero(lengths > length) for length in STEM_LENGTHS]
    stems = (
        pc.utf8_replace_slice(vocabulary.take(indices), length, 2**31, "-")
        for length, indices in zip(STEM_LENGTHS, stemmable_indices)
    )
    terms = pa.concat_arrays([vocabulary, *stems]).dictionary_encode()
    term_to_word = np.concatenate([np.arange(len(vocabulary)), *stemmable_indices])
    sort_order = np.argsort(term_to_word, kind="stable")
    term_offsets = np.searchsorted(
        term_to_word[sort_order], np.arange(len(vocabulary) + 1)
    )
    positions, bounds = expand_ranges(
        term_offsets[words.codes], term_offsets[words.codes + 1]
    )
    term_indices = terms.indices.to_numpy().astype(np.int64)[sort_order][positions]
    return (
        terms.dictionary,
        owners(bounds[words.bounds]),
        term_indices,
        np.diff(words.bounds),
    )


def _find_marker_occurrences(
    texts: pa.Array, markers: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's text and marker index, and each text's length normalisation factor."""
    terms, text_indices, term_indices, n_words = _extract_terms(texts)
    marker_indices = lookup_indices(terms, markers)[term_indices]
    return (
        text_indices[marker_indices >= 0],
        marker_indices[marker_indices >= 0],
        1 / np.sqrt(n_words + 1),
    )
