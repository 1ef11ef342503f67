"""Word-based language identification with backoff to character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification", 2016.

Frequent words and all n-grams are broadcast. The remaining training words are stored in a table
that is joined to the documents' words, so only out-of-vocabulary words back off to n-grams.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    when,
    xxhash64,
)

from tillbook.llm.corpus import (
    prepare_workers,
    unique_column_name,
    whole_text,
    with_struct_fields,
)
from tillbook.llm.frequencies import (
    collect_frequent_terms,
    ngram_counts,
    relative_term_frequencies,
    word_counts,
)
from tillbook.llm.texts import (
    lengths_to_bounds,
    character_ngrams,
    tokenize_words,
    lookup_indices,
)
from tillbook.operators.joins import broadcast_if_small
from tillbook.session import checkpoint, new_scratch_path
from tillbook.sources.files import scratch_folder, stored

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MIN_RELATIVE_FREQUENCY = 5e-6
MIN_SCORE = 0.6


@dataclass(frozen=True)
class LogFrequencies:
    """The log frequency of each known term (rows) in each language (columns)."""

    terms: pa.Array
    values: np.ndarray

    @classmethod
    def of(
        cls, frequencies: pa.Table, languages: Sequence[str], unseen_frequency: float
    ) -> LogFrequencies:
        """Build the matrix from (group, term, share) rows, filling gaps with ``unseen_frequency``."""
        terms = frequencies["term"].combine_chunks().dictionary_encode()
        columns = lookup_indices(
            frequencies["group"].combine_chunks(), pa.array(languages, pa.string())
        )
        values = np.full(
            (len(terms.dictionary), len(languages)), unseen_frequency, np.float32
        )
        values[terms.indices.to_numpy(), columns] = frequencies["share"].to_numpy()
        return cls(terms.dictionary, np.log(values))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies of words and of character n-grams, the latter keyed by length.

    ``words`` holds the frequent words. ``rare_words`` (word, gains) holds the hash of every other
    training word and its gain per language: its log frequency minus its n-gram backoff score.
    """

    languages: Sequence[str]
    words: LogFrequencies
    ngrams: dict[int, LogFrequencies]
    rare_words: DataFrame | None = None

    def predict(
        self, texts: pa.Array, gains: np.ndarray | None = None
    ) -> pa.StructArray:
        """Return each text's most likely language and its probability under a uniform prior.

        ``gains`` has shape (texts, languages) and holds the mean gain over each text's words that
        are not in ``words``.
        """
        if self.rare_words is not None and gains is None:
            raise ValueError("this model keeps words in a table; use identify_language")
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = tokenize_words(texts)
            vocab_scores = self.word_scores(words.vocabulary)
            text_indices = words.owners
            totals = np.stack(
                [
                    np.bincount(text_indices, x[words.codes], len(texts))
                    for x in vocab_scores.T
                ]
            )
            if gains is not None:
                is_rare = lookup_indices(words.vocabulary, self.words.terms) < 0
                totals = totals + gains.T * np.bincount(
                    text_indices, is_rare[words.codes], len(texts)
                )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            best_indices[has_letter] = totals.argmax(axis=0)[has_letter]
            scores[has_letter] = (
                1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)[has_letter]
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return each word's log frequency per language.

        Words not in ``self.words`` back off to the mean over their longest known n-grams.
        """
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        rows = lookup_indices(words, self.words.terms)
        scores[rows >= 0] = self.words.values[rows[rows >= 0]]
        unscored = np.flatnonzero(rows < 0)
        for size in sorted(self.ngrams, reverse=True):
            ngrams, word_indices = character_ngrams(words.take(unscored), size)
            rows = lookup_indices(ngrams, self.ngrams[size].terms)
            word_indices = word_indices[rows >= 0]
            rows = rows[rows >= 0]
            n_known = np.bincount(word_indices, minlength=len(unscored))
            for language_index, values in enumerate(self.ngrams[size].values.T):
                sums = np.bincount(word_indices, values[rows], len(unscored))
                scores[unscored, language_index] = sums / np.maximum(n_known, 1)
            unscored = unscored[n_known == 0]
        return scores


def fit_language_model(
    docs: DataFrame,
    max_ngram_length: int = MAX_NGRAM_LENGTH,
    min_share: float = MIN_RELATIVE_FREQUENCY,
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of all documents with a non-null ``lang``.

    A word is broadcast if its relative frequency is at least ``min_share`` in any language. The
    rest are written to a new folder under the session's shared scratch folder. The threshold does
    not affect predictions.
    """
    spark = docs.sparkSession
    with scratch_folder(spark) as scratch_dir:
        labelled = docs.where(col("lang").isNotNull())
        word_table = stored(word_counts(labelled, col("lang")), f"{scratch_dir}/words")
        ngram_table = stored(
            ngram_counts(word_table, max_ngram_length), f"{scratch_dir}/ngrams"
        )
        # Exclude the padding unigram: it carries no signal for a word in an unknown script.
        ngram_freqs = relative_term_frequencies(
            ngram_table.where(col("term") != " "), length("term")
        ).toArrow()
        languages = sorted(ngram_freqs["group"].unique().to_pylist())

        def build_log_frequencies(size: int) -> LogFrequencies:
            subset = ngram_freqs.filter(
                pc.equal(pc.utf8_length(ngram_freqs["term"]), size)
            )
            return LogFrequencies.of(
                subset,
                languages,
                _unseen_term_frequency(pc.min(subset["share"]).as_py()),
            )

        ngrams = {
            size: build_log_frequencies(size) for size in range(1, max_ngram_length + 1)
        }
        word_freqs = relative_term_frequencies(word_table)
        unseen_frequency = _unseen_term_frequency(
            word_freqs.agg(F.min("share")).first()[0]
        )
        terms = pa.table(
            {"term": collect_frequent_terms(word_table, min_share)["term"].unique()}
        )
        frequent_terms = broadcast(spark.createDataFrame(terms, "term string"))
        frequent_words = word_freqs.join(frequent_terms, "term", "left_semi").toArrow()
        model = LanguageModel(
            languages,
            LogFrequencies.of(frequent_words, languages, unseen_frequency),
            ngrams,
        )
        if len(frequent_words) == word_table.count():
            return model
        gains = _compute_word_gains(
            word_freqs.join(frequent_terms, "term", "left_anti"),
            model,
            unseen_frequency,
        )
        return replace(
            model, rare_words=stored(gains, new_scratch_path(spark, "words"))
        )


def _unseen_term_frequency(min_frequency: float | None) -> float:
    return (min_frequency or 1) / 10


def _compute_word_gains(
    frequencies: DataFrame, model: LanguageModel, unseen_frequency: float
) -> DataFrame:
    """Return (word, gains) from the (group, term, share) rows of words not in ``model.words``."""
    broadcast_model = frequencies.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<float>")
    def compute_gains(terms: pa.Array, language_freqs: pa.Array) -> pa.Array:
        scores = broadcast_model.value.word_scores(terms)
        values = (
            np.log(language_freqs.flatten().to_numpy().astype(np.float32))
            - scores.ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(terms) + 1) * scores.shape[1], values
        )

    freq_cols = (
        when(col("group") == x, col("share")).otherwise(unseen_frequency)
        for x in model.languages
    )
    words = frequencies.groupBy("term").agg(
        array(*map(F.max, freq_cols)).alias("shares")
    )
    return words.select(
        xxhash64("term").alias("word"), compute_gains("term", "shares").alias("gains")
    )


def _compute_text_gains(
    docs: DataFrame, rare_words: DataFrame, broadcast_model: Broadcast
) -> DataFrame:
    """Return (digest, gains): the mean gains of each text's rare words.

    Duplicate texts do not affect the means.
    """

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = tokenize_words(batch["text"])
            is_rare = (
                lookup_indices(words.vocabulary, broadcast_model.value.words.terms) < 0
            )[words.codes]
            terms = words.vocabulary.take(words.codes[is_rare]).cast(batch["text"].type)
            terms = pa.ListArray.from_arrays(
                lengths_to_bounds(is_rare)[words.bounds], terms
            )
            yield pa.record_batch({"digest": batch["digest"], "terms": terms})

    language_indices = range(len(broadcast_model.value.languages))
    mean_gains = (
        avg(coalesce(get("gains", index), lit(0))) for index in language_indices
    )
    return (
        docs.select(xxhash64(whole_text()).alias("digest"), whole_text().alias("text"))
        .mapInArrow(extract_rare_words, "digest long, terms array<string>")
        .select("digest", explode("terms").alias("term"))
        .select("digest", xxhash64("term").alias("word"))
        .join(rare_words, "word", "left")
        .groupBy("digest")
        .agg(array(*mean_gains).alias("gains"))
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted language as ``language_col`` and a score from 0 to 1 as ``score_col``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    is empty. Ties (e.g. for an unseen script) resolve to the first language alphabetically.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, rare_words=None)
    )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, gains: pa.Array) -> pa.Array:
        shape = len(texts), len(broadcast_model.value.languages)
        return broadcast_model.value.predict(
            texts, gains.flatten().to_numpy().reshape(shape)
        )

    digest_col = unique_column_name(docs, "text_digest")
    gains_col = unique_column_name(docs, "word_gains")
    gains = array_repeat(lit(0.0), len(model.languages))
    if model.rare_words is not None:
        text_gains = checkpoint(
            _compute_text_gains(docs, model.rare_words, broadcast_model)
        ).toDF(digest_col, gains_col)
        join_condition = xxhash64(whole_text()) == col(digest_col)
        docs = docs.join(broadcast_if_small(text_gains), join_condition, "left")
        gains = coalesce(gains_col, gains)
    result_schema = f"struct<`{language_col}`: string, `{score_col}`: double>"
    return with_struct_fields(
        docs, predict(whole_text(), gains).cast(result_schema)
    ).drop(digest_col, gains_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of ``languages``, setting ``lang`` to the prediction.

    ``languages`` defaults to all of the model's languages. Documents that are undetermined or
    score below ``min_score`` are dropped.
    """
    score_col = unique_column_name(docs, "score")
    is_allowed = col("lang").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted = (
        is_allowed & (col("lang") != UNDETERMINED) & (col(score_col) >= min_score)
    )
    return (
        identify_language(docs, model, "lang", score_col)
        .where(is_accepted)
        .drop(score_col)
    )
