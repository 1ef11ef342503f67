from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)
from tests.support import make_df, sort_rows, collect_sorted_rows
from tillbook.llm.frequencies import collect_frequent_terms, ngram_counts, word_counts
from tillbook.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo schü ber ung ß",
    "cc": "до ре ми фа соль ля",
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for _ in range(5)
    ]
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [*rows, (None, "aa"), ("no label", None)])
    )


def test_word_and_ngram_counts_match_reference(spark, small_batches):
    docs = [*EDGE_CASE_DOCS[:-1], (1, "It's café time, it IS"), (2, "a")]
    lowercase_texts = [
        (text or "").replace("İ", "I").replace("Σ", "σ").lower() for _, text in docs
    ]
    words = [
        word
        for text in lowercase_texts
        for word in regex.findall(r"[\p{L}\p{M}]+", text)
    ]
    padded_words = [f" {word} " for word in words]
    ngrams = [
        x[i : i + n]
        for x in padded_words
        for n in range(1, 5)
        for i in range(len(x) + 1 - n)
    ]
    counts_df = word_counts(documents(spark, docs), lit("all"))
    assert dict(collect_sorted_rows(counts_df, "term", "n")) == Counter(words)
    assert dict(
        collect_sorted_rows(ngram_counts(counts_df, 4), "term", "n")
    ) == Counter(ngrams)
    frequent_words = {word for word in words if words.count(word) >= 0.05 * len(words)}
    assert (
        set(collect_frequent_terms(counts_df, 0.05)["term"].to_pylist())
        == frequent_words
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rng = random.Random(2)
    labels = [*SYLLABLES_BY_LANGUAGE] * 20
    docs = enumerate(
        random_text(rng, 8, SYLLABLES_BY_LANGUAGE[lang]).title() for lang in labels
    )
    result = identify_language(documents(spark, docs), model)
    assert collect_sorted_rows(result, "doc_id", "lang_pred") == list(enumerate(labels))


def test_known_words_take_precedence_over_ngrams(spark):
    rows = [("abab xyxy xyxy xyxy", "aa"), ("ababa babab xyxy xyxy", "bb")]
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    texts = pa.array(["abab", "ababab", "qbq", "xyxy"])
    known, unseen, short, shared = model.predict(texts).tolist()
    assert [x["lang_pred"] for x in (known, unseen, short, shared)] == [
        "aa",
        "bb",
        "bb",
        "aa",
    ]
    assert math.isclose(shared["score"], 3 / 5, rel_tol=1e-6)


def test_rare_word_scores_match_between_join_and_broadcast(spark):
    rows = [("abab shared" + " xyxy" * 20, "aa"), ("ababa babab shared " * 7, "bb")]
    texts = ["abab", "abab", "abab ababab abab xyxy", "shared", "ababab"]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_DOCS])

    def fit_and_predict(min_share: float) -> list:
        model = fit_language_model(
            make_df(spark, LABELLED_SCHEMA, rows), min_share=min_share
        )
        result = identify_language(docs_df, model).orderBy("doc_id", "text").collect()
        assert_extra_columns_preserved(result)
        return result

    joined_rows = fit_and_predict(0.2)
    broadcast_rows = fit_and_predict(1e-9)
    assert [row.lang_pred for row in joined_rows if row.text == "abab"] == ["aa", "aa"]
    assert [row[:-1] for row in joined_rows] == [row[:-1] for row in broadcast_rows]
    assert [x.score for x in joined_rows] == pytest.approx(
        [x.score for x in broadcast_rows], rel=1e-5
    )


def test_handles_edge_case_rows(spark, model):
    rows = identify_language(
        documents(spark, [*EDGE_CASE_DOCS, (1, "漢字"), (2, "́")]), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 2
    for row in rows:
        has_letter = regex.search(r"\p{L}", row.text or "")
        assert (
            row.lang_pred in SYLLABLES_BY_LANGUAGE and 0 < row.score <= 1
            if has_letter
            else row[-2:] == ("und", 0)
        )
    assert [row[-2:] for row in rows if row.doc_id == 1] == [
        ("aa", pytest.approx(1 / 3))
    ]
    assert_extra_columns_preserved(rows)


def test_language_filter_drops_rejected_documents(spark, model):
    rows = [(1, "mine suta"), (2, "доре фасоль"), (3, "漢字"), (4, "42"), (5, None)]
    docs_df = documents(spark, rows).withColumn("score", lit("mine"))
    filtered_rows = collect_sorted_rows(
        filter_by_language(docs_df, model), "doc_id", "lang", "score"
    )
    assert filtered_rows == sort_rows([(1, "aa", "mine"), (2, "cc", "mine")])
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, languages=["cc"]), "doc_id"
    ) == [(2,)]


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_df(spark, LABELLED_SCHEMA, [("some words", None)])
    assert collect_sorted_rows(
        identify_language(docs_df, fit_language_model(docs_df)), "lang_pred"
    ) == [("und",)]
