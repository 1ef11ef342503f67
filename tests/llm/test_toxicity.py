"""Tests for toxicity scoring and deobfuscation, using synthetic insults and obfuscations."""

from __future__ import annotations

import math
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    random_text,
)
from tests.support import make_df, collect_sorted_rows
from tillbook.llm.corpus import hash_sample
from tillbook.llm.deobfuscation import fit_decoder, build_lattice
from tillbook.llm.toxicity import fit_toxicity_model, deobfuscate_texts, score_toxicity

INSULTS = ["idiot", "stupid", "loser", "fool"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_insults(rng: random.Random, insults: list[str]) -> str:
    phrases = [f"{random_text(rng, 10)} {word}" for word in insults]
    return " ".join([*phrases, random_text(rng, 20), "a good day"])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
    docs = [
        (doc_id, make_text_with_insults(rng, rng.sample(INSULTS, 2 * toxic)))
        for doc_id, toxic in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (9000, 0), (123_456, 1)]
    labels_df = make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    return fit_toxicity_model(documents(spark, docs + EDGE_CASE_DOCS), labels_df)


@pytest.mark.parametrize(
    ("typed", "meant"),
    [
        ("1d10t", "idiot"),
        ("$tup!d l0$3r!!", "stupid loser!!"),
        ("st*pid f00l.", "stupid fool."),
        ("good s t u p i d day", "good stupid day"),
        ("l 0 s 3 r, good day", "loser, good day"),
        ("a f o o l", "a fool"),
        ("I.D.I.O.T and lo-ser", "idiot and loser"),
        ("stuuuupiiiid foooool", "stupid fool"),
        ("idioot", "idiot"),
        ("A good-day, 2024 (good)!\n\t$5", "a good-day, 2024 (good)!\n\t$5"),
    ],
)
def test_restore_decodes_obfuscations_and_preserves_plain_text(model, typed, meant):
    assert model.decoder.restore(pa.array(["x", typed, "", "y"])).tolist() == [
        "x",
        meant,
        "",
        "y",
    ]


@given(typed=st.text("idot10!$ .*", max_size=7).map(str.strip))
def test_viterbi_finds_minimum_cost_path(model, typed):
    costs: dict[str, float] = {}
    for path in product(*build_lattice(typed)):
        candidate = "".join(fragment for fragment, _ in path)
        cost = model.decoder.cost(candidate) + sum(cost for _, cost in path)
        costs[candidate] = min(cost, costs.get(candidate, math.inf))
    assert costs[model.decoder.decode(typed)] == pytest.approx(min(costs.values()))


@given(texts=st.lists(st.text("fol0 é.\n", max_size=12), max_size=4))
def test_restore_is_independent_of_batching(model, texts):
    unbatched = [model.decoder.restore(pa.array([text]))[0].as_py() for text in texts]
    assert model.decoder.restore(pa.array(texts, pa.string())).tolist() == unbatched


def test_detects_plain_and_obfuscated_insults_in_held_out_texts(spark, model):
    rng = random.Random(2)
    cases = [
        [],
        [],
        [],
        ["idiot", "fool"],
        ["1d10t", "l o s e r"],
        ["$tuuuup1d", "F.O.O.L"],
    ] * 5
    docs = documents(
        spark, enumerate(make_text_with_insults(rng, insults) for insults in cases)
    )
    scores = collect_sorted_rows(score_toxicity(docs, model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [bool(insults) for insults in cases]


def test_decodes_rare_word_in_large_corpus(spark):
    docs = [*enumerate(["a good day " * 20_000] * 30), (30, "vixily")]
    decoder = fit_decoder(documents(spark, docs))
    assert decoder.decode("v1xi1y") == "vixily"


def test_hash_sample_returns_smallest_hashes_regardless_of_partitioning(spark):
    sorted_by_hash = spark.range(2000).orderBy(xxhash64("id")).collect()
    for size, num_partitions in [(10, 1), (10, 7), (5000, 3)]:
        df = spark.range(2000, numPartitions=num_partitions)
        assert hash_sample(df, xxhash64("id"), size).collect() == sorted_by_hash[:size]


def test_handles_edge_case_documents(spark, model):
    docs = documents(spark, [*EDGE_CASE_DOCS, (1, "a1" * 20_000)])
    rows = deobfuscate_texts(score_toxicity(docs, model), model.decoder).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1 and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert {row.restored for row in rows if not row.text} == {""}
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 1)], 1), ([(1, 1), (2, 0)], 0.5)]
)
def test_score_equals_base_rate_without_marker_terms(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, "two")])
    model = fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert model.score(pa.array(["one", ""])) == pytest.approx(score, abs=1e-6)
