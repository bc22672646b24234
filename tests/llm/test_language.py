"""Tests for language identification: held-out accuracy, sparsity, calibration and determinism."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm.char_grams import CharNgramHasher
from docketry.llm.ftrl import Ftrl, fit_temperature, softmax
from docketry.llm.language import (
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from docketry.llm.queries import language_predictions, read_corpus_table
from tests.llm.samples import DOCUMENT_SCHEMA, SYLLABLES, generate_text, table

SMALL_TRAINING_CONFIG = TrainingConfig(
    sample_rows=240, shards=2, grams=CharNgramHasher(bits=14)
)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), [20, 4, 1], k=600)
    rows = [
        (n, generate_text(rng, rng.randint(1, 60), lang), lang)
        for n, lang in enumerate(languages)
    ]
    rows += [rows[0]] * 200 + [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "kalo", None),
    ]
    return table(spark, DOCUMENT_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus, SMALL_TRAINING_CONFIG)


def test_identifies_unseen_texts_of_varying_length(model):
    rng = random.Random(1)
    assert model.languages == tuple(SYLLABLES)
    for lang in SYLLABLES:
        assert {
            model.predict(generate_text(rng, n, lang))[0] for n in (2, 5, 50, 5000) * 5
        } == {lang}


def test_prediction_does_not_truncate_long_text(model):
    text = "ka " * 100_000 + generate_text(random.Random(2), 100_000, "bb")
    assert model.predict(text)[0] == "bb"


def test_idf_uses_all_labelled_texts_not_just_the_sample(corpus, model):
    texts = [row.text for row in corpus.collect() if row.lang in SYLLABLES and row.text]
    features = np.concatenate(
        [SMALL_TRAINING_CONFIG.grams.counts(text)[0] for text in texts]
    )
    doc_frequencies = np.bincount(features, minlength=SMALL_TRAINING_CONFIG.grams.size)
    expected = (doc_frequencies > 0) * (
        1 + np.log((1 + len(texts)) / (1 + doc_frequencies))
    )
    assert model.idf == pytest.approx(expected)


def test_training_is_independent_of_ids_order_and_partitioning(corpus, model):
    retrained = train_language_model(
        corpus.withColumn("doc_id", F.lit(0)).repartition(7), SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(retrained.weights, model.weights)
    assert retrained.temperature == model.temperature


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(random.Random(3), 200, "cc")
    unchunked = CharNgramHasher().counts(text)
    monkeypatch.setattr("docketry.llm.char_grams._CHARS_AT_ONCE", 7)
    assert np.array_equal(CharNgramHasher().counts(text), unchunked)
    assert unchunked[1].sum() == 4 * (len(text) + 2) - 6


def test_unregularized_ftrl_matches_adagrad():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    rng = np.random.default_rng(0)
    state = np.zeros((4, 2, 3))
    weights = np.zeros((4, 3))
    squared_grad_sum = np.zeros((4, 3))
    for values, label in zip(
        rng.normal(size=(30, 4)), rng.integers(3, size=30), strict=True
    ):
        ftrl.learn(state, np.arange(4), values, label)
        gradient = np.outer(values, softmax(values @ weights) - np.eye(3)[label])
        squared_grad_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_grad_sum)) * gradient
    assert ftrl.weights(state) == pytest.approx(weights)


def test_l1_penalty_zeroes_uninformative_features():
    ftrl = Ftrl(l1=0.5)
    rng = np.random.default_rng(1)
    state = np.zeros((50, 2, 2))
    for label in rng.integers(2, size=300):
        ftrl.learn(
            state, np.array([label, rng.integers(2, 50)]), np.array([1, 0.2]), label
        )
    assert np.flatnonzero(ftrl.weights(state).any(axis=1)).tolist() == [0, 1]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(size=(4000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_identifies_and_filters_edge_case_rows_with_conflicting_columns(spark, model):
    text = generate_text(random.Random(4), 30, "bb")
    rows = [
        (1, None, "aa"),
        (2, "", "aa"),
        (3, "12 ½ _!", "aa"),
        (4, text, None),
        (4, text, "bb"),
    ]
    docs_df = table(spark, f"{DOCUMENT_SCHEMA}, score string, `row` int", rows)
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == ["und", "und", "und", "bb", "bb"]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and 0.9 < predictions[
        3
    ].score <= 1
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row[:3] for row in filtered_df.collect()] == [(4, text, "bb")] * 2
    assert filter_by_language_score(docs_df, model, least_score=1.1).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, "word", None), (2, "12", None)]])
def test_model_without_labels_predicts_und_and_skips_score_threshold(spark, rows):
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    empty_model = train_language_model(docs_df, SMALL_TRAINING_CONFIG)
    predictions = identify_languages(docs_df, empty_model).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0)] * len(
        rows
    )
    assert [
        row[:3] for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == rows[:1]


def test_trains_on_single_labelled_text(spark):
    single_doc_model = train_language_model(
        table(spark, DOCUMENT_SCHEMA, [(1, "word", "xx")]), SMALL_TRAINING_CONFIG
    )
    assert single_doc_model.predict("other") == ("xx", 1.0)


def test_held_out_accuracy_on_sample_documents(spark, medium_tables):
    docs_df = read_corpus_table(spark, medium_tables, "documents")
    rows = language_predictions(spark, medium_tables).join(docs_df, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out])
    assert len(rows) == docs_df.count() and 0.15 < len(held_out) / len(rows) < 0.25
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)
