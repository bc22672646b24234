"""Tests that raked sampling rates satisfy all target marginals and that samples match the rates."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm.mixing import (
    Margin,
    fit_mixture,
    lexical_topic,
    sample_mixture,
    with_copy_counts,
    word_count,
)
from docketry.llm.queries import MIX_MARGINS, MIX_TOKEN_SHARE, mixture_decisions
from tests.llm.samples import get_physical_plan, table

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_tokens long, text string"
SOURCES = Margin("source", {"web": 0.4, "books": 0.35, "code": 0.25})
LANGUAGES = Margin("lang", {"en": 1, "de": 1})


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(list(SOURCES.shares), [6, 3, 2], k=6000)
    rows = [
        (
            n,
            source,
            "de" if rng.random() < len(source) / 10 else "en",
            rng.randint(1, 99),
        )
        for n, source in enumerate(sources)
    ]
    return table(spark, DOCUMENT_SCHEMA, rows)


def shares(rows, label_col, weight_col):
    totals = Counter()
    for row in rows:
        totals[row[label_col]] += row.n_tokens * row[weight_col]
    return {label: tokens / totals.total() for label, tokens in totals.items()}


def test_rates_match_reference_raking_and_sample_matches_rates(corpus):
    mixture = fit_mixture(corpus, [SOURCES, LANGUAGES], token_share=0.4, tolerance=1e-5)
    rows = with_copy_counts(corpus, mixture).collect()
    cells = [
        ([*SOURCES.shares].index(r.source), [*LANGUAGES.shares].index(r.lang))
        for r in rows
    ]
    token_counts = np.zeros((3, 2))
    np.add.at(
        token_counts, tuple(zip(*cells, strict=True)), [row.n_tokens for row in rows]
    )
    fitted = token_counts.copy()
    for _ in range(100):
        fitted *= (np.array([0.4, 0.35, 0.25]) / fitted.sum(axis=1))[:, None]
        fitted *= 0.5 / fitted.sum(axis=0)
    rates = fitted * 0.4 * token_counts.sum() / token_counts
    assert [row.rate for row in rows] == pytest.approx(
        [rates[cell] for cell in cells], rel=1e-4
    )
    assert shares(rows, "source", "copies") == pytest.approx(SOURCES.shares, abs=0.03)
    assert shares(rows, "lang", "copies") == pytest.approx(
        {"en": 0.5, "de": 0.5}, abs=0.03
    )

    plan = get_physical_plan(sample_mixture(corpus, mixture))
    assert (
        "Exchange" not in plan.replace("BroadcastExchange", "") and "Python" not in plan
    )
    sample = sample_mixture(corpus.repartition(5), mixture).collect()
    assert sorted(row.doc_id for row in sample) == [
        row.doc_id for row in rows if row.copies
    ]


@pytest.mark.parametrize(
    ("max_epochs", "wanted"), [(1, (1, 4 / 9)), (3, (2.5, 2.5 / 9))]
)
def test_rare_source_is_capped_or_upsampled(spark, max_epochs, wanted):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "rare" if n < 10 else "web", None, 5) for n in range(100)],
    )
    mixture = fit_mixture(
        docs, [Margin("source", exponent=0)], 0.5, max_epochs=max_epochs
    )
    rates = {row.source: row.rate for row in with_copy_counts(docs, mixture).collect()}
    assert (rates["rare"], rates["web"]) == pytest.approx(wanted)
    copies = Counter(row.doc_id for row in sample_mixture(docs, mixture).collect())
    assert {copies[n] for n in range(10)} == ({1} if max_epochs == 1 else {2, 3})


def test_fit_terminates_and_reports_error_for_conflicting_margins(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(1, "web", "en", 50), (2, "books", "de", 50)])
    mixture = fit_mixture(
        docs, [Margin("source", {"web": 9, "books": 1}), LANGUAGES], 0.2
    )
    assert mixture.error == pytest.approx(0.4)
    assert [
        row.rate for row in with_copy_counts(docs, mixture).collect()
    ] == pytest.approx([0.2, 0.2])


@pytest.mark.parametrize("is_huge", [False, True])
def test_high_cardinality_labels_meet_target_shares(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rows = [(n, "hot", "en" if n % 3 else "de", 50) for n in range(2000)]
    rows += [(n, f"host-{n}", "en", 1 + n % 90) for n in range(2000, 4000)]
    rows += [(-n, f"host-{n}", "de", 1 + n % 30) for n in range(2000, 4000)]
    docs = table(spark, DOCUMENT_SCHEMA, rows).withColumn(
        "notes", F.expr("map('id', doc_id)")
    )
    mixture = fit_mixture(docs, [LANGUAGES, Margin("source", exponent=0.5)], 0.05)
    decisions = with_copy_counts(docs, mixture).withColumn("one", F.lit(1)).collect()
    weights = {
        label: share**0.5 for label, share in shares(decisions, "source", "one").items()
    }
    total = sum(weights.values())
    assert len(decisions) == len(rows)
    assert shares(decisions, "source", "rate") == pytest.approx(
        {label: weight / total for label, weight in weights.items()}, rel=1e-6
    )
    assert shares(decisions, "lang", "rate") == pytest.approx(
        {"en": 0.5, "de": 0.5}, abs=1e-4
    )


def test_excess_budget_of_capped_labels_is_redistributed_iteratively(spark):
    docs = table(
        spark, DOCUMENT_SCHEMA, [(n, str(n), None, n) for n in (10, 110, 140, 740)]
    )
    decisions = with_copy_counts(
        docs, fit_mixture(docs, [Margin("source", exponent=0)], 0.42)
    ).collect()
    assert [row.rate * row.n_tokens for row in decisions] == pytest.approx(
        [10, 110, 140, 160]
    )


def test_assigns_rates_to_unseen_labels(spark):
    fit_df = table(spark, DOCUMENT_SCHEMA, [(1, "web", "en", 9)])
    mixture = fit_mixture(fit_df, [SOURCES, Margin("lang")], 0.3)
    unseen_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(2, "web", "de"), (3, "books", "en"), (4, "unwanted", "en")],
    )
    rates = [row.rate for row in with_copy_counts(unseen_df, mixture).collect()]
    assert rates == pytest.approx([0.3, 0.3, 0])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, None, None, 30),
        (1, "", None, 10),
        (1, "", None, 10),
        (2, "web", None, 100),
    ]
    rows += [(3, "web", None, None), (4, "web", None, -7), (5, "unwanted", None, 50)]
    docs = table(
        spark,
        f"{DOCUMENT_SCHEMA}, rate string, tokens int, label_0 int, level int",
        rows,
    )
    mixture = fit_mixture(docs, [Margin("source", {"": 1, "web": 1, "absent": 1})], 0.5)
    decisions = with_copy_counts(docs, mixture).collect()
    assert [row.rate for row in decisions] == pytest.approx([1, 1, 1, 0.5, 0.5, 0.5, 0])
    sample = sample_mixture(docs, mixture)
    assert sample.dtypes == docs.dtypes
    assert [row.doc_id for row in sample.collect()] == [
        row.doc_id for row in decisions if row.copies
    ]


@pytest.mark.parametrize("rows", [[], [(1, "web", "en", 0)]])
def test_rates_default_to_token_share_without_tokens(spark, rows):
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    decisions = with_copy_counts(
        docs, fit_mixture(docs, [SOURCES, Margin("lang")], 0.3)
    ).collect()
    assert [row.rate for row in decisions] == [0.3] * len(rows)


def test_word_count_and_topic_handle_edge_case_texts(spark):
    texts = [None, "", " a\tbc\n", "lengthy words", "a lengthy " * 100_000]
    columns = word_count(F.col("text")), lexical_topic(F.col("text"))
    rows = table(spark, "text string", zip(texts)).select(*columns).collect()
    counts, topics = zip(*rows, strict=True)
    assert counts == (0, 0, 2, 2, 200_000)
    assert topics[:3] == (None, None, None)
    assert topics[3] == topics[4] is not None


def test_training_mix_satisfies_all_margins(spark, medium_tables):
    rows = mixture_decisions(spark, medium_tables).withColumn("one", F.lit(1)).collect()
    mix_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert mix_tokens == pytest.approx(
        MIX_TOKEN_SHARE * sum(row.n_tokens for row in rows), rel=2e-3
    )
    for margin in MIX_MARGINS:
        weights = {
            k: v**margin.exponent for k, v in shares(rows, margin.column, "one").items()
        }
        expected = {
            label: weight / sum(weights.values()) for label, weight in weights.items()
        }
        assert shares(rows, margin.column, "probability") == pytest.approx(
            expected, abs=2e-3
        )
