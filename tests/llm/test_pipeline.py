"""Tests that every pipeline stage takes effect and handles edge-case and empty input."""

import random

import pytest

import corpus_pipeline
from docketry.scratch import stored
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    mutate_text,
    table,
)

CONFLICTING_COLUMNS_SCHEMA = "score int, topic int, n_tokens string, `row` int, salt int, rate int, token_ids int"


def test_end_to_end_run_drops_rows_rejected_by_each_stage(spark, tmp_path, merged_ids):
    rng = random.Random(0)
    languages = rng.choices(list(SYLLABLES), k=300)
    clean = [
        (n, generate_text(rng, 120, lang), lang, "hot" if n % 5 else "small")
        for n, lang in enumerate(languages)
    ]
    duplicates = [
        (1000 + n, mutate_text(rng, text, n % 2), *rest)
        for n, text, *rest in clean[:60]
    ]
    numeric_only = [(2000 + n, f"{n} 1 2 3", "aa", "small") for n in range(20)]
    docs = table(spark, DOCUMENT_SCHEMA, clean + duplicates + numeric_only)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(row.token_ids == merged_ids(clean[row.doc_id][1]) for row in rows)
    assert all(row.round_trips for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows) == pytest.approx(180, abs=25)
    assert sum(row.source == "small" for row in rows) / len(rows) == pytest.approx(
        1 / 3, abs=0.06
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rng = random.Random(1)
    rows = [
        (n, text, "aa", "web")
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 50_000)])
    ]
    rows += [(20, generate_text(rng, 9, "bb"), "bb", None)] * 3 + [
        (None, "no id"),
        (None, None),
    ]
    docs = table(spark, f"{DOCUMENT_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}", rows)
    result, empty_result = (
        stored(stage(spark, df, "")) for df in (docs, docs.limit(0))
    )
    assert empty_result.isEmpty() and empty_result.dtypes == result.dtypes
    if name == "bpe_encoding":
        assert [row.round_trips for row in result.collect()] == [True] * len(rows)
    else:
        assert result.dtypes == docs.dtypes
        output_rows = {row[:2] for row in result.collect()}
        assert output_rows and output_rows <= {row[:2] for row in rows}
