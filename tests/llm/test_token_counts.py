"""Tests that incremental token counts match a full recount of the edited text."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docketry.llm.bpe import Tokenizer
from docketry.llm.token_counts import TokenTree, apply_edits, count_tokens
from tests.llm.samples import EDGE_CASE_TEXTS, get_physical_plan, generate_text, table

# Characters whose pre-tokenization depends on the adjacent characters.
TOKENIZER_EDGE_CHARS = "'lrves  \n1.é"
EDITS_SCHEMA = "edits array<struct<start int, n_deleted int, inserted string>>"


@pytest.mark.parametrize("seed", range(20))
def test_token_count_is_correct_after_each_edit(tokenizer, merged_ids, seed):
    rng = random.Random(seed)
    text = "".join(rng.choices(TOKENIZER_EDGE_CHARS, k=rng.choice([0, 5, 400])))
    serialized = TokenTree(tokenizer, text).saved()
    for _ in range(150):
        start = rng.randint(0, len(text))
        n_deleted = rng.choice([0, 0, 1, 2, 30, 300])
        inserted = "".join(
            rng.choices(TOKENIZER_EDGE_CHARS, k=rng.choice([0, 1, 1, 2, 9, 250]))
        )
        tree = TokenTree(tokenizer, text, serialized)
        assert tree.encoded_chars == 0
        tree.edit(start, n_deleted, inserted)
        text = text[:start] + inserted + text[start + n_deleted :]
        serialized = tree.saved()
        assert (tree.text, tree.n_tokens) == (text, len(merged_ids(text)))


@settings(max_examples=60)
@given(
    st.text(TOKENIZER_EDGE_CHARS, min_size=1, max_size=3),
    st.sampled_from(["'l", "'r.", "a  ", "'", " \n"]),
)
def test_token_count_is_correct_after_insert_at_any_position(
    tokenizer, merged_ids, inserted, unit
):
    text = "x" + unit * 20
    for start in range(len(text) + 1):
        tree = TokenTree(tokenizer, text)
        tree.edit(start, 0, inserted)
        assert tree.n_tokens == len(merged_ids(tree.text))


def test_editing_long_text_reencodes_only_local_context(tokenizer, merged_ids):
    text = generate_text(random.Random(0), 100_000)
    tree = TokenTree(tokenizer, text, TokenTree(tokenizer, text).saved())
    tree.edit(len(text) // 2, 7, "changed words")
    assert tree.n_tokens == len(merged_ids(tree.text))
    assert 0 < tree.encoded_chars < 500


def test_counting_encodes_each_word_once_without_caching_ids(
    tokenizer, merged_ids, monkeypatch
):
    fresh_tokenizer = Tokenizer(tokenizer.ranks)
    encoded_words = []
    original_backtrack = fresh_tokenizer._backtrack

    def backtrack_spy(word):
        encoded_words.append(word)
        return original_backtrack(word)

    monkeypatch.setattr(fresh_tokenizer, "_backtrack", backtrack_spy)
    text = f" {generate_text(random.Random(1), 200)}" * 3
    assert TokenTree(fresh_tokenizer, text).n_tokens == len(merged_ids(text))
    assert len(encoded_words) == len(set(encoded_words)) > 0
    assert not fresh_tokenizer._encodings


def test_count_tokens_handles_edge_case_rows_and_conflicting_columns(
    spark, tokenizer, merged_ids
):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs = table(
        spark, "text string, n_tokens string, Token_Tree int, doc_id long", zip(texts)
    )
    counts_df = count_tokens(docs, tokenizer)
    assert counts_df.columns == ["text", "doc_id", "n_tokens", "token_tree"]
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(merged_ids(t or "")) for t in texts
    ]
    assert count_tokens(docs.limit(0), tokenizer).collect() == []


def test_applies_edge_case_edits_to_persisted_trees(
    spark, tokenizer, merged_ids, tmp_path
):
    cases = [
        ("one two three", [(4, 3, "2"), (0, 0, "zero ")], "zero one 2 three"),
        ("clamped", [(99, 5, "!"), (-4, -1, "¡")], "¡clamped!"),
        ("gone", [(0, 99, None)], ""),
        (None, [None, (None, None, "new")], "new"),
        ("same", None, "same"),
    ]
    docs = table(spark, f"text string, {EDITS_SCHEMA}, wanted string", cases)
    count_tokens(docs, tokenizer).write.parquet(str(tmp_path / "trees"))
    trees_df = spark.read.parquet(str(tmp_path / "trees"))
    null_trees_df = trees_df.withColumn("token_tree", F.lit(None).cast("binary"))
    edited_df = apply_edits(trees_df.union(null_trees_df), tokenizer)
    assert "Exchange" not in get_physical_plan(edited_df)
    rows = edited_df.collect()
    assert len(rows) == 2 * len(cases)
    assert all(
        row.text == row.wanted and row.n_tokens == len(merged_ids(row.text))
        for row in rows
    )


def test_apply_edits_rejects_unsupported_split_pattern(spark, tokenizer):
    with pytest.raises(ValueError, match="split pattern"):
        apply_edits(spark.range(0), Tokenizer(tokenizer.ranks, r"\S+|\s+"))
