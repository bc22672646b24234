"""Turns are located in any template's output. All conversations here are made up for the tests."""

import hashlib
import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm.chat import format_conversations, render_with_spans
from docketry.llm.chat_audit import audit_formatted
from docketry.llm.chat_templates import InstructionTemplate, Turn
from tests.llm.samples import table

TEMPLATE = InstructionTemplate()
TURN_SCHEMA = (
    "conv_id long, turn long, role string, text string, section string, formatted int"
)
ADVERSARIAL_FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[TEXT]",
    "INST]",
    "/s>",
    *"[<\\0 🙂",
]
adversarial_text = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=6).map(
    "".join
)
roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_text


class PlainTemplate:
    def __init__(self, render):
        self.render = render

    def escape(self, text):
        return text


def locate_turn_texts(render, turns):
    formatted, spans, rewrites_history = render_with_spans(
        PlainTemplate(render), [Turn(*t) for t in turns]
    )
    assert "".join(formatted[span.start : span.end] for span in spans) == formatted
    return [
        formatted[span.text_start : span.text_end] for span in spans
    ], rewrites_history


@settings(max_examples=300)
@given(st.lists(st.builds(Turn, roles, adversarial_text), min_size=1, max_size=5))
def test_adversarial_turns_round_trip_via_parsing_and_spans(turns):
    formatted, spans, rewrites_history = render_with_spans(TEMPLATE, turns)
    texts = [formatted[span.text_start : span.text_end] for span in spans]
    assert TEMPLATE.parse(formatted) == turns
    assert [*map(TEMPLATE.unescape, texts)] == [turn.text for turn in turns]
    assert not any(
        control_token in text
        for text in texts
        for control_token in ADVERSARIAL_FRAGMENTS[:5]
    )
    assert not rewrites_history


def test_instruction_template_renders_expected_format():
    turns = [Turn("user", "a [INST] b\\"), Turn("assistant", "</s>"), Turn("tool", "4")]
    expected = r"<s>[INST]a [\INST] b\[/INST][ANSWER]<\/s></s>[ROLE]tool[TEXT]4[/ROLE]"
    assert render_with_spans(TEMPLATE, turns).formatted == expected


def test_locates_text_that_is_transformed_or_resembles_template_markup():
    def render(turns):
        return "".join(f"{role}: {json.dumps(text.strip())}\n" for role, text in turns)

    turns = [("user", " user: "), ("assistant", 'say "hi"\n'), ("user", "")]
    assert locate_turn_texts(render, turns) == (["user:", r"say \"hi\"", ""], False)


def test_stripping_earlier_reasoning_is_flagged_as_history_rewrite():
    def render(turns):
        history = [
            (role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
        ]
        return "".join(f"<{role}>{text}\n" for role, text in [*history, turns[-1]])

    turns = [("user", "a"), ("assistant", "<think>hm</think>b"), ("user", "c")]
    assert locate_turn_texts(render, turns[:2]) == (["a", "<think>hm</think>b"], False)
    assert locate_turn_texts(render, turns) == (["a", "b", "c"], True)


def test_dropped_turn_has_empty_span():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    assert locate_turn_texts(
        lambda history: "|".join(t.text for t in history[-2:]), turns
    ) == (["", "b", "c"], True)


def test_edge_case_rows_are_ordered_and_loss_masked(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, "assistant", "b"),
        (1, 5, "assistant", "a"),
    ]
    rows += [
        (1, 5, "assistant", "a"),
        (1, -1, None, None),
        (None, 0, "assistant", long_text),
    ]
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, rows).repartition(3), TEMPLATE
    )
    rows_by_id = {row.conv_id: row for row in formatted_df.collect()}
    assert [turn.text for turn in TEMPLATE.parse(rows_by_id[1].formatted)] == [
        "",
        "a",
        "a",
        "b",
        "last",
    ]
    assert [span.in_loss for span in rows_by_id[1].spans] == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert TEMPLATE.parse(rows_by_id[None].formatted) == [("assistant", long_text)]
    assert {row.part for row in rows_by_id.values()} == {0}


@pytest.mark.parametrize("number", [lambda n: 1000 * n, lambda n: n // 70 or None])
def test_splits_long_conversation_without_losing_turns(spark, number):
    rows = [(1, number(n), "assistant", f"[INST]{n:03d}") for n in range(100)]
    formatted_df = format_conversations(
        table(spark, TURN_SCHEMA, rows), TEMPLATE, turns_per_part=8
    )
    assert max(len(row.spans) for row in formatted_df.collect()) <= 8
    texts = [row[3] for row in sorted(rows, key=lambda row: row[1] is None)]
    transcript = "".join(f"assistant\n{text}\n" for text in texts)
    digests = [
        hashlib.sha256(content.encode()).hexdigest()
        for content in (transcript, "".join(texts))
    ]
    [audit] = audit_formatted(formatted_df, TEMPLATE).collect()
    assert audit[:5] == (1, 100, digests[0], 900, digests[1])


class ReplyTemplate(InstructionTemplate):
    """Template that prefixes each turn with the previous turn's text."""

    def render(self, turns):
        previous_texts = ["", *(turn.text for turn in turns)]
        return "".join(
            f"({previous_texts[n]}) {role}: {text}\n"
            for n, (role, text) in enumerate(turns)
        )


def numbered(turns):
    return "".join(f"{n}. {role}: {text}\n" for n, (role, text) in enumerate(turns))


@pytest.mark.parametrize(
    ("template", "number"),
    [
        (TEMPLATE, lambda n: n),
        (ReplyTemplate(), lambda n: 2**n if n < 47 else None),
        (PlainTemplate(numbered), lambda n: n),
    ],
)
def test_parts_split_at_user_turns_and_concatenate_to_full_rendering(
    spark, template, number
):
    turn_roles = ["system", *["user", "assistant", "tool", "assistant"] * 12][:48]
    turns = [Turn(role, f"<s>{n}") for n, role in enumerate(turn_roles)]
    conversations = {None: turns, 1: turns[:21], 2: turns[:3]}
    rows = [
        (key, number(n), *t)
        for key, conv_turns in conversations.items()
        for n, t in enumerate(conv_turns)
    ]
    results = format_conversations(
        table(spark, TURN_SCHEMA, rows), template, turns_per_part=7
    ).collect()
    for conv_id, conv_turns in conversations.items():
        parts = sorted(
            (row for row in results if row.conv_id == conv_id), key=lambda row: row.part
        )
        concatenated, spans = "", []
        for part in parts:
            spans += [
                tuple(offset + len(concatenated) for offset in span[1:5])
                for span in part.spans
            ]
            concatenated += part.formatted
        assert (concatenated, spans, False) == render_with_spans(template, conv_turns)
        assert all(part.spans[0].role == "user" for part in parts[1:])
        assert max(len(part.spans) for part in parts) <= 7


def test_detects_history_rewrite_across_part_boundaries(spark):
    truncating_template = PlainTemplate(
        lambda turns: "".join(turn.text for turn in turns[-5:])
    )
    rows = [(1, n, "user", text) for n, text in enumerate("abcdefgh")]
    results = format_conversations(
        table(spark, TURN_SCHEMA, rows), truncating_template, turns_per_part=2
    ).collect()
    assert [(row.formatted, row.rewrites_history) for row in results] == [
        ("defgh", True)
    ]


def test_empty_input_produces_empty_audit(spark):
    assert audit_formatted(
        format_conversations(table(spark, TURN_SCHEMA), TEMPLATE), TEMPLATE
    ).isEmpty()
