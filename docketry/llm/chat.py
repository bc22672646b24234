"""Format conversations for training and build loss masks, treating the template as a black box.

The template renders successively longer prefixes of the conversation, and the text appended at each
step is the new turn's span. If the output is not append-only, the template rewrites history, e.g.
by moving a system prompt or stripping earlier reasoning. Such conversations are flagged because the
training context would differ from the context the model saw at inference time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.chat_templates import Template, Turn
from docketry.llm.columns import sanitize_text
from docketry.llm.workers import map_rows
from docketry.operators.lookup import lookup
from docketry.scratch import stored

_FORMATTED_SCHEMA = (
    "conv_id long, part long, formatted string, spans array<struct<role string, start int, "
    "end int, text_start int, text_end int, in_loss boolean>>, rewrites_history boolean"
)
_PARTS_PER_SECTION = 2**32
_OPENING_ROLE = "user"


class Span(NamedTuple):
    """Code point offsets of a turn and its text in the output. End offsets are exclusive."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    formatted: str
    spans: list[Span]
    rewrites_history: bool


def render_with_spans(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render turns and compute their spans solely by comparing template outputs."""
    turns = [Turn(template.escape(role), template.escape(text)) for role, text in turns]
    prev_output, spans = "", []
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        output = template.render(prefix)
        if not output.startswith(prev_output):
            return _locate_spans_in_final_output(template, turns)
        text_span = _find_text_span(template, prefix, index, output) or (
            len(output),
            len(output),
        )
        spans.append(Span(len(prev_output), len(output), *text_span))
        prev_output = output
    return Rendering(prev_output, spans, False)


def _locate_spans_in_final_output(template: Template, turns: list[Turn]) -> Rendering:
    """Compute spans from the final output when the template rewrites history.

    Each turn spans from the end of the previous turn's text to the end of its own.
    """
    output = template.render(turns)
    text_spans = [(0, 0)]
    for index in range(len(turns)):
        text_spans.append(
            _find_text_span(template, turns, index, output) or (text_spans[-1][1],) * 2
        )
    spans = [
        Span(prev_span[1], text_span[1], *text_span)
        for prev_span, text_span in pairwise(text_spans)
    ]
    spans[-1] = spans[-1]._replace(end=len(output))
    return Rendering(output, spans, True)


def _find_text_span(
    template: Template, turns: list[Turn], index: int, output: str
) -> tuple[int, int] | None:
    """Return the offsets of a turn's text in ``output``, or None if the template omits it.

    Substituting two placeholders gives outputs that differ only there, regardless of the text.
    """
    output_a, output_b = (
        template.render(
            [*turns[:index], Turn(turns[index].role, placeholder), *turns[index + 1 :]]
        )
        for placeholder in "01"
    )
    if output_a == output_b:
        return None
    suffix_length = _common_suffix_length(output_a, output_b)
    start = len(output_a) - suffix_length - 1
    return start, max(len(output) - suffix_length, start)


def _common_suffix_length(left: str, right: str) -> int:
    """Return the common suffix length of two strings, which must differ.

    Uses exponential search, so the cost depends on the suffix length, not the string length.
    """
    upper_bound = 1
    while left[-upper_bound:] == right[-upper_bound:]:
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda length: left[-length:] != right[-length:],
    )


def _render_parts_with_context(
    template: Template, context: list[Turn], turns: Iterable[Turn], max_turns: int
) -> Iterator[tuple[list[Turn], Rendering]]:
    """Render each part with the preceding turn as context, then strip that context."""
    for part in _split_turns(turns, max_turns):
        yield part, _slice_rendering(
            render_with_spans(template, context + part), len(context), len(part)
        )
        context = part[-1:]


def _render_and_split(
    template: Template, turns: list[Turn], max_turns: int
) -> Iterator[tuple[list[Turn], Rendering]]:
    """Render all turns, then split into parts unless a history rewrite may have reordered them."""
    rendering = render_with_spans(template, turns)
    offset = 0
    for part in (
        [turns] if rendering.rewrites_history else _split_turns(turns, max_turns)
    ):
        yield part, _slice_rendering(rendering, offset, len(part))
        offset += len(part)


def _split_turns(turns: Iterable[Turn], max_turns: int) -> Iterator[list[Turn]]:
    """Yield parts of at most ``max_turns`` turns, splitting before a user turn where possible."""
    part = []
    for turn in turns:
        part.append(turn)
        if len(part) > max_turns:
            split_index = next(
                (i for i in range(max_turns, 0, -1) if part[i].role == _OPENING_ROLE),
                max_turns,
            )
            yield part[:split_index]
            part = part[split_index:]
    yield part


def _slice_rendering(rendering: Rendering, start_index: int, count: int) -> Rendering:
    """Return the text and rebased spans of ``count`` turns starting at ``start_index``."""
    if count == len(rendering.spans):
        return rendering
    spans = rendering.spans[start_index : start_index + count]
    start, end = spans[0].start, spans[-1].end
    rebased_spans = [Span(*(offset - start for offset in span)) for span in spans]
    return Rendering(
        rendering.formatted[start:end], rebased_spans, rendering.rewrites_history
    )


def format_conversations(
    turns: DataFrame,
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Each output row has ``conv_id``, ``part``, the ``formatted`` text, ``rewrites_history`` and one
    ``spans`` entry per turn, with its ``role``, the four :class:`Span` offsets and an ``in_loss``
    flag. A conversation produces one row (part 0) unless it exceeds ``turns_per_part`` turns.
    Longer ones are split into rows that concatenate to the full rendering in ``part`` order.
    Splits occur before a user turn, unless a single exchange is too long for one part.

    If the template ``is_local``, parts are distributed across tasks. Otherwise the whole
    conversation is rendered in a single task, in time quadratic in the number of turns, and is
    not split if the template rewrites history.

    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are preserved.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    is_local = getattr(template, "is_local", False)

    def render_section(rows: Iterator[tuple]) -> Iterator[tuple[list[Turn], Rendering]]:
        context = []
        for is_context, group_rows in groupby(rows, itemgetter(2)):
            group_turns = (Turn(role, text) for *_, role, text in group_rows)
            if is_context:
                context = list(group_turns)
            elif is_local:
                yield from _render_parts_with_context(
                    template, context, group_turns, turns_per_part
                )
            else:
                yield from _render_and_split(
                    template, list(group_turns), turns_per_part
                )

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, section), section_rows in groupby(rows, itemgetter(0, 1)):
            for part_index, (part, (formatted, spans, rewrites_history)) in enumerate(
                render_section(section_rows)
            ):
                annotated_spans = [
                    (turn.role, *span, turn.role in loss_roles)
                    for turn, span in zip(part, spans, strict=True)
                ]
                part_id = section * _PARTS_PER_SECTION + part_index
                yield conv_id, part_id, formatted, annotated_spans, rewrites_history

    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
        F.lit(0).alias("section"),
        F.lit(False).alias("is_context"),
    )
    if is_local:
        turns = _with_sections(turns, turns_per_part)
    sorted_turns = turns.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id",
        "section",
        F.desc("is_context"),
        F.asc_nulls_last("turn"),
        "role",
        "text",
    )
    sorted_turns = sorted_turns.select(
        "conv_id", "section", "is_context", "role", "text"
    )
    return map_rows(sorted_turns, render_partition, _FORMATTED_SCHEMA)


def _with_sections(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Set ``section`` by bucketing oversized conversations into similarly sized turn ranges."""
    turn_number = F.col("turn").cast("double")
    turns = turns.withColumn("conv_key", F.concat_ws("", "conv_id"))
    turn_ranges = turns.groupBy("conv_key").agg(
        F.ceil(F.count("*") / turns_per_part).alias("sections"),
        F.min(turn_number).alias("first"),
        (F.max(turn_number) - F.min(turn_number) + 1).alias("extent"),
    )
    oversized_convs = stored(turn_ranges.where("sections > 1"))
    if oversized_convs.isEmpty():
        return turns
    bucketed_turns = lookup(turns, oversized_convs, ["conv_key"])
    section = F.floor(
        (turn_number - F.col("first")) / F.col("extent") * F.col("sections")
    )
    bucketed_turns = bucketed_turns.withColumn(
        "section", F.coalesce(section, "sections", "section")
    )
    bucketed_turns = _align_sections_to_exchanges(bucketed_turns)
    return bucketed_turns.unionByName(
        _get_section_contexts(bucketed_turns), allowMissingColumns=True
    )


def _align_sections_to_exchanges(turns: DataFrame) -> DataFrame:
    """Reassign turns before a section's first user turn to the preceding user turn's section."""
    keys = ["conv_key", "section"]
    sort_key = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role")
    section_groups = turns.where("sections > 1").groupBy(*keys)
    first_user_turns = section_groups.agg(
        F.min(F.when(F.col("role") == _OPENING_ROLE, sort_key)).alias("opening")
    )
    preceding_window = Window.partitionBy("conv_key").orderBy("section")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_user_section = F.max(F.when(F.isnotnull("opening"), F.col("section"))).over(
        preceding_window
    )
    joined_turns = lookup(
        turns, stored(first_user_turns.withColumn("asked_in", prev_user_section)), keys
    )
    current_section = F.when(sort_key >= F.col("opening"), F.col("section"))
    return joined_turns.withColumn(
        "section", F.coalesce(current_section, "asked_in", "section")
    )


def _get_section_contexts(turns: DataFrame) -> DataFrame:
    """Return the preceding turn as a context row for each section after a conversation's first."""
    sort_key = F.struct(F.isnull("turn").alias("unnumbered"), "turn", "role", "text")
    last_turns = (
        turns.where("sections > 1")
        .groupBy("conv_id", "section")
        .agg(F.max(sort_key).alias("last"))
    )
    prev_turn = F.lag("last").over(Window.partitionBy("conv_id").orderBy("section"))
    contexts = last_turns.withColumn("before", prev_turn).where("before IS NOT NULL")
    return contexts.selectExpr(
        "conv_id", "section", "before.role", "before.text", "true AS is_context"
    )
