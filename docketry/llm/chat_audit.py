"""Parse formatted conversations to verify that their turns and loss masks were preserved."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from docketry.llm.chat_templates import InstructionTemplate
from docketry.llm.workers import map_rows

_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)


def audit_formatted(formatted: DataFrame, template: InstructionTemplate) -> DataFrame:
    """Compute per-conversation checksums of the parsed turns and the text included in the loss.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text of the ``in_loss`` spans. Long
    conversations are hashed incrementally, one part at a time.
    """

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            history_rewritten = False
            for _, text, spans, rewrites_history in parts:
                for turn in template.parse(text):
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                    n_turns += 1
                for span in filter(itemgetter("in_loss"), spans):
                    loss_text = template.unescape(
                        text[span["text_start"] : span["text_end"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
                formatted_chars += len(text)
                history_rewritten |= rewrites_history
            digests = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
            yield conv_id, n_turns, *digests, formatted_chars, history_rewritten

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    parts = sorted_parts.select("conv_id", "formatted", "spans", "rewrites_history")
    return map_rows(parts, audit_partition, _AUDIT_SCHEMA)
