"""Chat templates for rendering conversation turns as a string and parsing them back."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple, Protocol


class Turn(NamedTuple):
    role: str
    text: str


class Template(Protocol):
    """Template interface used for chat formatting. Both methods must be deterministic.

    A template may set ``is_local`` to guarantee that each turn only appends text that depends on
    that turn and the previous one. Long conversations can then be rendered across multiple tasks.
    """

    def escape(self, text: str) -> str:
        """Escape a role or message so it cannot be mistaken for the template's control tokens."""

    def render(self, turns: Sequence[Turn]) -> str:
        """Render one or more already escaped turns as a single string."""


# Control tokens of the instruction format: the opening and closing markers for each role.
_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between the first two of these tokens.
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"

_CONTROL_TOKENS = [
    _BOS_TOKEN,
    *(token for pair in _ROLE_MARKERS.values() for token in pair),
    _ROLE,
    _TEXT,
    _ROLE_END,
]
_CONTROL_TOKEN_PATTERN = re.compile(
    "(" + "|".join(map(re.escape, _CONTROL_TOKENS)) + ")"
)
_CONTROL_PREFIX_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})" for token in _CONTROL_TOKENS
)
_TO_ESCAPE = re.compile(f"({_CONTROL_PREFIX_PATTERN})")
_ESCAPED = re.compile(rf"({_CONTROL_PREFIX_PATTERN})\\")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}


class InstructionTemplate:
    """The ``<s>[INST]question[/INST][ANSWER]answer</s>`` format, for any roles in any order.

    Control tokens in a message are escaped by inserting a backslash after their first character,
    even if backslashes are already there. Escaped text therefore contains no control tokens, and
    :meth:`parse` restores the original exactly.
    """

    is_local = True

    def escape(self, text: str) -> str:
        return _TO_ESCAPE.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def render(self, turns: Sequence[Turn]) -> str:
        parts = [_BOS_TOKEN]
        for role, text in turns:
            opening, closing = _ROLE_MARKERS.get(role) or (
                _ROLE + role + _TEXT,
                _ROLE_END,
            )
            parts += (opening, text, closing)
        return "".join(parts)

    def parse(self, formatted: str) -> list[Turn]:
        """Parse a rendered conversation into unescaped turns."""
        parts = _CONTROL_TOKEN_PATTERN.split(formatted)
        turns, custom_role = [], ""
        for token, text in zip(
            parts[1::2], map(self.unescape, parts[2::2]), strict=True
        ):
            if token == _ROLE:
                custom_role = text
            elif token == _TEXT or token in _ROLE_BY_MARKER:
                turns.append(Turn(_ROLE_BY_MARKER.get(token, custom_role), text))
        return turns
