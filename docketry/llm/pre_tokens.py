"""Split text into the pre-tokens that byte-level BPE encodes independently.

The letter and number classes depend on the Unicode version, and different splits give different
token ids. The default pattern's classes are therefore expanded to explicit ranges for Unicode 16,
which tiktoken uses. The expanded pattern runs on the standard ``re`` module, faster than ``regex``.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import regex

# Pre-token pattern for the BPE rank files: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points that became letters or numbers after Unicode 16.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_BMP_SIZE = 0x10000


def get_splitter(pattern: str) -> re.Pattern | regex.Pattern:
    return (
        _build_default_splitter()
        if pattern == SPLIT_PATTERN
        else regex.compile(pattern)
    )


@cache
def _build_default_splitter() -> re.Pattern:
    """Compile the default pattern. BMP classes go first, as only they need just one table lookup."""
    letters, numbers, spaces = map(_build_code_point_mask, (r"\p{L}", r"\p{N}", r"\s"))
    masks = letters, numbers, ~(letters | numbers | spaces)
    bmp_patterns = [
        rf" ?[{_format_char_ranges(mask[:_BMP_SIZE])}]++(?![^\x00-\uffff])"
        for mask in masks
    ]
    full_patterns = [f" ?[{_format_char_ranges(mask)}]+" for mask in masks]
    contractions = SPLIT_PATTERN.partition("| ")[0]
    space_ranges = _format_char_ranges(spaces)
    whitespace_pattern = f"[{space_ranges}]+(?![^{space_ranges}])|[{space_ranges}]+"
    return re.compile(
        "|".join([contractions, *bmp_patterns, *full_patterns, whitespace_pattern])
    )


def _build_code_point_mask(character_class: str) -> np.ndarray:
    """Return a mask of the code points in ``character_class`` as of Unicode 16."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    mask = np.zeros(len(code_points), bool)
    for match in regex.finditer(f"{character_class}+", characters):
        mask[match.start() : match.end()] = True
    for hex_range in _NEWER_UNICODE_RANGES.split():
        bounds = [int(bound, 16) for bound in hex_range.split("-")]
        mask[bounds[0] : bounds[-1] + 1] = False
    return mask


def _format_char_ranges(members: np.ndarray) -> str:
    """Format a code point mask as ranges for use inside a regex character class."""
    bounds = np.flatnonzero(np.diff(members, prepend=False, append=False)).reshape(
        -1, 2
    )
    return "".join(
        rf"\U{start:08x}-\U{stop - 1:08x}" for start, stop in bounds.tolist()
    )
