"""Cleaning rules for text fields. Each function takes a column or column name.

Trimming removes spaces only; tabs are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim the value, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the value is null, empty or only spaces. Never returns null."""
    return F.ifnull(F.trim(text), F.lit("")) == ""


def label(
    text: Column | str, *, default: str | None = None, title: bool = False
) -> Column:
    """Trim a label, replacing blank values with ``default`` if given.

    ``title`` converts the result to title case, treating spaces as word boundaries.
    """
    value = (
        F.trim(text)
        if default is None
        else F.ifnull(trim_to_null(text), F.lit(default))
    )
    return F.initcap(value) if title else value


def folded_label(text: Column | str) -> Column:
    """Normalize a label for matching: lowercase it and remove spaces, tabs and underscores."""
    return _remove_chars(F.lower(text), " \t_")


def folded_id(text: Column | str) -> Column:
    """Normalize an id for matching: uppercase it and remove spaces and tabs."""
    return _remove_chars(F.upper(text), " \t")


def shape(text: Column | str) -> Column:
    """Return the value's format mask: ``9`` for each digit and ``a`` for each run of letters."""
    return F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), "[0-9]", "9")


def _remove_chars(text: Column, characters: str) -> Column:
    for character in characters:
        text = F.replace(text, F.lit(character))
    return text
