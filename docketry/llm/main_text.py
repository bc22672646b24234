"""Main text extraction from web pages, based on line-block text density.

Once the markup is stripped, an article is a run of long, closely spaced lines, while the rest of the
page has short, scattered lines. The character count in a sliding window of lines therefore rises
sharply where the article begins and drops to zero where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

from pyspark.sql import DataFrame

from docketry.llm.columns import sanitize_text
from docketry.llm.html_lines import extract_text_lines
from docketry.llm.workers import with_computed_columns

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 200


def html_to_main_text(
    html: str, window: int = WINDOW_LINES, surge: int = DENSITY_THRESHOLD_CHARS
) -> str:
    """Return the text from the first dense range through the last, including sparse text between.

    The start of the article counts as a dense range, because a headline and lead paragraph may be
    too short to reach the density threshold, ``surge``.
    """
    lines, article_start = extract_text_lines(html)
    lengths = [*map(len, lines)]
    ranges = list(_find_dense_ranges(lengths, window, surge))
    if article_start is not None:
        ranges.append(_extend_to_blank_lines(lengths, article_start, article_start))
    if not ranges:
        return ""
    starts, stops = zip(*ranges, strict=True)
    return "\n".join(filter(None, lines[min(starts) : max(stops)]))


def _find_dense_ranges(
    lengths: Sequence[int], window: int, surge: int
) -> Iterator[tuple[int, int]]:
    """Yield half-open ranges of dense lines, excluding isolated lines at either end.

    A window is dense if it has at least ``surge`` characters. On sparse pages, the threshold is
    lowered to the highest character count of any window.
    """
    prefix_sums = list(accumulate(lengths, initial=0))
    densities = [
        prefix_sums[min(i + window, len(lengths))] - prefix_sums[i]
        for i in range(len(lengths))
    ]
    threshold = max(min(surge, max(densities, default=0)), 1)
    for _, run_indices in groupby(
        range(len(densities)), key=lambda i: densities[i] > 0
    ):
        if dense_indices := [i for i in run_indices if densities[i] >= threshold]:
            start, last = (
                _find_longest_line(lengths, i, window)
                for i in (dense_indices[0], dense_indices[-1])
            )
            yield _extend_to_blank_lines(lengths, start, last)


def _extend_to_blank_lines(
    lengths: Sequence[int], start: int, last: int
) -> tuple[int, int]:
    while start > 0 and lengths[start - 1]:
        start -= 1
    while last + 1 < len(lengths) and lengths[last + 1]:
        last += 1
    return start, last + 1


def _find_longest_line(lengths: Sequence[int], start: int, window: int) -> int:
    return max(range(start, min(start + window, len(lengths))), key=lengths.__getitem__)


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    window: int = WINDOW_LINES,
    surge: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Add a ``text`` column with each page's main text, one line per block, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed. Malformed HTML is
    parsed leniently, in time linear in the page length. The text is empty for pages that are null,
    empty or all boilerplate. Returns one row per input row, including duplicates. An existing
    ``text`` column is replaced; all other columns pass through unchanged, including nulls.
    """
    return with_computed_columns(
        pages,
        lambda html: (html_to_main_text(html, window, surge),),
        [sanitize_text(html_column)],
        "text string",
    )
