"""Resample a corpus to match target token distributions on several margins at once.

Iterative proportional fitting (raking) assigns a factor to each label of each margin, such as each
source, language and topic. A document's sampling rate is proportional to the product of its labels'
factors. Documents are scanned once and aggregated into one cell per label combination, and every
fitting step aggregates those cells. Factors are also DataFrames, so margins can have high
cardinality, for example one source per web host.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from docketry.llm.columns import uniform_hash, named, sanitize_text, row_as_struct
from docketry.logs import log
from docketry.operators.lookup import estimated_bytes, lookup
from docketry.scratch import stored
from docketry.session import run_concurrently

_CELL_BYTES_PER_TASK = 8 * 1024 * 1024
_MIN_TOPIC_WORD_BYTES = 6


@dataclass(frozen=True)
class Margin:
    """Target token distribution over the labels in ``column``. Null is treated as ``''``.

    If set, ``shares`` gives the weights of the listed labels and ``rest`` the combined weight of
    all others. Otherwise a label's weight is its token count raised to ``exponent``: 1 preserves
    the distribution and 0 makes it uniform.
    """

    column: str
    shares: Mapping[str, float] | None = None
    rest: float = 0.0
    exponent: float = 1.0

    def __post_init__(self):
        if min([self.rest, *(self.shares or {}).values()]) < 0:
            raise ValueError("Shares cannot be negative")

    @property
    def level(self) -> Column:
        """Factor join key: the label, or its 1-based index in ``shares`` if set (0 if unlisted)."""
        if self.shares is None:
            return sanitize_text(self.column)
        return F.array_position(
            F.lit([*self.shares]).cast("array<string>"), sanitize_text(self.column)
        )

    def weight(self, level: Column, tokens: Column) -> Column:
        if self.shares is None:
            return tokens**self.exponent
        return F.lit([float(share) for share in (self.rest, *self.shares.values())])[
            level
        ]


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. ``factors[n]`` has ``level_n``, ``target_n`` and ``factor_n`` for margin n.

    ``error`` is the fraction of the token budget allocated to the wrong labels on the worst margin.
    """

    margins: tuple[Margin, ...]
    factors: tuple[DataFrame, ...]
    token_share: float
    max_epochs: float
    error: float = 0.0

    def rated(self, df: DataFrame) -> DataFrame:
        """Join the factors on the level columns and add each row's sampling ``rate``."""
        rate = F.lit(float(self.token_share))
        for n, (margin, factors) in enumerate(
            zip(self.margins, self.factors, strict=True)
        ):
            df = lookup(df, factors, [f"level_{n}"])
            default_factor = F.signum(margin.weight(F.col(f"level_{n}"), F.lit(1)))
            rate *= F.coalesce(f"factor_{n}", default_factor)
        return df.withColumn("rate", F.least(rate, F.lit(float(self.max_epochs))))


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_share: float,
    tokens_column: str = "n_tokens",
    max_epochs: float = 1.0,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> Mixture:
    """Fit sampling rates so that a ``token_share`` fraction of the tokens satisfies all margins.

    Rates are capped at ``max_epochs``. If a label has too few tokens to meet its target, the
    shortfall is redistributed to the margin's other labels. If margins conflict, fitting stops when
    the error plateaus, the last margin takes precedence, and ``error`` reports the residual.

    Null and negative token counts are treated as 0, and duplicate rows are counted separately. If
    there are no tokens, as in an empty table, fitting is skipped and every rate is ``token_share``.
    """
    if not margins or token_share <= 0 or max_epochs <= 0:
        raise ValueError(
            "A mix needs a margin, a positive token share and positive epochs"
        )
    cells = _sum_tokens_by_cell(docs, margins, tokens_column)
    budget = token_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    tasks = [
        partial(_compute_margin_targets, cells, *margin, budget, max_epochs)
        for margin in enumerate(margins)
    ]
    factors = run_concurrently(docs.sparkSession, *tasks)
    mixture = Mixture(tuple(margins), tuple(factors), token_share, max_epochs)
    for _ in range(max_sweeps if budget else 0):
        prev_error, error = mixture.error, 0.0
        for n in range(len(margins)):
            mixture, misallocated_tokens = _rake_margin(cells, mixture, n)
            error = max(error, misallocated_tokens / budget)
        mixture = replace(mixture, error=error)
        if error <= tolerance or abs(error - prev_error) <= tolerance * error:
            break
    if mixture.error > tolerance:
        log.warning("The mix misses its targets by %.2g of its tokens", mixture.error)
    return mixture


def _get_level_columns(margins: Sequence[Margin]) -> list[Column]:
    return [margin.level.alias(f"level_{n}") for n, margin in enumerate(margins)]


def _sum_tokens_by_cell(
    docs: DataFrame, margins: Sequence[Margin], tokens_column: str
) -> DataFrame:
    """Sum ``tokens`` per combination of levels and coalesce partitions to suit the result size."""
    tokens = F.sum(F.greatest(named(tokens_column).cast("long"), F.lit(0))).alias(
        "tokens"
    )
    cells = stored(docs.groupBy(*_get_level_columns(margins)).agg(tokens))
    num_partitions = estimated_bytes(cells) // _CELL_BYTES_PER_TASK + 1
    return stored(cells.coalesce(num_partitions)).coalesce(num_partitions)


def _compute_margin_targets(
    cells: DataFrame, n: int, margin: Margin, budget: float, max_epochs: float
) -> DataFrame:
    """Compute the target token count for each level of margin ``n``, with an initial factor of 1.

    The budget is allocated by weight. Any excess over a level's capacity is redistributed to the
    remaining levels until none exceeds its capacity.
    """
    level = F.col(f"level_{n}")
    tokens = F.col("tokens")
    level_totals = cells.groupBy(level).agg(F.sum(tokens).alias("tokens"))
    weight = F.when(tokens > 0, margin.weight(level, tokens)).otherwise(0.0)
    capacity = tokens * float(max_epochs)
    saturation_point = F.try_divide(capacity, weight)
    tokens_per_weight = 0.0
    while True:
        has_capacity = saturation_point > tokens_per_weight
        capped_tokens, uncapped_weight, next_saturation_point = level_totals.agg(
            F.sum(F.when(~has_capacity, capacity)),
            F.sum(F.when(has_capacity, weight)),
            F.min(F.when(has_capacity, saturation_point)),
        ).first()
        if uncapped_weight:
            tokens_per_weight = max(
                tokens_per_weight, (budget - (capped_tokens or 0)) / uncapped_weight
            )
        if not uncapped_weight or tokens_per_weight <= next_saturation_point:
            break
    target = F.least(capacity, weight * tokens_per_weight).alias(f"target_{n}")
    return stored(level_totals.select(level, target, F.lit(1.0).alias(f"factor_{n}")))


def _rake_margin(cells: DataFrame, mixture: Mixture, n: int) -> tuple[Mixture, float]:
    """Rescale margin ``n`` to its targets; return the new mixture and the prior error in tokens."""
    level, target, factor = mixture.factors[n].columns
    expected_tokens = F.col("tokens") * F.col("rate")
    total = F.sum(expected_tokens)
    # Cells capped at max_epochs cannot grow, so the uncapped cells must cover any shortfall.
    uncapped = F.sum(F.when(F.col("rate") < mixture.max_epochs, expected_tokens))
    gap = F.col(target) - total
    scale = 1 + F.coalesce(
        F.try_divide(gap, F.when(gap > 0, uncapped).otherwise(total)), F.lit(0)
    )
    by_level = mixture.rated(cells).groupBy(level, target, factor)
    adjustments = by_level.agg(scale.alias("scale"), gap.alias("gap"))
    observation = Observation()
    adjustments = adjustments.observe(
        observation, F.expr("sum(abs(gap)) / 2 AS tokens")
    )
    scaled = stored(
        adjustments.selectExpr(level, target, f"{factor} * scale AS {factor}")
    )
    factors = (*mixture.factors[:n], scaled, *mixture.factors[n + 1 :])
    return replace(mixture, factors=factors), observation.get["tokens"]


def with_copy_counts(
    docs: DataFrame,
    mixture: Mixture,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add or replace each document's sampling ``rate`` and number of sampled ``copies``.

    A rate of at most 1 is an inclusion probability. Sampling depends only on ``key`` and ``seed``,
    so it is deterministic across runs and partitionings, and duplicate rows get the same result.
    Key columns may be null. Labels unseen during fitting get a factor of 1, or 0 if their margin
    gives them no share. Documents are shuffled only if a factor table is too large to broadcast.
    """
    row = (
        F.col("row")
        .withField("rate", F.col("rate"))
        .withField("copies", F.col("copies"))
    )
    return (
        _sample_copy_counts(docs, mixture, key, seed)
        .select(row.alias("row"))
        .select("row.*")
    )


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated by its copy count from :func:`with_copy_counts`."""
    copy = F.explode(F.array_repeat(F.lit(True), "copies"))
    return (
        _sample_copy_counts(docs, mixture, key, seed)
        .select("row", copy)
        .select("row.*")
    )


def _sample_copy_counts(
    docs: DataFrame, mixture: Mixture, key: Sequence[str], seed: int
) -> DataFrame:
    """Return each ``row`` struct with its ``rate``, stochastically rounded to give ``copies``."""
    random_draw = uniform_hash(seed, *map(named, key)).alias("lot")
    df = docs.select(
        row_as_struct(docs).alias("row"),
        random_draw,
        *_get_level_columns(mixture.margins),
    )
    return mixture.rated(df).withColumn("copies", F.expr("int(floor(rate + lot))"))


def word_count(text: Column) -> Column:
    """Count words split on ASCII whitespace, as a fallback token count. Null counts as 0."""
    return F.coalesce(
        F.array_size(F.array_remove(_split_words(text), "")), F.lit(0)
    ).cast("long")


def lexical_topic(text: Column, num_topics: int = 8) -> Column:
    """Derive a fallback topic label by bucketing the minimum hash of the text's long words.

    Texts with more shared vocabulary are more likely to share a topic. Null if no word qualifies.
    """
    hashes = F.transform(
        _split_words(text),
        lambda word: F.when(
            F.octet_length(word) >= _MIN_TOPIC_WORD_BYTES, F.xxhash64(word)
        ),
    )
    return F.concat(
        F.lit("topic-"), F.pmod(F.array_min(hashes), F.lit(num_topics)).cast("string")
    )


def _split_words(text: Column) -> Column:
    return F.split(text, r"\s")
