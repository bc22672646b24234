"""Build and join the date dimension."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.dates import date_key, date_literal, month_key
from docketry.operators.lookup import lookup


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def key_of(self, date_col: str) -> Column:
        """Return the date key for ``date_col``, or null for dates outside the span.

        The date dimension has no gaps, so this is equivalent to a lookup but avoids the join.
        """
        in_span = F.col(date_col).between(
            date_literal(self.first), date_literal(self.last)
        )
        return F.when(in_span, date_key(date_col))


EMPTY_DATE_SPAN = DateSpan(date.max, date.min)


def get_date_span(
    df: DataFrame,
    start_col: str = "charge_date",
    end_col: str = "resolution_date",
    *,
    cover_early_ends: bool = False,
) -> DateSpan:
    """Return the span from the earliest start date to the latest start or end date.

    The span is empty if there are no start dates. An end date before the earliest start date is
    treated as a data entry error and excluded, unless ``cover_early_ends`` is set.
    """
    bounds_df = df.agg(
        F.min(start_col), F.min(end_col), F.greatest(F.max(start_col), F.max(end_col))
    )
    min_start, min_end, max_date = bounds_df.collect()[0]
    if min_start is None:
        return EMPTY_DATE_SPAN
    if cover_early_ends and min_end is not None:
        return DateSpan(min(min_start, min_end), max_date)
    return DateSpan(min_start, max_date)


def build_calendar(spark: SparkSession, span: DateSpan) -> DataFrame:
    """Build one row per day in ``span``, with English day and month names and ISO week numbers."""
    day = F.date_add(date_literal(span.first), F.col("id").cast("int"))
    return spark.range(0, span.days, numPartitions=1).select(
        date_key(day).alias("date_key"),
        day.alias("calendar_date"),
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("calendar_quarter"),
        F.month(day).alias("calendar_month"),
        F.date_format(day, "MMMM").alias("month_name"),
        month_key(day).alias("month_year_key"),
        F.date_format(day, "MMM yyyy").alias("month_year"),
        F.day(day).alias("day_of_month"),
        F.date_format(day, "EEEE").alias("day_of_week"),
        F.weekofyear(day).alias("week_of_year"),
    )


def with_calendar(
    facts_df: DataFrame, calendar_df: DataFrame, role: str, attributes: Sequence[str]
) -> DataFrame:
    """Look up calendar ``attributes`` by ``<role>_date_key``, adding ``<role>_<attribute>``.

    The prefix lets ``calendar_df`` act as a role-playing dimension, joined once per date role.
    """
    prefixed_cols = [
        F.col(name).alias(f"{role}_{name}") for name in ("date_key", *attributes)
    ]
    return lookup(facts_df, calendar_df.select(*prefixed_cols), [f"{role}_date_key"])
