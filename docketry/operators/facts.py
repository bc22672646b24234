"""Build fact rows from cleaned cases and resolve their surrogate keys to labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.calendar import DateSpan
from docketry.operators.conform import with_audit_timestamps, with_charge_month
from docketry.operators.dimensions import with_labels, with_member_key
from docketry.schemas import FACTS, Dimension

Members = Mapping[Dimension, DataFrame]


@dataclass(frozen=True)
class Star:
    """A star schema: the fact table and its dimension tables."""

    facts: DataFrame
    members: Members

    def where(self, condition: str) -> Star:
        """Return a copy with the fact table filtered by ``condition``."""
        return Star(self.facts.where(condition), self.members)

    def case_counts(
        self, *dimensions: Dimension, by: Sequence[str] = (), how: str = "left"
    ) -> DataFrame:
        """Return ``case_count`` grouped by ``dimensions`` and the fact columns in ``by``.

        Facts are aggregated by key before :meth:`labelled` joins the labels. Different keys can
        share the same labels, as all orphaned keys do, so callers must re-aggregate the counts.
        """
        key_cols = [dimension.key for dimension in dimensions]
        counts_df = self.facts.groupBy(*key_cols, *by).agg(
            F.count("*").alias("case_count")
        )
        return self.labelled(counts_df, *dimensions, how=how)

    def labelled(
        self, df: DataFrame, *dimensions: Dimension, how: str = "left"
    ) -> DataFrame:
        """Replace the surrogate keys of ``dimensions`` with labels in fact or aggregate rows.

        Rows with a null or orphaned key get null labels, or are dropped if ``how="inner"``.
        """
        for dimension in dimensions:
            df = with_labels(df, self.members[dimension], dimension, how)
        return df


def with_member_keys(cases: DataFrame, members: Members) -> DataFrame:
    """Add a surrogate key column for each dimension in ``members``."""
    for dimension, dimension_df in members.items():
        cases = with_member_key(cases, dimension_df, dimension)
    return cases


def build_facts(
    cases: DataFrame, members: Members, span: DateSpan, run_ts: datetime
) -> DataFrame:
    """Build one fact row per case, with null foreign keys for unmatched members or dates."""
    keyed_df = with_member_keys(cases, members).withColumns(
        {
            "charge_date_key": span.key_of("charge_date"),
            "resolution_date_key": span.key_of("resolution_date"),
        }
    )
    return with_audit_timestamps(with_charge_month(keyed_df), run_ts).select(
        *FACTS.columns
    )
