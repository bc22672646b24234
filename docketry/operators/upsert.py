"""Join-based upserts for table formats that do not support MERGE. Rows are never deleted."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.skew import HotKeys

# Sentinel values for merge_step, which otherwise holds the index of the update clause to apply.
_INSERT, _KEEP = -1, -2


def is_newer(offered: str, stored: str) -> str:
    """Return a SQL predicate, never null, testing whether ``offered`` is newer than ``stored``.

    It is false for a null or equal source timestamp, so replaying a batch is idempotent and a
    late-arriving row cannot overwrite a newer one.
    """
    return f"({offered} IS NOT NULL AND ({stored} IS NULL OR {offered} > {stored}))"


@dataclass(frozen=True)
class Update:
    """A WHEN MATCHED clause that sets only the columns in ``assignments`` if ``condition`` holds.

    Both are SQL expressions, with the source row aliased ``offered`` and the target row ``stored``.
    """

    condition: str
    assignments: Mapping[str, str]


@dataclass(frozen=True)
class MergeRule:
    """The join keys and update clauses for merging source rows into a target table.

    Source rows with unmatched ``keys`` are inserted, and null keys never match. A matched row gets
    the first of the ``updates`` whose condition holds, or is left unchanged. ``hot`` lists keys
    known to be heavily duplicated in the target, which are salted to avoid skew.
    """

    keys: Sequence[str]
    updates: Sequence[Update]
    hot: HotKeys | None = None

    @classmethod
    def replacing(
        cls,
        columns: Sequence[str],
        keys: Sequence[str],
        *,
        version: str | None = None,
        insert_only: Collection[str] = (),
    ) -> MergeRule:
        """Build a rule that overwrites the non-key ``columns``, except those in ``insert_only``.

        If a ``version`` column is given, rows are only updated when the source version is newer.
        """
        condition = (
            is_newer(f"offered.{version}", f"stored.{version}") if version else "true"
        )
        update_cols = [
            name for name in columns if name not in keys and name not in insert_only
        ]
        return cls(
            keys, [Update(condition, {name: f"offered.{name}" for name in update_cols})]
        )

    @property
    def same_key(self) -> str:
        return " AND ".join(f"stored.{key} = offered.{key}" for key in self.keys)

    def can_change(self, column: str) -> bool:
        return any(column in update.assignments for update in self.updates)

    def statement(self, target: str, source: str, columns: Sequence[str]) -> str:
        """Render the rule as a MERGE statement for catalog tables whose format supports it."""
        clauses = [
            f"MERGE INTO {target} AS stored USING {source} AS offered ON {self.same_key}"
        ]
        for update in self.updates:
            assignments = ", ".join(
                f"{name} = {value}" for name, value in update.assignments.items()
            )
            clauses.append(
                f"WHEN MATCHED AND ({update.condition}) THEN UPDATE SET {assignments}"
            )
        insert_values = ", ".join(f"offered.{name}" for name in columns)
        clauses.append(
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({insert_values})"
        )
        return "\n".join(clauses)


def upsert(stored: DataFrame, offered: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the full merged table with an ``action`` column: insert, update or keep.

    Columns missing from ``offered`` are null in inserted rows. Duplicate source keys fail the
    job, because they would duplicate the matching target row.
    """

    def build_merge_expr(col_name: str) -> str:
        values_by_step = {
            index: update.assignments.get(col_name)
            for index, update in enumerate(rule.updates)
        }
        values_by_step[_INSERT] = (
            f"offered.{col_name}" if col_name in offered.columns else "NULL"
        )
        when_clauses = " ".join(
            f"WHEN {step} THEN {value}"
            for step, value in values_by_step.items()
            if value
        )
        return (
            f"CASE merge_step {when_clauses} ELSE stored.{col_name} END AS {col_name}"
        )

    action_sql = f"CASE merge_step WHEN {_INSERT} THEN 'insert' WHEN {_KEEP} THEN 'keep' ELSE 'update'"
    joined_df = _join_with_merge_step(stored, offered, rule, "full")
    return joined_df.selectExpr(
        *map(build_merge_expr, stored.columns), f"{action_sql} END AS action"
    )


def writing_rows(
    stored: DataFrame, offered: DataFrame, rule: MergeRule, previous: Sequence[str] = ()
) -> DataFrame:
    """Return the source rows that :func:`upsert` would write, with an ``is_insert`` flag.

    The target value of each column in ``previous`` is included as ``old_<name>``. Only those
    columns and the ones referenced by the rule's conditions are read from ``stored``.
    """
    changes_df = _join_with_merge_step(stored, offered, rule, "right").where(
        f"merge_step != {_KEEP}"
    )
    return changes_df.selectExpr(
        *(f"offered.{name}" for name in offered.columns),
        f"merge_step = {_INSERT} AS is_insert",
        *(f"stored.{name} AS old_{name}" for name in previous),
    )


def _join_with_merge_step(
    stored: DataFrame, offered: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    offered = _assert_unique_keys(offered, rule.keys)
    # Detect unmatched rows with marker columns, since the join key itself may be null.
    target_df = stored.selectExpr("*", "true AS is_stored")
    source_df = offered.selectExpr("*", "true AS is_offered")
    when_clauses = [
        f"WHEN is_stored IS NULL THEN {_INSERT}",
        f"WHEN is_offered IS NULL THEN {_KEEP}",
        *(
            f"WHEN {update.condition} THEN {index}"
            for index, update in enumerate(rule.updates)
        ),
    ]
    merge_step = F.expr(f"CASE {' '.join(when_clauses)} ELSE {_KEEP} END")
    return _joined(target_df, source_df, rule, how).withColumn("merge_step", merge_step)


def _joined(
    stored: DataFrame, offered: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    if rule.hot is None:
        return stored.alias("stored").join(
            offered.alias("offered"), F.expr(rule.same_key), how
        )
    salted_df = rule.hot.salted(stored).alias("stored")
    replicated_df = rule.hot.replicated(
        offered.withColumn("is_hot", rule.hot.is_hot)
    ).alias("offered")
    joined_df = salted_df.join(
        replicated_df, F.expr(f"{rule.same_key} AND stored.salt = offered.salt"), how
    )
    # Hot keys already exist in the target, so an unmatched replica must not become an insert.
    return joined_df.where("is_stored OR is_hot IS NOT TRUE")


def _assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` with a lazy check that fails the job on duplicate non-null keys.

    The check uses the same partitioning and sort order as the join, so it adds no shuffle.
    """
    rows_per_key = F.count("*").over(Window.partitionBy(*keys))
    is_valid = F.expr(" OR ".join(["copies = 1", *(f"{key} IS NULL" for key in keys)]))
    message = F.concat(
        F.lit("Several offered rows have the key "), F.struct(*keys).cast("string")
    )
    check = F.when(is_valid, True).otherwise(F.raise_error(message))
    return df.withColumn("copies", rows_per_key).where(check).drop("copies")
