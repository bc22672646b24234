"""Consistency checks within and across warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.facts import Star
from docketry.operators.upsert import is_newer
from docketry.schemas import SOURCE_MODIFIED_TS

# In each pair, the first date must not be after the second.
_DATE_ORDER_RULES = {
    "resolved_before_charge": ("charge_date", "resolution_date"),
    "charged_after_stamp": ("charge_date", "stamp_date"),
    "resolved_after_stamp": ("resolution_date", "stamp_date"),
}
# Each rule is violated when its predicate is true.
_OTHER_RULES = {
    "no_charge_date": "charge_date IS NULL",
    "open_but_resolved": "outcome = 'Open' AND resolution_date IS NOT NULL",
}


def find_date_violations(curated: DataFrame) -> DataFrame:
    """Return one row per case and violated date rule, with the discrepancy in days."""
    checks = [
        *(
            f"'{name}', {start} > {end}, datediff({start}, {end})"
            for name, (start, end) in _DATE_ORDER_RULES.items()
        ),
        *(f"'{name}', {condition}, NULL" for name, condition in _OTHER_RULES.items()),
    ]
    stack_sql = (
        f"stack({len(checks)}, {', '.join(checks)}) AS (rule_name, is_broken, days_off)"
    )
    return (
        curated.withColumn("stamp_date", F.col(SOURCE_MODIFIED_TS).cast("date"))
        .selectExpr("case_id", "region_name", stack_sql)
        .where("is_broken")
        .select("case_id", "rule_name", "region_name", "days_off")
    )


def find_curated_fact_mismatches(curated: DataFrame, facts: DataFrame) -> DataFrame:
    """Return cases that are missing from one table or whose source timestamps differ."""
    left = curated.selectExpr(
        "case_id", f"{SOURCE_MODIFIED_TS} AS curated_ts", "true AS in_curated"
    )
    right = facts.selectExpr(
        "case_id", f"{SOURCE_MODIFIED_TS} AS fact_ts", "true AS in_facts"
    )
    status_sql = f"""CASE WHEN in_facts IS NULL THEN 'missing_in_fact'
                      WHEN in_curated IS NULL THEN 'missing_in_curated'
                      WHEN {is_newer("curated_ts", "fact_ts")} THEN 'fact_behind'
                      WHEN {is_newer("fact_ts", "curated_ts")} THEN 'fact_ahead' END AS status"""
    joined = left.join(right, "case_id", "full")
    return joined.selectExpr("case_id", status_sql, "curated_ts", "fact_ts").where(
        "status IS NOT NULL"
    )


def check_referential_integrity(star: Star) -> DataFrame:
    """Count facts with matched, null and dangling foreign keys, and unused members, per dimension."""
    foreign_keys = star.facts.selectExpr(
        *(f"{dim.key} AS {dim.name}" for dim in star.members)
    )
    references = foreign_keys.unpivot(
        [], foreign_keys.columns, "dimension_name", "key"
    ).selectExpr("*", "1 AS facts", "0 AS members")
    member_keys = [
        dim_df.selectExpr(f"'{dim.name}'", dim.key, "0", "1")
        for dim, dim_df in star.members.items()
    ]
    # Placeholder rows ensure a dimension is reported even if both it and the fact table are empty.
    dim_names = F.explode(F.lit([dim.name for dim in star.members]))
    placeholders = (
        foreign_keys.sparkSession.range(0, 1, 1, 1)
        .select(dim_names)
        .selectExpr("*", "NULL", "0", "0")
    )
    key_counts = (
        reduce(DataFrame.union, [references, *member_keys, placeholders])
        .groupBy("dimension_name", "key")
        .agg(F.sum("facts").alias("facts"), F.sum("members").alias("members"))
    )
    is_dangling = "key IS NOT NULL AND members = 0"
    return key_counts.groupBy("dimension_name").agg(
        F.expr("sum(IF(members > 0, facts, 0)) AS matched_rows"),
        F.expr("sum(IF(key IS NULL, facts, 0)) AS null_rows"),
        F.expr(f"sum(IF({is_dangling}, facts, 0)) AS dangling_rows"),
        F.expr(f"count_if({is_dangling}) AS dangling_keys"),
        F.expr("sum(members) AS member_count"),
        F.expr("sum(IF(facts = 0, members, 0)) AS unused_members"),
    )
