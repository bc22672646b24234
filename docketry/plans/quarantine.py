"""Validate raw rows before cleaning masks their data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.evaluation import prevent_inlining
from docketry.functions.text import is_blank
from docketry.operators.conform import is_unparseable
from docketry.schemas import RAW_CASES, SOURCE_MODIFIED_TS, TEXT, TableSpec
from docketry.session import run_concurrently
from docketry.warehouse import Warehouse

QUARANTINED = TableSpec("quarantined_rows", {**RAW_CASES.types, "reasons": TEXT})
ACCEPTED = TableSpec("accepted_rows", RAW_CASES.types)


def add_quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks, or '' if the row is valid.

    A date or timestamp fails only if it is present but unparseable; blank values are allowed.
    """
    failure_conditions = {
        "missing_case_id": is_blank("case_id"),
        "bad_charge_date": is_unparseable("charge_date"),
        "bad_resolution_date": is_unparseable("resolution_date"),
        "bad_stamp": is_unparseable(SOURCE_MODIFIED_TS),
    }
    reasons = F.concat_ws(
        ",",
        *(
            F.when(condition, reason)
            for reason, condition in failure_conditions.items()
        ),
    )
    return raw.withColumn("reasons", prevent_inlining(reasons))


def quarantine_invalid_rows(warehouse: Warehouse, raw: DataFrame) -> None:
    """Split ``raw`` between the quarantine and accepted tables, overwriting both."""
    validated = add_quarantine_reasons(raw)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(QUARANTINED).overwrite(
            validated.where("reasons != ''")
        ),
        lambda: warehouse.table(ACCEPTED).overwrite(validated.where("reasons = ''")),
    )
