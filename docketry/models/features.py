"""Case features shared by the models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import folded_label


def with_features(cases_df: DataFrame) -> DataFrame:
    """Add normalised ``offence`` and ``region`` columns so that spelling variants group together.

    Missing labels become empty strings.
    """
    sources = {"offence": "offence_type", "region": "region_name"}
    return cases_df.withColumns(
        {
            name: F.coalesce(folded_label(source), F.lit(""))
            for name, source in sources.items()
        }
    )
