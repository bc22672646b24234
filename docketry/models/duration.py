"""Predict how many days a case will take to resolve.

A prediction is the offence's typical duration multiplied by a regional factor. Both are medians,
which minimise absolute error, and are estimated on a log scale so that the effects are additive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.models.features import with_features
from docketry.operators.lookup import lookup
from docketry.reports.resolution import add_resolution_days
from docketry.scratch import checkpointed, stored

# Shrinkage strength: an effect is halved at this many cases and shrinks further with fewer.
OFFENCE_PRIOR_CASES = 2
REGION_PRIOR_CASES = 30


@dataclass(frozen=True)
class DurationModel:
    """Additive model of log(1 + days): the global median plus offence and region effects."""

    base: float
    offences: DataFrame
    regions: DataFrame

    @classmethod
    def fit(cls, cases_df: DataFrame) -> DurationModel:
        """Fit on cases whose charge and resolution dates are present and in chronological order."""
        resolved_df = add_resolution_days(cases_df).where("days IS NOT NULL")
        counts_df = resolved_df.groupBy("offence_type", "region_name", "days").count()
        histogram_df = checkpointed(
            with_features(counts_df).selectExpr(
                "offence", "region", "log1p(days) AS rest", "count"
            )
        )
        base = histogram_df.selectExpr("percentile(rest, 0.5, count)").first()[0] or 0.0
        centred_df = histogram_df.withColumn("rest", F.col("rest") - base)
        offence_effects_df = _estimate_feature_effects(
            centred_df, "offence", OFFENCE_PRIOR_CASES
        )
        residuals_df = lookup(centred_df, offence_effects_df, ["offence"]).withColumn(
            "rest", F.expr("rest - coalesce(offence_effect, 0)")
        )
        return cls(
            base,
            offence_effects_df,
            _estimate_feature_effects(residuals_df, "region", REGION_PRIOR_CASES),
        )

    def predict(self, cases_df: DataFrame) -> DataFrame:
        """Add ``predicted_days``. Offences and regions unseen in training have zero effect."""
        joined_df = lookup(with_features(cases_df), self.offences, ["offence"])
        joined_df = lookup(joined_df, self.regions, ["region"])
        effects = F.expr("coalesce(offence_effect, 0) + coalesce(region_effect, 0)")
        days = F.greatest(F.expm1(effects + self.base), F.lit(0.0))
        return joined_df.select(*cases_df.columns, days.alias("predicted_days"))


def _estimate_feature_effects(
    histogram_df: DataFrame, feature: str, prior_cases: int
) -> DataFrame:
    """Return the median residual per ``feature`` value, shrunk towards 0 for small samples."""
    # Round to limit the number of distinct values the percentile aggregate has to buffer.
    median = "percentile(rint(rest * 100), 0.5, count) / 100"
    effect = f"{median} * sum(count) / (sum(count) + {prior_cases}) AS {feature}_effect"
    return stored(
        histogram_df.where(f"{feature} != ''").groupBy(feature).agg(F.expr(effect))
    )
