"""Predict the outcome of a case from its offence and region.

An outcome's probability is its rate for the offence, scaled by a regional lift: the ratio of the
outcome's observed count in the region to the count expected from the region's offence mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.models.features import with_features
from docketry.operators.lookup import lookup
from docketry.scratch import stored

# Pseudocount added to observed and expected counts to shrink a region's lift towards 1.
REGION_PRIOR_CASES = 30


@dataclass(frozen=True)
class OutcomeModel:
    """Sparse outcome model that stores only the label combinations seen in training.

    ``pairs`` holds the counts per offence and outcome. Rates are smoothed with ``prior_cases``
    pseudocounts that follow the global outcome distribution; each outcome's share is its ``prior``.
    ``lifts`` holds the lift per region and outcome, which defaults to 1 for unseen combinations.
    ``commonest`` is the (outcome, prior) tuple with the highest prior.
    """

    pairs: DataFrame
    lifts: DataFrame
    prior_cases: float
    commonest: tuple[str | None, float | None]

    @classmethod
    def fit(cls, cases_df: DataFrame) -> OutcomeModel:
        """Fit the model on resolved cases."""
        resolved_df = cases_df.where("resolution_date IS NOT NULL")
        counts_df = resolved_df.groupBy(
            "offence_type", "region_name", "outcome"
        ).count()
        counts_df = stored(
            with_features(counts_df).select("offence", "region", "outcome", "count")
        )
        prior_cases = _estimate_offence_prior_cases(counts_df)
        prior_scale = prior_cases / (counts_df.agg(F.sum("count")).first()[0] or 1)
        priors_df = stored(
            counts_df.groupBy("outcome").agg(
                (F.sum("count") * prior_scale).alias("prior")
            )
        )
        grouped = counts_df.where("offence != ''").groupBy("offence", "outcome")
        pairs_df = stored(
            lookup(grouped.agg(F.sum("count").alias("cases")), priors_df, ["outcome"])
        )
        lifts_df = stored(
            _compute_region_lifts(counts_df, pairs_df, priors_df, prior_cases)
        )
        most_common = priors_df.orderBy(F.desc("prior"), "outcome").first() or (
            None,
            None,
        )
        return cls(pairs_df, lifts_df, prior_cases, tuple(most_common))

    def predict(self, cases_df: DataFrame) -> DataFrame:
        """Add the most likely outcome as ``predicted_outcome``, along with its ``probability``.

        The prior's contribution is computed once per region, which covers all unseen offences.
        A known offence's observed outcomes are scored once for each region it appears in.
        """
        outcome, prior = self.commonest
        global_best = F.struct(-F.lit(prior), F.lit(outcome))
        global_best = global_best.cast("struct<loss double, outcome string>")
        region_scores_df = self.lifts.groupBy("region").agg(
            _best_outcome("prior * lift").alias("region_best"),
            F.sum(_to_decimal("prior * (lift - 1)"))
            .cast("double")
            .alias("region_total"),
            F.bool_or(F.col("outcome") == outcome).alias("has_commonest"),
        )
        features_df = with_features(
            cases_df.select("offence_type", "region_name").distinct()
        )
        matched_df = (
            features_df.select("offence", "region")
            .distinct()
            .join(self.pairs, "offence")
        )
        matched_df = lookup(
            matched_df, self.lifts.drop("prior"), ["region", "outcome"]
        ).fillna({"lift": 1})
        offence_scores_df = matched_df.groupBy("offence", "region").agg(
            _best_outcome("(cases + prior) * lift").alias("offence_best"),
            F.sum(_to_decimal("cases * lift")).cast("double").alias("offence_total"),
        )
        scored_df = lookup(
            with_features(cases_df), stored(region_scores_df), ["region"]
        )
        scored_df = lookup(scored_df, stored(offence_scores_df), ["offence", "region"])
        scored_df = scored_df.fillna(
            {"region_total": 0, "offence_total": 0, "has_commonest": False}
        )
        best = F.least(
            "offence_best", "region_best", F.when(~F.col("has_commonest"), global_best)
        )
        total = self.prior_cases + F.col("region_total") + F.col("offence_total")
        probability = F.when(
            best.loss.isNotNull(), F.least(-best.loss / total, F.lit(1.0))
        )
        prediction = best.outcome.alias("predicted_outcome")
        return scored_df.select(
            *cases_df.columns, prediction, probability.alias("probability")
        )


def _best_outcome(score: str) -> Column:
    """Return the top-scoring outcome as a (loss, outcome) struct, where lower loss sorts first."""
    return F.expr(f"min(struct(-({score}) AS loss, outcome))")


def _to_decimal(sql: str) -> Column:
    """Cast a SQL expression to decimal so that, unlike with doubles, sums are order-independent."""
    return F.expr(sql).cast("decimal(27, 12)")


def _estimate_offence_prior_cases(counts_df: DataFrame) -> float:
    """Estimate the Dirichlet prior strength by the method of moments, from 0.1 to 1000.

    This is the number of cases at which an offence's own rates weigh as much as the global rates.
    It falls as same-offence pairs of cases share an outcome more often than random pairs do.
    """
    cube_df = counts_df.cube("offence", "outcome").agg(
        F.grouping_id().alias("totalled"),
        F.sum("count").cast("decimal(18, 0)").alias("cases"),
    )
    pair_counts = dict(
        cube_df.groupBy("totalled").agg(F.expr("sum(cases * (cases - 1))")).collect()
    )
    same_both, same_offence, same_outcome, all_pairs = (
        float(pair_counts.get(n, 0)) for n in range(4)
    )
    agreement = same_both / max(same_offence, 1)
    chance_agreement = same_outcome / max(all_pairs, 1)
    return max((1 - agreement) / max(agreement - chance_agreement, 0.001), 0.1)


def _compute_region_lifts(
    counts_df: DataFrame, pairs_df: DataFrame, priors_df: DataFrame, prior_cases: float
) -> DataFrame:
    """Compute each region's smoothed observed-to-expected outcome ratios, given its offence mix."""
    offence_totals_df = pairs_df.groupBy("offence").agg(F.sum("cases").alias("size"))
    mix_df = counts_df.groupBy("region", "offence").agg(F.sum("count").alias("count"))
    share = F.col("count") / (F.coalesce("size", F.lit(0)) + prior_cases)
    mix_df = mix_df.join(offence_totals_df, "offence", "left").select(
        "region", "offence", share.alias("share")
    )
    prior_shares_df = mix_df.groupBy("region").agg(
        F.sum(_to_decimal("share")).alias("prior_share")
    )
    expected_df = mix_df.join(pairs_df, "offence").withColumn(
        "expected", _to_decimal("share * cases")
    )
    grouped = expected_df.unionByName(counts_df, allowMissingColumns=True).groupBy(
        "region", "outcome"
    )
    totals_df = grouped.agg(
        F.sum("count").alias("observed"), F.sum("expected").alias("expected")
    )
    totals_df = lookup(totals_df.where("observed > 0"), priors_df, ["outcome"]).join(
        prior_shares_df, "region"
    )
    expected = (
        f"double(coalesce(expected, 0)) + prior * prior_share + {REGION_PRIOR_CASES}"
    )
    lift = f"(observed + {REGION_PRIOR_CASES}) / ({expected}) AS lift"
    return totals_df.selectExpr("region", "outcome", "prior", lift)
