"""Estimate compliance after shelf work for days where the measurement is missing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from shelfscan.models.linear import LinearScore, clip
from shelfscan.operators.daily import daily_means, with_store
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize

_FEATURES = ("start", "expected_gain", "availability", "availability_missing")

# Shrink each store's repair share toward the overall share, with a prior worth one extra day with a 15-point gap.
_PRIOR_WEIGHT = 15.0**2


def _clip_percent(name: str) -> Column:
    return clip(col(name), 0.0, 100.0)


def _with_features(
    daily_df: DataFrame, store_shares: DataFrame, overall_share: float
) -> DataFrame:
    pre_compliance = _clip_percent("pre_pog")
    features = (
        pre_compliance,
        coalesce("repair_share", lit(overall_share)) * (100 - pre_compliance),
        coalesce(_clip_percent("pre_osa"), lit(100.0)),
        isnull("pre_osa").cast("double"),
    )
    return daily_df.join(store_shares, "store_id", "left").withColumns(
        dict(zip(_FEATURES, features))
    )


@dataclass(frozen=True)
class PostComplianceModel:
    """Predicts post-work compliance from the share of the compliance gap that each store's staff typically close.

    A linear regression combines the expected gain from this share with pre-work compliance and availability.
    Stores not seen in training fall back to the overall share.
    """

    store_shares: DataFrame
    overall_share: float
    score: LinearScore

    @classmethod
    def fit(cls, daily_df: DataFrame) -> PostComplianceModel:
        """Fit on days with a non-null `post_pog`. If there are none, the model predicts `pre_pog`."""
        train_df = daily_df.filter("post_pog IS NOT NULL").withColumn(
            "label", _clip_percent("post_pog")
        )
        gap = 100 - _clip_percent("pre_pog")
        gain = col("label") - _clip_percent("pre_pog")
        sums = train_df.groupBy("store_id").agg(
            F.sum(gap * gain).alias("closed"), F.sum(gap * gap).alias("weight")
        )
        sums = materialize(sums, "store_sums")
        n_stores, overall_share = sums.selectExpr(
            "count(*)", "coalesce(try_divide(sum(closed), sum(weight)), 0)"
        ).first()
        smoothed_share = (col("closed") + overall_share * _PRIOR_WEIGHT) / (
            col("weight") + _PRIOR_WEIGHT
        )
        shares = sums.select("store_id", smoothed_share.alias("repair_share"))
        if not n_stores:
            return cls(shares, overall_share, LinearScore(weights={"start": 1.0}))
        estimator = LinearRegression(solver="normal", regParam=1e-6)
        return cls(
            shares,
            overall_share,
            LinearScore.fit(
                estimator, _with_features(train_df, shares, overall_share), _FEATURES
            ),
        )

    def with_estimate(self, daily_df: DataFrame) -> DataFrame:
        """Add `estimate`, clipped to [0, 100], to a DataFrame with `store_id`, `pre_pog` and `pre_osa`."""
        features = _with_features(daily_df, self.store_shares, self.overall_share)
        scored = features.select(
            *daily_df.columns, self.score.column().alias("estimate")
        )
        return scored.withColumn("estimate", _clip_percent("estimate"))


def estimate_post_compliance(instance: Instance, holdout_start: date) -> DataFrame:
    """Train on days before `holdout_start` and return an estimate for every day with a non-null `pre_pog`."""
    daily_df = with_store(
        daily_means(instance.daily_compliance).filter("pre_pog IS NOT NULL"), instance
    )
    daily_df = materialize(
        daily_df.withColumn("held_out", col("compliance_date") >= holdout_start), "days"
    )
    return (
        PostComplianceModel.fit(daily_df.filter("NOT held_out"))
        .with_estimate(daily_df)
        .select(
            "store_planogram_id",
            "compliance_date",
            "held_out",
            "pre_pog",
            "post_pog",
            "estimate",
        )
    )
