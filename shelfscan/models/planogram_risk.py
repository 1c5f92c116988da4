"""Predict, before a scan is copied, the probability that its copy will be matched to the wrong planogram."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, lit, log1p, to_date

from shelfscan.functions.measures import nan_to_null
from shelfscan.functions.payloads import COPY_MODES
from shelfscan.models.linear import LinearScore, clip
from shelfscan.operators.comparison import first_sections, build_and_join_sides
from shelfscan.operators.files import file_links
from shelfscan.sources.instance import Instance
from shelfscan.sources.scratch import materialize

RATES = (
    "compliance_rate",
    "facing_compliance_rate",
    "sequence_compliance_rate",
    "initial_pre_compliance",
)

# Ridge penalty as an equivalent number of examples, so it stabilizes small training sets and fades on large ones.
_PRIOR_EXAMPLES = 20.0
# Keeps predicted risk strictly between 0 and 1.
_MAX_LOG_ODDS = 12.0


def scan_inputs(instance: Instance) -> DataFrame:
    """Return each `scan_id` with its `file_count` and the `RATES` and planogram name from its lowest-id report."""
    file_counts = file_links(instance).groupBy("scan_id").count()
    return (
        first_sections(instance)
        .join(file_counts, "scan_id", "left")
        .selectExpr(
            "scan_id", "coalesce(count, 0) AS file_count", *RATES, "planogram_name"
        )
    )


def build_training_examples(
    pairs: DataFrame, runs: DataFrame, source: Instance, target: Instance
) -> DataFrame:
    """Return the source scan's inputs for each pair with both planogram names, labeled `wrong` if the names differ."""
    return (
        build_and_join_sides(pairs, source, target, scan_inputs)
        .filter("source_planogram_name != '' AND target_planogram_name != ''")
        .join(runs, "run_id")
        .selectExpr(
            "run_id",
            "source_scan_id",
            "started_at",
            "copy_mode",
            *(f"source_{name} AS {name}" for name in ("file_count", *RATES)),
            "source_planogram_name != target_planogram_name AS wrong",
        )
    )


def _feature_columns() -> dict[str, Column]:
    features = {
        f"is_{mode}": col("copy_mode").eqNullSafe(mode).cast("double")
        for mode in COPY_MODES
    }
    features["log_file_count"] = log1p("file_count")
    for name in RATES:
        features[f"{name}_share"] = coalesce(
            clip(nan_to_null(name), 0.0, 100.0) / 100, lit(0.5)
        )
        features[f"{name}_missing"] = nan_to_null(name).isNull().cast("double")
    return features


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression on the copy mode and `scan_inputs`. An untrained model predicts 0.5 for every scan."""

    log_odds: LinearScore = LinearScore()

    @classmethod
    def fit(cls, examples: DataFrame) -> RiskModel:
        """Fit on the output of `build_training_examples`. Return an untrained model unless both classes are present."""
        n_examples, n_positive = examples.selectExpr(
            "count(*)", "count_if(wrong)"
        ).first()
        if n_positive in (0, n_examples):
            return cls()
        features = _feature_columns()
        train_df = examples.withColumns(
            {**features, "label": col("wrong").cast("double")}
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_PRIOR_EXAMPLES / n_examples
        )
        return cls(LinearScore.fit(estimator, train_df, list(features)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a saved model."""
        return cls(LinearScore.load(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for scoring new scans later."""
        self.log_odds.save(spark, path)

    def with_risk(self, inputs: DataFrame) -> DataFrame:
        """Add the predicted `risk` to a DataFrame with `copy_mode` and the `scan_inputs` columns."""
        scored = inputs.withColumns(_feature_columns()).select(
            *inputs.columns, self.log_odds.column().alias("risk")
        )
        return scored.withColumn(
            "risk", 1 / (1 + exp(-clip(col("risk"), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
        )


def train_risk_model(
    examples: DataFrame, holdout_start: date, model_path: str
) -> DataFrame:
    """Train on runs before `holdout_start`, save the model, and return all examples with `held_out` and `risk`."""
    dataset = materialize(
        examples.withColumn("held_out", to_date("started_at") >= holdout_start),
        "outcomes",
    )
    model = RiskModel.fit(dataset.filter("NOT held_out"))
    model.save(dataset.sparkSession, model_path)
    return model.with_risk(dataset).select(
        "run_id", "source_scan_id", "held_out", "wrong", "risk"
    )
