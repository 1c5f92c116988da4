"""Linear models that are fitted with Spark ML, saved as a small table, and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, when

_MODEL_SCHEMA = "intercept double, weights map<string,double>"


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


@dataclass(frozen=True)
class LinearScore:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
    ) -> LinearScore:
        """Fit a linear estimator on the feature columns, using `label` as the target."""
        model = estimator.fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(train_df)
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearScore:
        """Load a model written by `save`."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).json(path).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single line of JSON."""
        weights = create_map(
            *(lit(part) for entry in self.weights.items() for part in entry)
        )
        model_df = spark.range(1, numPartitions=1).select(
            lit(self.intercept), weights.cast("map<string,double>")
        )
        model_df.toDF("intercept", "weights").write.json(path)

    def column(self) -> Column:
        """Return an expression that computes the score from the feature columns."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
