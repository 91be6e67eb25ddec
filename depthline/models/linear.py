"""Linear models fitted with MLlib and scored with native column expressions."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.sources.files import HadoopDirectory

_MODEL_FILE = "model/weights.json"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, df: DataFrame, features: Sequence[str]
    ) -> "LinearModel":
        """Fit an MLlib linear estimator on the given feature columns."""
        model = estimator.fit(
            df.withColumn("features", array_to_vector(F.array(*features)))
        )
        return cls(
            model.intercept,
            dict(zip(features, map(float, model.coefficients.toArray()))),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load a saved model from ``folder``."""
        return cls(**json.loads(HadoopDirectory(spark, folder).read_text(_MODEL_FILE)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        HadoopDirectory(spark, folder).create_text(
            _MODEL_FILE, json.dumps(asdict(self), indent=2)
        )

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))
