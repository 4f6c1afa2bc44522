"""Fit, save and apply the generalised linear models used for forecasting."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Model = GeneralizedLinearRegressionModel

# Ridge penalty strength, as an equivalent number of users. It regularises small datasets strongly
# and shrinks on large ones, down to a minimum that still handles collinear features.
PRIOR_USERS = 30
_MIN_RIDGE = 1e-6

# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-4

_logger = logging.getLogger(__name__)


def is_holdout() -> Column:
    """Flag the 20% of users held out from training: those whose id ends in 0 or 5."""
    return F.col("user_id").substr(-1, 1).isin("0", "5").alias("is_holdout")


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble features into the `inputs` array column that `fit` and `predict` expect."""
    return F.array(*features).cast("array<double>").alias("inputs")


def fit(
    examples: DataFrame, label: Column, family: str, path: str | None = None
) -> Model | None:
    """Fit a ``binomial`` or ``gaussian`` model, or return None if there are no examples.

    If `path` is given, the model is saved there; it must not already exist. Iteratively reweighted
    least squares needs only a few passes over the data, where a gradient method would need dozens.
    """
    num_users = examples.count()
    if not num_users:
        _logger.warning(
            "There are no users to learn from, so no model was fitted or saved."
        )
        return None
    ridge = max(PRIOR_USERS / num_users, _MIN_RIDGE)
    estimator = GeneralizedLinearRegression(family=family, regParam=ridge, tol=1e-2)
    training_df = examples.select(
        array_to_vector("inputs").alias("features"), label.alias("label")
    )
    model = estimator.fit(training_df)
    if path:
        model.save(path)
    return model


def predict(
    model: Model | None, df: DataFrame, output_col: str, default: float
) -> DataFrame:
    """Add the model's prediction as `output_col`, falling back to `default` if `model` is None."""
    if model is None:
        return df.withColumn(output_col, F.lit(default))
    scored = model.transform(df.withColumn("features", array_to_vector("inputs")))
    return scored.drop("features").withColumnRenamed("prediction", output_col)


def predict_probability(
    model: Model | None, df: DataFrame, output_col: str
) -> DataFrame:
    """Add a binomial model's prediction as `output_col`, clipped to strictly between 0 and 1."""
    clipped = F.least(
        F.greatest(output_col, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return predict(model, df, output_col, default=0.5).withColumn(output_col, clipped)
