"""Generalized linear models over a small set of numeric features."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, log, zeroifnull

from lanewright.operators.reuse import cached

# GLM families: binomial for probabilities, Gaussian for continuous values.
BINOMIAL = "binomial"
GAUSSIAN = "gaussian"

# Just enough regularization to keep weights finite with collinear features or few examples.
RIDGE_PENALTY = 1e-4


def log_odds(probability: Column) -> Column:
    """Return the logit of a probability, the scale on which effects are additive."""
    return log(probability / (1 - probability))


def _with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    values = array(*(zeroifnull(feature.cast("double")) for feature in features))
    return df.withColumn("features", array_to_vector(values))


def fit_linear(
    examples: DataFrame, features: Sequence[Column], family: str, path: str
) -> None:
    """Fit a model to the ``label`` column and save it to a new ``path``. Null features count as 0.

    Two all-zero examples, labelled 0 and 1, act as a prior, so a model can be fitted even when the
    training data is empty or has only one class.
    """
    prior_df = examples.sparkSession.range(0, 2, 1, 1).toDF("label")
    train_df = (
        _with_features(examples, features)
        .select(col("label").cast("double"), "features")
        .union(_with_features(prior_df, [lit(0)] * len(features)))
    )
    with cached(train_df) as cached_df:
        GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
            cached_df
        ).save(path)


def predict_linear(df: DataFrame, features: Sequence[Column], path: str) -> DataFrame:
    """Add a ``prediction`` column using the model saved at ``path``."""
    model = GeneralizedLinearRegressionModel.load(path)
    return model.transform(_with_features(df, features)).drop("features")
