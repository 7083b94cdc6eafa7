"""Linear models that are fitted with Spark ML and applied as plain column expressions.

Column expressions support codegen and can score any batch or streaming DataFrame with the same
columns. Features must be non-null DOUBLE columns.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REG_PARAM = 0.01


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble columns into the `features` vector that Spark ML expects."""
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def fit_linear_predictor(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column | str]
) -> Column:
    """Fit a linear estimator and return its intercept plus the weighted sum of the features."""
    model = estimator.fit(train_df.select("*", feature_vector(features)))
    columns = (
        F.col(feature) if isinstance(feature, str) else feature for feature in features
    )
    terms = (
        float(weight) * column for weight, column in zip(model.coefficients, columns)
    )
    return sum(terms, F.lit(model.intercept))


def fit_log_odds(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on the boolean `label_col` and return its log-odds expression.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit(math.log((num_positives + 1) / (num_examples - num_positives + 1)))
    estimator = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
    labelled_df = train_df.select(
        *features, F.col(label_col).cast("double").alias("label")
    )
    return fit_linear_predictor(estimator, labelled_df, features)


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


def surprise(observed: Column, expected: Column) -> Column:
    """Return the z-score of a Poisson count, using the Anscombe transform."""
    return 2 * (F.sqrt(observed + 0.375) - F.sqrt(expected + 0.375))
