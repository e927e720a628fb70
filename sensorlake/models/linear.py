"""Linear models fitted with MLlib and applied as plain column expressions."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, exp, lit

# Just enough L2 regularization to keep constant or collinear features from breaking a fit.
_RIDGE_PENALTY = 1e-4

logger = logging.getLogger(__name__)


def fit_least_squares(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression and return its prediction expression, or 0 if there are no training rows.

    The normal equations are accumulated in one distributed pass.
    """
    min_label, max_label = df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            _build_training_data(df, features, label)
        ),
        features,
    )


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column, max_iterations: int = 200
) -> Column:
    """Return the fitted probability of a boolean label, or a smoothed constant if either class is absent."""
    positive_count, negative_count = df.agg(count_if(label), count_if(~label)).first()
    if positive_count and negative_count:
        model = LogisticRegression(
            maxIter=max_iterations, regParam=_RIDGE_PENALTY, tol=1e-4
        ).fit(_build_training_data(df, features, label))
        warn_unless_converged(
            "logistic regression", model.summary.totalIterations, max_iterations
        )
        log_odds = _linear_predictor(model, features)
    else:
        log_odds = lit(math.log((positive_count + 1) / (negative_count + 1)))
    return 1 / (1 + exp(-log_odds))


def warn_unless_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        logger.warning(
            "%s stopped after %d iterations without reaching its tolerance",
            model_name,
            iterations,
        )


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(array(*features).cast("array<double>"))
    return df.select(vector.alias("features"), label.cast("double").alias("label"))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    return sum(
        (weight * feature for weight, feature in zip(weights, features)),
        lit(model.intercept),
    )
