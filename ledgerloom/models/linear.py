"""Fit linear models with Spark ML and return them as plain column expressions.

Features are SQL expressions, with nulls imputed as 0. The solver needs only a few passes over
the training data, and scoring uses Spark's regular code generation.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.scratch import Scratch

_L2_REG_PARAM = 1e-3
_MAX_ITERATIONS = 15
_TOLERANCE = 1e-3

_log = logging.getLogger(__name__)


def fit_logistic_regression(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return the predicted probability of a boolean ``label``."""
    return _fit_glm(training, features, label, "binomial", "1 / (1 + exp(-({})))")


def fit_linear_regression(
    training: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a least-squares regression and return the predicted value of a numeric ``label``."""
    return _fit_glm(training, features, label, "gaussian", "{}")


def _fit_glm(
    training: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    inverse_link: str,
) -> Column:
    feature_exprs = [f"coalesce(double({feature}), 0)" for feature in features]
    examples = training.selectExpr(
        f"array({', '.join(feature_exprs)}) AS x", f"double({label}) AS label"
    )
    with Scratch(training.sparkSession, "examples") as scratch:
        examples, (min_label, max_label) = scratch.keep_measured(
            examples, F.expr("struct(min(label), max(label))")
        )
        if min_label == max_label:
            # With no examples or a single label value there is nothing to fit; predict a constant.
            return F.lit(min_label or 0.0)
        estimator = GeneralizedLinearRegression(
            family=family,
            regParam=_L2_REG_PARAM,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        model = estimator.fit(
            examples.withColumn("features", array_to_vector(F.col("x")))
        )
        if model.summary.numIterations >= _MAX_ITERATIONS:
            _log.warning(
                "the fit of %s had not converged after %d passes",
                label,
                _MAX_ITERATIONS,
            )
    terms = [
        f"{float(weight)!r}D * {x}"
        for weight, x in zip(model.coefficients, feature_exprs)
    ]
    return F.expr(inverse_link.format(" + ".join([f"{model.intercept!r}D", *terms])))
