"""Generalised linear models, fitted with MLlib and applied as native column expressions."""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, get, greatest, least, lit

from platewise.functions.literals import literal_array

# A small L2 penalty keeps the fit stable with constant, collinear or sparse features.
_RIDGE = 1e-3

# Round coefficients to remove floating-point noise from nondeterministic summation order.
_COEFFICIENT_DIGITS = 7


def fit_linear_score(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: Literal["gaussian", "binomial"],
    weight: Column | None = None,
    category: tuple[Column, int] | None = None,
) -> Column:
    """Fit a model and return its linear predictor, usable on any rows that have the features.

    For ``binomial`` the label is a proportion from 0 to 1 and the predictor is in log odds.
    ``category`` is a column of zero-based levels and the number of levels; it is one-hot encoded,
    so each level gets its own coefficient. Each iteration is one distributed pass that produces a
    few aggregates. If ``train_df`` is empty, the predictor is 0.
    """
    level, level_count = category or (None, 0)
    numeric_cols = [feature.cast("double") for feature in features]
    one_hot_cols = [(level == value).cast("double") for value in range(level_count)]
    examples = train_df.select(
        array_to_vector(array(*numeric_cols, *one_hot_cols)).alias("x"),
        label.cast("double").alias("y"),
        (lit(1.0) if weight is None else weight.cast("double")).alias("w"),
    ).persist()
    try:
        if examples.count() == 0:
            return lit(0.0)
        model = GeneralizedLinearRegression(
            featuresCol="x",
            labelCol="y",
            weightCol="w",
            family=family,
            regParam=_RIDGE,
            tol=1e-2,
        ).fit(examples)
    finally:
        examples.unpersist()

    coefficients = model.coefficients.toArray().round(_COEFFICIENT_DIGITS).tolist()
    terms = [
        feature * coefficient
        for feature, coefficient in zip(numeric_cols, coefficients)
    ]
    if category:
        terms.append(
            get(literal_array(coefficients[len(numeric_cols) :], "double"), level)
        )
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DIGITS)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``, inclusive."""
    return least(greatest(value, lit(low)), lit(high))


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))
