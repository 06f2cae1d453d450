"""Shared supervised learning utilities: a time-based train/test split and logistic regression on named columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import utc_midnight
from carelake.operators.frames import create_literal_df

TEST_START_DATE = date(2024, 1, 1)
INTERCEPT = "intercept"

_REG_PARAM = 1e-3
_MAX_LOG_ODDS = 15.0


def time_split(time_col: str, test_start_date: date = TEST_START_DATE) -> Column:
    """Label rows ``train`` before ``test_start_date`` and ``test`` otherwise, for out-of-time evaluation."""
    return (
        F.when(F.col(time_col) < utc_midnight(test_start_date), "train")
        .otherwise("test")
        .alias("split")
    )


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a lightly regularized logistic regression and return ``(term, coefficient)`` rows.

    Empty input yields all-zero coefficients, which predict a probability of 0.5.
    """
    intercept = 0.0
    coefficients = [0.0] * len(feature_cols)
    if not df.isEmpty():
        feature_vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
        train_df = df.select(
            feature_vector.alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(
            family="binomial", regParam=_REG_PARAM, tol=1e-5
        ).fit(train_df)
        intercept = model.intercept
        coefficients = model.coefficients.toArray().tolist()
        if not any(coefficients):
            # Clip the intercept, which is infinite when the training data has only one class.
            intercept = max(-_MAX_LOG_ODDS, min(_MAX_LOG_ODDS, intercept))
    terms = [(INTERCEPT, intercept), *zip(feature_cols, coefficients, strict=True)]
    return create_literal_df(df.sparkSession, terms, "term string, coefficient double")


def log_odds(model: DataFrame) -> Column:
    """Build the log-odds expression for a ``fit_logistic`` model over its feature columns."""
    coefficients = dict(model.collect())
    intercept = F.lit(coefficients.pop(INTERCEPT))
    return sum(
        (F.col(term) * coefficient for term, coefficient in coefficients.items()),
        intercept,
    )


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))
