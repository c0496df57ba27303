"""Least-squares regression as an MLlib pipeline."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiermill.functions import ColumnOrName, as_column
from tiermill.operators.layout import cached

# Features count as collinear if their correlation matrix has an eigenvalue at or below this.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_linear_regression(
    train: DataFrame, features: Sequence[str], label: str
) -> PipelineModel | None:
    """Fit ordinary least squares with an intercept, or return None if there are no rows.

    Rows with identical features are aggregated into one weighted row with their mean label, which
    gives the same fit from far fewer vectors. Features that are constant or collinear with earlier
    ones are dropped. The result is a standard pipeline model that can be saved and loaded.
    """
    weighted = train.groupBy(*features).agg(
        F.avg(label).alias(label), F.count("*").alias("_rows")
    )
    with cached(weighted) as examples:
        independent_features = _select_independent_features(examples, features)
        if independent_features is None:
            return None
        assembler = VectorAssembler(
            inputCols=independent_features, outputCol="features"
        )
        regression = LinearRegression(
            labelCol=label, weightCol="_rows", solver="normal"
        )
        return Pipeline(stages=[assembler, regression]).fit(examples)


def coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the fitted coefficient of each feature the model uses, keyed by name."""
    assembler, regression = model.stages
    return dict(
        zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    )


def intercept(model: PipelineModel) -> float:
    """Return the fitted intercept."""
    return model.stages[-1].intercept


def prediction(model: PipelineModel) -> Column:
    """Return the prediction as a column expression, which avoids building a vector per row."""
    terms = (F.col(name) * weight for name, weight in coefficients(model).items())
    return sum(terms, F.lit(0.0)) + intercept(model)


def regression_metrics(actual: ColumnOrName, predicted: ColumnOrName) -> list[Column]:
    """Return single-pass ``rmse`` and ``r2`` aggregates over rows where ``actual`` is not null."""
    mse = F.avg(F.pow(as_column(actual) - as_column(predicted), 2))
    r2 = 1 - F.try_divide(mse, F.var_pop(actual))
    return [F.sqrt(mse).alias("rmse"), r2.alias("r2")]


def _select_independent_features(
    df: DataFrame, features: Sequence[str]
) -> list[str] | None:
    """Return the features that are neither constant nor collinear with earlier ones.

    Rounding errors can hide constant or collinear features from MLlib's solver, which then returns
    a suboptimal fit. Returns None if ``df`` is empty.
    """
    variation_checks = F.array(*(F.min(name) < F.max(name) for name in features))
    covariance_aggs = F.array(*(F.covar_pop(a, b) for a in features for b in features))
    count, has_variance, covariances = df.agg(
        F.count("*"), variation_checks, covariance_aggs
    ).first()
    if not count:
        return None
    covariance = np.reshape(covariances, (len(features), -1))
    selected: list[int] = []
    for candidate in np.flatnonzero(has_variance):
        submatrix = covariance[np.ix_([*selected, candidate], [*selected, candidate])]
        stddev = np.sqrt(np.diag(submatrix))
        if (
            np.linalg.eigvalsh(submatrix / np.outer(stddev, stddev))[0]
            > _COLLINEARITY_TOLERANCE
        ):
            selected.append(candidate)
    return [features[i] for i in selected]
