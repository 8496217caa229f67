"""Logistic regression with coefficients reported as odds ratios."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from finecast.operators.keys import LABEL
from finecast.sources.literals import literal_frame
from finecast.sources.scratch import materialize

_RESULT_SCHEMA = "term string, odds_ratio double, n_train bigint"


def compute_odds_ratios(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the chargeback odds ratio per unit increase in each feature, or no rows if a class is missing.

    Minimizes the summed log loss plus an L2 penalty of half the squared coefficients, excluding the intercept.
    The features are discrete, so the optimizer runs on one weighted row per combination of values.
    """
    counts_df = materialize(df.groupBy(*features, LABEL).count())
    n_rows, n_classes = counts_df.agg(F.sum("count"), count_distinct(LABEL)).first()
    if n_classes < 2:
        return literal_frame(df.sparkSession, [], _RESULT_SCHEMA)
    # MLlib regularizes the mean loss rather than the sum, so scale regParam by 1 / n_rows.
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="count",
        regParam=1 / n_rows,
        standardization=False,
        tol=1e-14,
        maxIter=500,
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            counts_df
        )
    )
    coefficients = _newton_step(
        counts_df, features, np.array([model.intercept, *model.coefficients])
    )
    ratios = (
        (term, math.exp(coef), n_rows)
        for term, coef in zip(["intercept", *features], coefficients)
    )
    return literal_frame(df.sparkSession, ratios, _RESULT_SCHEMA)


def _newton_step(
    counts_df: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> np.ndarray:
    """Refine the coefficients with one Newton step.

    MLlib stops when the loss plateaus, at about seven digits of precision; one step doubles that.
    """
    inputs = ["1D", *(f"double({name})" for name in features)]
    log_odds = " + ".join(
        f"{coef!r}D * {name}" for coef, name in zip(coefficients.tolist(), inputs)
    )
    grad_exprs = [f"sum(count * (chance - {LABEL}) * {name})" for name in inputs]
    hess_exprs = [
        f"sum(count * chance * (1 - chance) * {x_i} * {x_j})"
        for x_i in inputs
        for x_j in inputs
    ]
    sums = counts_df.withColumn(
        "chance", expr(f"1 / (1 + exp(-({log_odds})))")
    ).selectExpr(*grad_exprs, *hess_exprs)
    gradient, *hessian = np.reshape(sums.first(), (-1, len(inputs)))
    penalty = np.diag([0.0] + [1.0] * len(features))
    return coefficients - np.linalg.solve(
        penalty + hessian, gradient + penalty @ coefficients
    )
