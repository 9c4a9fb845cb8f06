"""Linear least squares from one pass of sums.

The model is fitted on standardised features, so columns of very different size do
not spoil the solution. Spark adds up their products; what is solved on the driver
is a matrix as wide as the features, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import column
from tablewright.operators.preprocessing import fit_standard


@dataclass(frozen=True)
class LinearModel:
    """``target = intercept + sum(coefficient * feature)``, and the target's ``mean`` in the fit."""

    features: tuple
    coefficients: tuple
    intercept: float
    mean: float

    def predict(self) -> Column:
        total = F.lit(self.intercept)
        for name, coefficient in zip(self.features, self.coefficients):
            total = total + column(name) * F.lit(coefficient)
        return total


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """The linear function of ``features`` with the least sum of squared errors.

    All values must be present. If several functions fit equally well, as with
    constant or dependent features, one of them is returned.
    """
    names = [*features, target]
    scaler = fit_standard(df, names)
    scaled = scaler.transform(df.select(*map(column, names)))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = scaled.agg(*[F.sum(column(names[i]) * column(names[j])) for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    solution = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-12)[0]
    coefficients = [float(b) * scaler.scales[target] / scaler.scales[f] for b, f in zip(solution, features)]
    mean = scaler.means[target]
    intercept = mean - sum(b * scaler.means[f] for b, f in zip(coefficients, features))
    return LinearModel(tuple(features), tuple(coefficients), intercept, mean)
