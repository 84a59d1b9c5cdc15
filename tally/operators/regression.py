"""Least squares over tables of any size."""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Fit(NamedTuple):
    """Coefficients and standard errors, intercept first; None where the fit is not unique."""

    coefficients: list[float | None]
    errors: list[float | None]
    n: int
    r2: float | None


def least_squares(rows: DataFrame, target: str, factors: list[str]) -> Fit:
    """Fit ``target`` on an intercept and ``factors`` in one pass over ``rows``.

    Every task gathers means and co-moments, which lose no precision to large
    values; the equations of one row per factor are solved on the driver.
    """
    import numpy as np

    names = [*factors, target]
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    found = rows.agg(F.count(F.lit(1)), *[F.avg(x) for x in names],
                     *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    n, k = found[0], len(factors)
    none = Fit([None] * (k + 1), [None] * (k + 1), n, None)
    if n < k + 2:
        return none
    means, moments = np.array(found[1:k + 2]), np.zeros((k + 1, k + 1))
    for (i, j), value in zip(pairs, found[k + 2:]):
        moments[i, j] = moments[j, i] = value * n
    inner, cross, total = moments[:k, :k], moments[:k, k], moments[k, k]
    spread = np.sqrt(inner.diagonal())
    if not spread.all() or np.linalg.cond(inner / np.outer(spread, spread)) > 1e12:
        return none
    inverse = np.linalg.inv(inner / np.outer(spread, spread)) / np.outer(spread, spread)
    slopes = inverse @ cross
    unexplained = max(0.0, total - slopes @ cross)
    variance = unexplained / (n - k - 1)
    errors = np.sqrt(variance * np.array([1 / n + means[:k] @ inverse @ means[:k], *inverse.diagonal()]))
    return Fit([float(means[k] - slopes @ means[:k]), *slopes.tolist()], errors.tolist(), n,
               float(1 - unexplained / total) if total else None)


def held_out_estimate(rows: DataFrame, target: str, factors: list[str], fold: str, folds: int) -> Column:
    """Estimate of ``target`` for each row, fitted on the rows of all other folds.

    ``fold`` is a whole number from 0 to ``folds`` - 1. One pass gathers the sums of
    products per fold. Factors that add nothing to the others get no weight, and
    estimates stay within the range of the targets they are learned from. Without
    rows in other folds the estimate is 0.
    """
    import numpy as np

    names = [*factors, target]
    terms = [F.lit(1.0), *[F.col(x) for x in names]]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = np.zeros((folds, len(terms), len(terms)))
    low, high = np.full(folds, np.inf), np.full(folds, -np.inf)
    for row in rows.groupBy(fold).agg(F.min(target), F.max(target), *[F.sum(terms[i] * terms[j]) for i, j in pairs]).collect():
        low[row[0]], high[row[0]] = row[1], row[2]
        for (i, j), value in zip(pairs, row[3:]):
            sums[row[0], i, j] = sums[row[0], j, i] = value
    weights, bounds = np.zeros((folds, len(factors) + 1)), np.zeros((folds, 2))
    for k in range(folds):
        others = np.arange(folds) != k
        learned = sums[others].sum(axis=0)
        if not learned[0, 0]:
            continue
        size = np.sqrt(learned.diagonal()[:-1])
        size[size == 0] = 1
        weights[k] = np.linalg.pinv(learned[:-1, :-1] / np.outer(size, size), 1e-12, hermitian=True) @ (learned[:-1, -1] / size) / size
        bounds[k] = low[others].min(), high[others].max()

    def of_fold(values) -> Column:
        return F.element_at(F.array(*[F.lit(float(x)) for x in values]), F.col(fold) + 1)

    found = of_fold(weights[:, 0])
    for i, name in enumerate(factors, 1):
        found = found + of_fold(weights[:, i]) * F.col(name)
    return F.greatest(F.least(found, of_fold(bounds[:, 1])), of_fold(bounds[:, 0]))
