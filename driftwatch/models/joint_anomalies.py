"""Score multivariate anomalies across measures using the Mahalanobis distance."""

from collections.abc import Sequence
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of pseudo-observations used to shrink the covariance towards the identity matrix.
_PRIOR_ROWS = 20
_MIN_EIGENVALUE = 0.01


def estimate_covariance(
    reference_scores: DataFrame, measures: Sequence[str]
) -> np.ndarray:
    """Estimate the covariance of zero-centred scores from pairwise-complete rows."""
    products = [F.col(a) * F.col(b) for a, b in product(measures, repeat=2)]
    sums, counts = reference_scores.agg(
        F.array(*(F.coalesce(F.sum(term), F.lit(0.0)) for term in products)),
        F.array(*map(F.count, products)),
    ).first()
    shape = (len(measures), len(measures))
    covariance = (np.reshape(sums, shape) + _PRIOR_ROWS * np.eye(len(measures))) / (
        np.reshape(counts, shape) + _PRIOR_ROWS
    )
    # Pairwise estimates use different rows, so the matrix may not be positive definite.
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors * np.maximum(eigenvalues, _MIN_EIGENVALUE) @ eigenvectors.T


def joint_score(measures: Sequence[str], covariance: np.ndarray) -> Column:
    """Return the Mahalanobis distance over a row's non-null measures, converted to a z-score.

    The squared distance is chi-square distributed with one degree of freedom per measure. The
    Wilson-Hilferty cube-root transform makes rows with different numbers of measures comparable.
    """
    scores = []
    for size in range(len(measures), 0, -1):
        for subset in combinations(range(len(measures)), size):
            precision = np.linalg.inv(covariance[np.ix_(subset, subset)])
            squared_distance = sum(
                float(precision[i, j]) * F.col(measures[a]) * F.col(measures[b])
                for (i, a), (j, b) in product(enumerate(subset), repeat=2)
            )
            variance = 2 / (9 * size)
            scores.append(
                (F.cbrt(squared_distance / size) - (1 - variance)) / variance**0.5
            )
    # A score is null if any of its measures is, so the first non-null uses all available measures.
    return F.coalesce(*scores)
