"""Fill gaps in the importance ratings with their expected values.

The ratings are taken to follow a joint normal distribution.  Its most likely means and
covariances follow from counts, sums and products per pattern of valid ratings (at most
255 patterns for eight items), so the answers are read once to estimate and once to fill.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.exports import users
from tallyspark.spec import DEFAULT, Questionnaire

Moments = tuple[np.ndarray, int, np.ndarray, np.ndarray]  # valid items, users, sums, products


def estimate(moments: Sequence[Moments], size: int, tolerance: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances that make the valid ratings most likely (expectation-maximisation)."""
    total = sum(n for _, n, _, _ in moments)
    seen = np.maximum(sum(valid * n for valid, n, _, _ in moments), 1)
    mean = sum(sums for _, _, sums, _ in moments) / seen
    square = sum(np.diag(products) for _, _, _, products in moments) / seen
    cov = np.diag(np.maximum(square - mean**2, 1e-6))
    for _ in range(5000):
        first, second = np.zeros(size), np.zeros((size, size))
        for valid, n, sums, products in moments:
            fill, left = completion(valid, mean, cov)
            base = mean - fill @ mean
            # Expected ratings are base + fill @ valid ratings; what they leave open is `left`.
            first += n * base + fill @ sums
            cross = np.outer(base, fill @ sums)
            second += n * np.outer(base, base) + cross + cross.T + fill @ products @ fill.T + n * left
        new_mean = first / total
        new_cov = second / total - np.outer(new_mean, new_mean)
        moved = max(np.abs(new_mean - mean).max(), np.abs(new_cov - cov).max())
        mean, cov = new_mean, new_cov
        if moved < tolerance:
            break
    return mean, cov


def completion(valid: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(weights of the valid ratings in each rating, covariance that stays open)."""
    seen, gaps = np.flatnonzero(valid), np.flatnonzero(~valid)
    fill, left = np.diag(valid.astype(float)), np.zeros_like(cov)
    slope = cov[np.ix_(gaps, seen)] @ np.linalg.pinv(cov[np.ix_(seen, seen)], hermitian=True)
    fill[np.ix_(gaps, seen)] = slope
    left[np.ix_(gaps, gaps)] = cov[np.ix_(gaps, gaps)] - slope @ cov[np.ix_(seen, gaps)]
    return fill, left


def filled_ratings(clean: DataFrame, items: Sequence[str], spec: Questionnaire = DEFAULT) -> DataFrame:
    """One row per user with a rating from 1 to 5 in at least one item; ``filled`` counts the gaps filled."""
    size = len(items)
    valid = [F.when(F.col(c).between(1, 5), F.col(c)).alias(c) for c in items]
    mask = sum((F.col(c).isNotNull().cast("int") * 2**k for k, c in enumerate(items)), F.lit(0))
    rated = users(clean, spec).select("export_file", "row_no", "survey_code", *valid).withColumn("mask", mask).where("mask > 0")
    zero = [F.coalesce(F.col(c), F.lit(0.0)) for c in items]
    products = [F.sum(a * b) for a in zero for b in zero]
    rows = rated.groupBy("mask").agg(F.count("*"), F.array(*map(F.sum, zero)), F.array(*products)).collect()
    if not rows:
        return rated.drop("mask").withColumn("filled", F.lit(0))
    held = {r[0]: np.array([bool(r[0] >> k & 1) for k in range(size)]) for r in rows}
    mean, cov = estimate([(held[r[0]], r[1], np.array(r[2]), np.reshape(r[3], (size, size))) for r in rows], size)
    table = []
    for key, seen in held.items():
        fill, _ = completion(seen, mean, cov)
        table.append((key, (mean - fill @ mean).tolist(), fill.tolist()))
    weights = clean.sparkSession.createDataFrame(table, "mask int, base array<double>, fill array<array<double>>")

    def expected(k: int) -> F.Column:
        return sum((F.col("fill")[k][j] * zero[j] for j in range(size)), F.col("base")[k])

    values = [F.coalesce(F.col(c), expected(k)).alias(c) for k, c in enumerate(items)]
    gaps = (F.lit(size) - F.bit_count("mask")).cast("int")
    return rated.join(F.broadcast(weights), "mask").select("export_file", "row_no", "survey_code", *values, gaps.alias("filled"))
