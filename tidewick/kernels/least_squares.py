"""Least-squares regression from triangular QR factors that can be merged in any order.

The rows ``[1, features..., target]`` of a partition are replaced by the R factor of their QR decomposition, which
has the same least-squares solution. Factors are merged by stacking them and factorizing again (Demmel, Grigori,
Hoemmen and Langou, "Communication-optimal Parallel and Sequential QR and LU Factorizations", 2012). Unlike solving
the normal equations, this does not square the condition number.

In a table, the ``matrix`` column holds one or more such rows, flattened and multiplied by ``ROW_SCALE``.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Prevents the norm of a column of finite values from overflowing. Scaling by a power of two loses no precision.
ROW_SCALE = 2.0**-32

# Singular values below this fraction of the largest are treated as zero.
SINGULAR_CUTOFF = 1e-6

# A column whose standard deviation is below this fraction of its mean is constant up to floating-point error.
CONSTANT_CUTOFF = 1e-12


class Solution(NamedTuple):
    """A least-squares fit on standardized features. The intercept is the mean of the target."""

    rows: int
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray
    intercept: float


def merge(matrices: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Stack the matrices and return the R factor of their QR decomposition."""
    return np.linalg.qr(
        np.vstack([np.reshape(matrix, (-1, width)) for matrix in matrices]), mode="r"
    )


def factor_partition(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of ``(part, matrix)`` rows to one R factor per ``part``, one batch at a time."""
    factors: dict[int, np.ndarray] = {}
    for batch in batches:
        part_ids = batch["part"].to_numpy()
        for part_id in np.unique(part_ids).tolist():
            rows = batch["matrix"].filter(part_ids == part_id).flatten().to_numpy()
            factors[part_id] = merge([factors.get(part_id, np.empty(0)), rows], width)
    matrices = pa.array(
        [factor.ravel() for factor in factors.values()], pa.list_(pa.float64())
    )
    yield pa.record_batch(
        {"part": pa.array(factors.keys(), pa.int32()), "matrix": matrices}
    )


def factorize_group(group: pa.Table, by: Sequence[str], width: int) -> pa.Table:
    """Reduce a group to one row with its grouping key and R factor."""
    factor = merge([group["matrix"].combine_chunks().flatten().to_numpy()], width)
    return (
        group.select(list(by))
        .slice(0, 1)
        .append_column("matrix", pa.array([factor.ravel()]))
    )


def solve_group(group: pa.Table, by: Sequence[str], width: int) -> pa.Table:
    """Fit a group and return its grouping key, row count and ``terms`` (the intercept, then the coefficients)."""
    solution = solve(
        merge([group["matrix"].combine_chunks().flatten().to_numpy()], width)
    )
    result = (
        group.select(list(by))
        .slice(0, 1)
        .append_column("n_rows", pa.array([solution.rows], pa.int64()))
    )
    return result.append_column(
        "terms", pa.array([[solution.intercept, *solution.coefficients]])
    )


def solve(factor: np.ndarray) -> Solution:
    """Return the minimum-norm least-squares fit. A constant feature gets scale 1 and coefficient 0.

    The intercept column comes first, so the factor's first row gives the means and the rest represent the centred data.
    """
    sqrt_n = abs(factor[0, 0])
    centred = factor[1:, 1:]
    means = factor[0, 1:] / factor[0, 0]
    stddevs = _norm(centred[:, :-1]) / sqrt_n
    has_variance = stddevs > CONSTANT_CUTOFF * np.abs(means[:-1])
    coefficients = np.zeros(len(stddevs))
    if has_variance.any():
        scaled = centred[:, :-1][:, has_variance] / stddevs[has_variance]
        coefficients[has_variance] = np.linalg.lstsq(
            scaled, centred[:, -1], rcond=SINGULAR_CUTOFF
        )[0]
    num_rows = int((sqrt_n / ROW_SCALE) ** 2 + 0.5)
    return Solution(
        num_rows,
        means[:-1],
        np.where(has_variance, stddevs, 1.0),
        coefficients,
        float(means[-1]),
    )


def evaluate(solution: Solution, factor: np.ndarray) -> tuple[float | None, float]:
    """Return Pearson's r between prediction and target, and the RMSE, on the data summarized by ``factor``."""
    slopes = solution.coefficients / solution.scales
    predicted = factor[:, :-1] @ np.append(
        solution.intercept - slopes @ solution.means, slopes
    )
    target = factor[:, -1]
    rmse = float(_norm(predicted - target) / abs(factor[0, 0]))
    if any(
        _norm(vector[1:]) <= CONSTANT_CUTOFF * abs(vector[0])
        for vector in (predicted, target)
    ):
        return None, rmse
    return (
        float(predicted[1:] @ target[1:] / (_norm(predicted[1:]) * _norm(target[1:]))),
        rmse,
    )


def _norm(columns: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(columns, axis=0, initial=0.0)
