"""Rolling means and standard deviations over a trailing window of rows.

Spark recomputes a sliding frame for every row, so a 60-row frame costs 60 updates per row. Here only short
blocks are aggregated that way, and longer windows are built by merging lagged block moments (Chan, Golub and
LeVeque, "Algorithms for Computing the Sample Variance", 1983). Unlike a difference of running sums, this is
numerically stable: constant values give a variance of exactly 0, and an outlier has no effect once it leaves the
window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from tidewick.columns import quoted

MIN_BLOCK_ROWS = 5


@dataclass(frozen=True)
class RollingSpec:
    """Defines output column ``name`` as the mean or sample standard deviation of ``column`` over ``size`` rows."""

    name: str
    column: str
    statistic: Literal["mean", "std"]
    size: int

    @property
    def block(self) -> int:
        """The block size: a divisor of ``size`` that balances block aggregation cost against the number of lags."""
        min_rows = max(MIN_BLOCK_ROWS, math.isqrt(self.size // 3))
        return next(
            (
                n_rows
                for n_rows in range(min_rows, self.size)
                if self.size % n_rows == 0
            ),
            self.size,
        )

    def moment(self, kind: str, lag: int = 0) -> str:
        """Return the temporary column name for the count, mean or variance of the block ending ``lag`` rows back."""
        return quoted(f"_{self.column}_{self.block}_{kind}_{lag}")


def with_rolling_stats(
    df: DataFrame, window: str, specs: Sequence[RollingSpec], full: bool = True
) -> DataFrame:
    """Add the rolling statistics in ``specs``, in two passes over rows sorted by ``window``.

    If ``full`` is set, a statistic is null unless its window is complete and has no nulls. Otherwise it uses the
    available non-null values: at least one for a mean and two for a standard deviation.
    """
    variance_keys = {
        (spec.column, spec.block) for spec in specs if spec.statistic == "std"
    }
    block_exprs, lag_exprs = {}, {}
    for spec in specs:
        for kind, sql in _block_moments_sql(
            spec, window, full, (spec.column, spec.block) in variance_keys
        ).items():
            block_exprs[spec.moment(kind)] = sql
            for lag in range(spec.block, spec.size, spec.block):
                lag_exprs[spec.moment(kind, lag)] = (
                    f"lag({spec.moment(kind)}, {lag}) OVER ({window})"
                )

    moments_df = df
    for exprs in (block_exprs, lag_exprs):
        moments_df = moments_df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in exprs.items())
        )
    merge = _merge_full_blocks_sql if full else _merge_partial_blocks_sql
    return moments_df.selectExpr(
        *map(quoted, df.columns),
        *(f"{merge(spec)} AS {quoted(spec.name)}" for spec in specs),
    )


def _block_moments_sql(
    spec: RollingSpec, window: str, full: bool, with_variance: bool
) -> dict[str, str]:
    over = f"({quoted(spec.column)}) OVER ({window} ROWS {spec.block - 1} PRECEDING)"
    if full:
        moments = {"mean": f"CASE WHEN count{over} = {spec.block} THEN avg{over} END"}
    else:
        # A constant block must give exactly the same mean regardless of how many values it has.
        mean = (
            f"CASE WHEN var_pop{over} = 0 THEN max{over} ELSE avg{over} END"
            if with_variance
            else f"avg{over}"
        )
        moments = {"count": f"count{over}", "mean": mean}
    return moments | ({"variance": f"var_pop{over}"} if with_variance else {})


def _merge_full_blocks_sql(spec: RollingSpec) -> str:
    """Build SQL to merge equally weighted blocks, centered on the latest mean. Any incomplete block yields null."""
    lags = range(0, spec.size, spec.block)
    center = spec.moment("mean")
    deltas = [f"({spec.moment('mean', lag)} - {center})" for lag in lags]
    delta_sum = _sum(deltas)
    if spec.statistic == "mean":
        return f"{center} + {delta_sum} / {len(lags)}"
    sum_squares = _sum(
        [
            f"{spec.moment('variance', lag)} + {delta} * {delta}"
            for lag, delta in zip(lags, deltas)
        ]
    )
    return f"sqrt(try_divide({spec.block} * ({sum_squares} - pow({delta_sum}, 2) / {len(lags)}), {spec.size - 1}))"


def _merge_partial_blocks_sql(spec: RollingSpec) -> str:
    """Build SQL to merge count-weighted blocks, centered on the latest non-null mean. Empty blocks are ignored."""
    lags = range(0, spec.size, spec.block)
    center = f"coalesce({', '.join(spec.moment('mean', lag) for lag in lags)})"
    blocks = [
        (spec.moment("count", lag), f"({spec.moment('mean', lag)} - {center})", lag)
        for lag in lags
    ]
    count = _sum([f"coalesce({n}, 0)" for n, _, _ in blocks])
    delta_sum = _sum([f"coalesce({n} * {delta}, 0D)" for n, delta, _ in blocks])
    if spec.statistic == "mean":
        return f"{center} + try_divide({delta_sum}, {count})"
    sum_squares = _sum(
        [
            f"coalesce({n} * ({spec.moment('variance', lag)} + pow({delta}, 2)), 0D)"
            for n, delta, lag in blocks
        ]
    )
    return f"sqrt(try_divide({sum_squares} - try_divide(pow({delta_sum}, 2), {count}), {count} - 1))"


def _sum(terms: Sequence[str]) -> str:
    return f"({' + '.join(terms)})"
