"""Per-series imputation and scaling using statistics from each series' training rows.

The ``fit_`` functions return one row per series, which can be stored and applied to other rows later. That table
grows with the number of series, so it is joined without being broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewick.columns import quoted
from tidewick.functions.numeric import double_sql
from tidewick.operators.series import Series


def fill_constant(df: DataFrame, names: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace nulls in the given columns with ``value``."""
    return df.withColumns(
        {
            name: F.expr(f"coalesce({quoted(name)}, {double_sql(value)})")
            for name in names
        }
    )


def fit_means(
    train_df: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute the per-series mean of each column as ``<name>_fill``."""
    return train_df.groupBy(*by).agg(
        *(F.expr(f"avg({quoted(name)}) AS {quoted(name + '_fill')}") for name in names)
    )


def fit_mode(train_df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Compute the per-series mode of a column as ``<name>_fill``, breaking ties by the smallest value.

    Values are counted first, so a high-cardinality series never holds all its distinct values in memory.
    """
    counts_df = train_df.filter(F.col(name).isNotNull()).groupBy(*by, name).count()
    return counts_df.groupBy(*by).agg(
        F.min_by(name, F.struct(-F.col("count"), name)).alias(f"{name}_fill")
    )


def impute(
    df: DataFrame, fill_values_df: DataFrame, series: Series, names: Sequence[str]
) -> DataFrame:
    """Fill nulls from a table of ``<name>_fill`` values, counting imputed values per row in ``n_filled``."""
    return _apply_fills(series.joined(df, fill_values_df), names)


def impute_medians(
    df: DataFrame, series: Series, names: Sequence[str], fit_on: str = "is_train"
) -> DataFrame:
    """Fill nulls with the series' exact median over the ``fit_on`` rows, counting imputed values in ``n_filled``."""
    train_value_exprs = {
        f"{name}_fill": f"CASE WHEN {quoted(fit_on)} THEN {quoted(name)} END"
        for name in names
    }
    return _apply_fills(series.with_medians(df, train_value_exprs), names)


def centre_sql(expr: str) -> str:
    """Return SQL for a feature's mean, using the exact value if the feature is constant."""
    return f"CASE WHEN min({expr}) = max({expr}) THEN min({expr}) ELSE avg({expr}) END"


def scale_sql(expr: str) -> str:
    """Return SQL for a feature's scale: its population standard deviation, or 1 if it is constant."""
    return f"CASE WHEN min({expr}) = max({expr}) THEN 1 ELSE stddev_pop({expr}) END"


def fit_scaling(
    train_df: DataFrame, by: Sequence[str], names: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the per-series ``<name>_mean`` and ``<name>_scale`` columns, placed after any ``extra_aggs``."""
    mean_exprs = (
        f"{centre_sql(quoted(name))} AS {quoted(name + '_mean')}" for name in names
    )
    scale_exprs = (
        f"{scale_sql(quoted(name))} AS {quoted(name + '_scale')}" for name in names
    )
    return train_df.groupBy(*by).agg(
        *extra_aggs, *map(F.expr, (*mean_exprs, *scale_exprs))
    )


def standardize(
    df: DataFrame, scaling_df: DataFrame, series: Series, names: Sequence[str]
) -> DataFrame:
    """Centre and scale columns using statistics from ``fit_scaling``. Nulls are preserved."""
    scaled_cols = {
        name: F.expr(
            f"try_divide({quoted(name)} - {quoted(name + '_mean')}, {quoted(name + '_scale')})"
        )
        for name in names
    }
    stat_cols = (
        f"{name}_{statistic}" for name in names for statistic in ("mean", "scale")
    )
    return series.joined(df, scaling_df).withColumns(scaled_cols).drop(*stat_cols)


def _apply_fills(df: DataFrame, names: Sequence[str]) -> DataFrame:
    col_pairs = {name: (quoted(name), quoted(f"{name}_fill")) for name in names}
    imputed_cols = {
        name: F.expr(f"coalesce({value}, {fill})")
        for name, (value, fill) in col_pairs.items()
    }
    count_expr = " + ".join(
        f"int({value} IS NULL AND {fill} IS NOT NULL)"
        for value, fill in col_pairs.values()
    )
    return df.withColumns({**imputed_cols, "n_filled": F.expr(count_expr)}).drop(
        *(f"{name}_fill" for name in names)
    )
