"""Risk, performance and model evaluation metrics, as expressions for ``groupBy(...).agg(...)``.

All metrics use mergeable aggregates, so Spark partially aggregates each partition before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewick.functions.numeric import Operand, as_column

TRADING_DAYS = 252
CALENDAR_DAYS = 365

# A standard deviation of returns below this suggests a pegged market or a bad data load.
MIN_SD = 1e-6


def null_fraction(values: Column | str, among: Column | None = None) -> Column:
    """Return the fraction of nulls, optionally restricted to rows matching the condition ``among``."""
    is_null = F.isnull(values).cast("double")
    return F.avg(is_null if among is None else F.when(among, is_null))


def is_constant(values: Column | str) -> Column:
    """Check whether all non-null values are equal.

    Merging partial variances leaves a floating-point error of about 1e-19 on constant input, so comparing the
    variance with 0 is unreliable.
    """
    return F.min(values) == F.max(values)


def sample_sd(values: Column | str) -> Column:
    """Return the sample standard deviation: exactly 0 for constant input, null for fewer than two values."""
    return F.when(is_constant(values) & (F.count(values) > 1), 0.0).otherwise(
        F.stddev_samp(values)
    )


def population_sd(values: Column | str) -> Column:
    """Return the population standard deviation: exactly 0 for constant input, null if there are no values."""
    return F.when(is_constant(values), 0.0).otherwise(F.stddev_pop(values))


def is_flat(returns: Column | str, min_sd: float = MIN_SD) -> Column:
    """Check whether the population standard deviation is below ``min_sd``; false if there are no returns."""
    return F.coalesce(F.stddev_pop(returns) < min_sd, F.lit(False))


def summary_stats(values: Column | str, name: str) -> list[Column]:
    """Return the mean, population standard deviation, min and max, aliased as ``mean_<name>`` and so on."""
    agg_funcs = {"mean": F.avg, "sd": population_sd, "min": F.min, "max": F.max}
    return [
        agg_func(values).alias(f"{prefix}_{name}")
        for prefix, agg_func in agg_funcs.items()
    ]


def realized_vol(returns: Column | str, periods: Operand = 1) -> Column:
    """Compute realized volatility: the sample standard deviation of returns times ``sqrt(periods)``."""
    return sample_sd(returns) * F.sqrt(as_column(periods))


def sharpe(returns: Column | str, periods: Operand) -> Column:
    """Compute the annualized Sharpe ratio with a zero risk-free rate; 0 where it is undefined."""
    ratio = F.try_divide(F.avg(returns), sample_sd(returns))
    return F.coalesce(ratio * F.sqrt(as_column(periods)), F.lit(0.0))


def vol_ratio(strategy: Column | str, benchmark: Column | str) -> Column:
    """Compute the ratio of strategy to benchmark volatility; null if the benchmark is constant."""
    return F.try_divide(sample_sd(strategy), sample_sd(benchmark))


def final_equity(returns: Column | str) -> Column:
    """Compute the final equity from compounding the returns on an initial value of 1."""
    return F.product(1 + as_column(returns))


def total_return(returns: Column | str) -> Column:
    """Compute the compounded return over the whole period."""
    return final_equity(returns) - 1


def cagr(returns: Column | str, periods: Operand = TRADING_DAYS) -> Column:
    """Compute the compound annual growth rate; null if the final equity is negative."""
    equity = final_equity(returns)
    return F.when(
        equity >= 0,
        F.pow(equity, F.try_divide(as_column(periods), F.count(returns))) - 1,
    )


def return_sign_stats(returns: Column | str) -> list[Column]:
    """Count positive, non-positive and null returns, and compute the mean of the first two groups."""
    value = as_column(returns)
    positive = F.when(value > 0, value)
    non_positive = F.when(value <= 0, value)
    return [
        F.count(positive).alias("n_up"),
        F.count(non_positive).alias("n_other"),
        F.count_if(value.isNull()).alias("n_missing"),
        F.avg(positive).alias("mean_up"),
        F.avg(non_positive).alias("mean_other"),
    ]


def correlation(left: Column | str, right: Column | str, min_sd: float = 0.0) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    The result is null if either column is constant on those rows or has a population standard deviation below
    ``min_sd``. Spark's built-in ``corr`` raises an error for a constant column.
    """
    left, right = as_column(left), as_column(right)
    x = F.when(right.isNotNull(), left)
    y = F.when(left.isNotNull(), right)
    sd_x, sd_y = population_sd(x), population_sd(y)
    return F.when(
        F.least(sd_x, sd_y) >= min_sd,
        F.try_divide(F.covar_pop(left, right), sd_x * sd_y),
    )


def accuracy(is_up: Column | str, probability: Column | str) -> Column:
    """Compute classification accuracy, treating a probability of at least 0.5 as a positive prediction."""
    return F.avg(((as_column(probability) >= 0.5) == as_column(is_up)).cast("double"))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Compute the root mean squared error over rows where both values are non-null."""
    error = as_column(actual) - as_column(predicted)
    return F.sqrt(F.avg(error * error))
