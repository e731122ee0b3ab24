"""Backtest a sequence of allocations from returns alone. Orders and transaction costs are not modelled."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewick.columns import BENCHMARK
from tidewick.functions import aggregates as agg
from tidewick.functions.allocation import alloc_from_probability, shrink_to_neutral
from tidewick.functions.dates import index_to_date
from tidewick.functions.numeric import Operand, drawdown, strategy_return
from tidewick.operators.model_quality import auc_from_terms, with_auc_terms
from tidewick.operators.risk_control import with_vol_constraint
from tidewick.operators.rolling import RollingSpec, with_rolling_stats
from tidewick.operators.selection import drop_unlabelled
from tidewick.operators.series import Series

MODEL_KINDS = ("cls", "reg")
ROLLING_DAYS = 60

BACKTEST_COLUMNS = (
    "date_kst",
    "bench_ret_next",
    "allocation_raw",
    "allocation_adj",
    "strategy_ret",
    "benchmark_equity",
    "strategy_equity",
)


def backtest_rows(test_bars: DataFrame, series: Series) -> DataFrame:
    """Apply the volatility constraint to ``allocation_raw`` and compound the returns of labelled bars.

    The result includes ``BACKTEST_COLUMNS``, ``k`` and the running equity peaks. Each row takes the date of the next
    bar, when its return is realized.
    """
    constrained = with_vol_constraint(test_bars, series, "allocation_raw", "next_ret")
    returns_df = constrained.withColumn(
        "allocation_adj", shrink_to_neutral("allocation_raw", "k")
    )
    returns_df = returns_df.withColumn(
        "strategy_ret", strategy_return("allocation_adj", "next_ret")
    )
    curves = series.compounded(
        returns_df, benchmark_equity="next_ret", strategy_equity="strategy_ret"
    )
    return curves.drop("date_kst").withColumnsRenamed(
        {"next_date": "date_kst", "next_ret": "bench_ret_next"}
    )


def performance_metrics(periods: Operand = agg.CALENDAR_DAYS) -> dict[str, Column]:
    """Return aggregate expressions over ``backtest_rows`` that compare the strategy with buy-and-hold."""
    strategy_col = "strategy_ret"
    benchmark_col = "bench_ret_next"
    return {
        "vol_constraint_k": F.max("k"),
        "vol_bench": agg.sample_sd(benchmark_col),
        "vol_strat": agg.sample_sd(strategy_col),
        "vol_ratio": agg.vol_ratio(strategy_col, benchmark_col),
        "sharpe_strat": agg.sharpe(strategy_col, periods),
        "sharpe_bench": agg.sharpe(benchmark_col, periods),
        "mdd_strat": max_drawdown("strategy_equity"),
        "mdd_bench": max_drawdown("benchmark_equity"),
        "cum_return_strat": agg.total_return(strategy_col),
        "cum_return_bench": agg.total_return(benchmark_col),
    }


def metrics_record(
    df: DataFrame, by: Sequence[str], periods: Operand = agg.CALENDAR_DAYS
) -> DataFrame:
    """Return one row per backtest with its row counts, performance metrics and forecast quality metrics.

    ``df`` must come from ``backtest_rows`` and include ``n_total``, ``p_up`` and ``r_hat``. Metrics are null for
    forecasts that the backtest did not use.
    """
    ranked = with_auc_terms(
        df.withColumn("is_up", F.col("bench_ret_next") > 0), by, "p_up"
    )
    risk_metrics = performance_metrics(periods)
    return_metrics = {
        name: risk_metrics.pop(name)
        for name in ("cum_return_strat", "cum_return_bench")
    }
    row_counts = {"n_total": F.max("n_total")} | (
        {} if "test_days" in by else {"test_days": F.count("*")}
    )
    forecast_metrics = {
        "acc_cls": agg.accuracy("is_up", "p_up"),
        "auc_cls": auc_from_terms(),
        "rmse_reg": agg.rmse("bench_ret_next", "r_hat"),
    }
    return summarize(
        ranked, by, row_counts | risk_metrics | forecast_metrics | return_metrics
    )


def summarize(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group with the named aggregates."""
    return df.groupBy(*by).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def max_drawdown(equity_col: str, signed: bool = False) -> Column:
    """Return the maximum drawdown of a ``Series.compounded`` curve: positive by default, negative if ``signed``."""
    return (F.min if signed else F.max)(
        drawdown(equity_col, f"{equity_col}_peak", signed)
    )


def classifier_returns(df: DataFrame) -> DataFrame:
    """Add ``allocation`` from ``p_up`` and the benchmark and strategy returns, dropping days with no benchmark."""
    allocated = drop_unlabelled(df, BENCHMARK).withColumn(
        "allocation", alloc_from_probability("p_up")
    )
    return allocated.withColumns(
        {
            "benchmark_return": F.col(BENCHMARK),
            "strategy_return": strategy_return("allocation", BENCHMARK),
        }
    )


def equity_curves(returns_df: DataFrame, series: Series) -> DataFrame:
    """Add both equity curves, the strategy's signed ``drawdown`` and ``calendar_date`` to ``classifier_returns``."""
    curves = series.compounded(
        returns_df,
        benchmark_equity="benchmark_return",
        strategy_equity="strategy_return",
    )
    signed_drawdown = drawdown("strategy_equity", "strategy_equity_peak", signed=True)
    return curves.withColumns(
        {"drawdown": signed_drawdown, "calendar_date": index_to_date("date_id")}
    )


def leg_metrics(leg: str, periods: int = agg.TRADING_DAYS) -> dict[str, Column]:
    """Return aggregate expressions over ``equity_curves`` for the ``benchmark`` or ``strategy`` leg."""
    return_col = f"{leg}_return"
    return {
        "cagr": agg.cagr(return_col, periods),
        "volatility": agg.realized_vol(return_col, periods),
        "sharpe": agg.sharpe(return_col, periods),
        "max_drawdown": max_drawdown(f"{leg}_equity", signed=True),
    }


def with_rolling_risk(
    df: DataFrame,
    series: Series,
    return_col: str,
    window_size: int = ROLLING_DAYS,
    periods: int = agg.TRADING_DAYS,
) -> DataFrame:
    """Add annualized ``rolling_vol`` and ``rolling_sharpe`` over the last ``window_size`` returns.

    Both are null until the window is full. The Sharpe ratio is also null when all returns in the window are equal.
    """
    specs = [
        RollingSpec("_mean", return_col, "mean", window_size),
        RollingSpec("_sd", return_col, "std", window_size),
    ]
    stats = series.framed(
        df,
        lambda rows, window: with_rolling_stats(rows, window, specs),
        before=window_size - 1,
    )
    daily = {
        "rolling_vol": F.col("_sd"),
        "rolling_sharpe": F.try_divide("_mean", "_sd"),
    }
    return stats.withColumns(
        {name: value * math.sqrt(periods) for name, value in daily.items()}
    ).drop("_mean", "_sd")
