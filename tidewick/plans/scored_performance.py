"""Realized performance of the allocation jobs on scoring days whose return has since been reported."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewick.columns import DAY_KEY
from tidewick.functions.aggregates import TRADING_DAYS, sample_sd, total_return
from tidewick.functions.numeric import drawdown, strategy_return
from tidewick.models.ensemble import EnsembleSettings
from tidewick.operators.backtest import summarize
from tidewick.operators.series import Series
from tidewick.plans.simple_strategies import (
    linear_allocation_job,
    momentum_allocation_job,
)
from tidewick.plans.tree_strategies import (
    boosted_allocation_job,
    ensemble_allocation_job,
    lean_ensemble_allocation_job,
)
from tidewick.sources.commits import publish
from tidewick.sources.sinks import write_parquet
from tidewick.sources.tables import choose_factor_series_strategy, load_scoring_days
from tidewick.workspace import run_concurrently

# Standard deviations below this threshold are treated as floating-point noise.
MIN_STDDEV = 1e-12


def scored_allocation_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnsembleSettings = EnsembleSettings(),
) -> DataFrame:
    """Run the five allocation jobs and compare each with buy-and-hold on every series' scored days.

    Writes each job's outputs under ``jobs``, daily realized returns to ``daily`` and the summary to ``metrics``.
    """
    jobs = {
        "momentum": momentum_allocation_job,
        "linear": linear_allocation_job,
        "boosted": partial(boosted_allocation_job, settings=settings.boosted),
        "ensemble": partial(ensemble_allocation_job, settings=settings),
        "lean_ensemble": partial(lean_ensemble_allocation_job, settings=settings),
    }
    with publish(spark, output_dir, "scored-performance") as run_dir:
        tasks = (
            partial(job, spark, data_dir, f"{run_dir}/jobs/{name}")
            for name, job in jobs.items()
        )
        allocations = dict(zip(jobs, run_concurrently(spark, *tasks)))
        series = choose_factor_series_strategy(spark, data_dir, with_scoring=True)
        daily_df = write_parquet(
            compute_realized_returns(
                load_scoring_days(spark, data_dir), allocations, series
            ),
            f"{run_dir}/daily",
        )
        return write_parquet(
            summarize_realized_performance(daily_df, list(jobs)), f"{run_dir}/metrics"
        )


def compute_realized_returns(
    scoring_df: DataFrame, allocations: Mapping[str, DataFrame], series: Series
) -> DataFrame:
    """Compute realized returns for scored days whose return is reported on the next day (``date_id + 1``).

    Adds ``_allocation``, ``_return``, ``_equity`` and ``_drawdown`` columns for ``bench`` and each named strategy.
    """
    previous_date_sql = "try_subtract(date_id, 1) AS date_id"
    realized_df = scoring_df.selectExpr(
        "series_id", previous_date_sql, "lagged_forward_returns AS earned"
    )
    daily_df = (
        scoring_df.filter("is_scored")
        .select(*DAY_KEY)
        .join(realized_df.filter("earned IS NOT NULL"), list(DAY_KEY))
    )
    for name, allocations_df in allocations.items():
        daily_df = daily_df.join(
            allocations_df.selectExpr(*DAY_KEY, f"allocation AS {name}_allocation"),
            list(DAY_KEY),
        )
    portfolios = ("bench", *allocations)
    return_cols = {
        f"{name}_return": strategy_return(f"{name}_allocation", "earned")
        for name in portfolios
    }
    returns_df = daily_df.withColumn("bench_allocation", F.lit(1.0)).withColumns(
        return_cols
    )
    equity_df = series.compounded(
        returns_df, **{f"{name}_equity": f"{name}_return" for name in portfolios}
    )
    drawdown_cols = {
        f"{name}_drawdown": drawdown(
            f"{name}_equity", f"{name}_equity_peak", signed=True
        )
        for name in portfolios
    }
    return equity_df.withColumns(drawdown_cols).drop(
        "earned", *(f"{name}_equity_peak" for name in portfolios)
    )


def summarize_realized_performance(
    daily_df: DataFrame, strategies: list[str]
) -> DataFrame:
    """Aggregate ``compute_realized_returns`` per series into volatility, Sharpe ratio, total return and max drawdown."""

    def return_stddev(name: str) -> Column:
        return F.when(sample_sd(f"{name}_return") < MIN_STDDEV, 0.0).otherwise(
            sample_sd(f"{name}_return")
        )

    annualization_factor = TRADING_DAYS**0.5
    metrics = {
        "n_days": F.count("*"),
        "bench_volatility": return_stddev("bench") * annualization_factor,
    }
    for name in ("bench", *strategies):
        if name != "bench":
            metrics[f"{name}_vol_ratio"] = F.try_divide(
                return_stddev(name), return_stddev("bench")
            )
        metrics[f"{name}_sharpe"] = F.coalesce(
            F.try_divide(F.avg(f"{name}_return"), return_stddev(name))
            * annualization_factor,
            F.lit(0.0),
        )
        metrics[f"{name}_total_return"] = total_return(f"{name}_return")
        metrics[f"{name}_max_drawdown"] = F.min(f"{name}_drawdown")
    return summarize(daily_df, ["series_id"], metrics)
