"""Strategy equity, drawdown and Sharpe ratio, stored as partial aggregates per block of days so a job can resume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewick.columns import DAY_KEY
from tidewick.functions.aggregates import TRADING_DAYS
from tidewick.functions.numeric import strategy_return
from tidewick.functions.windows import lead
from tidewick.kernels.ewm import STATE_COLUMN
from tidewick.operators.backtest import max_drawdown, summarize
from tidewick.operators.series import Series
from tidewick.plans.simple_strategies import compute_momentum_allocations
from tidewick.streaming.replay import BOOKMARK


def compute_momentum_returns(indexed_df: DataFrame, series: Series) -> DataFrame:
    """Compute daily momentum strategy returns as ``earned``, null until ``date_id + 1`` reports the realized return."""

    def add_realized_return(df: DataFrame, window: str) -> DataFrame:
        fwd_return = F.when(
            lead("date_id", window) - 1 == F.col("date_id"),
            lead("lagged_forward_returns", window),
        )
        return df.withColumn("earned", strategy_return("allocation", fwd_return))

    allocations_df = compute_momentum_allocations(
        indexed_df, (*DAY_KEY, *BOOKMARK, "lagged_forward_returns")
    )
    return series.framed(allocations_df, add_realized_return, before=0, after=1).select(
        *DAY_KEY, *BOOKMARK, "earned"
    )


def summarize_blocks(returns_df: DataFrame, series: Series) -> DataFrame:
    """Return one bookmark per block, at its last realized return, with the sums for ``compute_overall_metrics``.

    The state holds equity, peak equity and the series' first return. Returns are shifted by that first value before
    summing, so constant returns have exactly zero variance. A block with no realized returns gets an empty summary,
    which overwrites any previous one.
    """
    equity, peak, first_return = (F.get(STATE_COLUMN, index) for index in range(3))
    # On resume, seed the curve with the sign of the saved equity. Its magnitude, however small, is applied afterwards.
    realized_df = returns_df.withColumn(
        "earned", F.coalesce(F.signum(equity) - 1, "earned")
    ).filter("earned IS NOT NULL")
    state_aggs = {
        "scale": F.max(F.abs(equity)),
        "record": F.max(peak),
        "pivot": F.min_by(F.coalesce(first_return, "earned"), "date_id"),
    }
    scale = F.coalesce("scale", F.lit(1.0))
    offset = F.col("earned") - F.col("pivot")
    curves_df = series.compounded(
        series.annotated(realized_df, state_aggs), curve="earned"
    ).withColumns(
        {
            "curve": scale * F.col("curve"),
            "curve_peak": F.greatest("record", scale * F.col("curve_peak")),
        }
    )
    aggregations = {
        "date_id": F.max("date_id"),
        "position": F.max("position"),
        STATE_COLUMN: F.array(
            *(F.max_by(name, "date_id") for name in ("curve", "curve_peak", "pivot"))
        ),
        "n_settled": F.count("earned"),
        "offsets": F.sum(offset),
        "squares": F.sum(offset * offset),
        "max_drawdown": max_drawdown("curve"),
    }
    all_blocks_df = curves_df.unionByName(
        returns_df.select("series_id", "block"), allowMissingColumns=True
    )
    return summarize(
        all_blocks_df.filter("block IS NOT NULL"), ["series_id", "block"], aggregations
    )


def compute_overall_metrics(summaries_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_blocks`` into overall metrics per series."""
    n_days = F.sum("n_settled")
    offset_sum = F.sum("offsets")
    mean_offset = F.try_divide(offset_sum, n_days)
    stddev = F.sqrt(
        F.try_divide(F.sum("squares") - offset_sum * mean_offset, n_days - 1)
    )
    daily_sharpe = F.try_divide(F.max(F.get(STATE_COLUMN, 2)) + mean_offset, stddev)
    aggregations = {
        "n_settled": n_days,
        "equity": F.max_by(F.get(STATE_COLUMN, 0), "date_id"),
        "max_drawdown": F.max("max_drawdown"),
        "sharpe": F.coalesce(daily_sharpe * math.sqrt(TRADING_DAYS), F.lit(0.0)),
    }
    return summarize(summaries_df, ["series_id"], aggregations)
