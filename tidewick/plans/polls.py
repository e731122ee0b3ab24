"""Reports over all polled prices. Each continuously polled market is a single time series of unbounded length."""

from pyspark.sql import DataFrame, SparkSession

from tidewick.functions.numeric import drawdown
from tidewick.functions.windows import lag, lead, pct_change
from tidewick.kernels.ewm import Ewm
from tidewick.operators.bars import get_dated_candles
from tidewick.operators.candle_features import EWM_SPANS
from tidewick.operators.long_series import LongSeries
from tidewick.operators.rolling import RollingSpec, with_rolling_stats
from tidewick.sources.tables import read_table

MARKET_POLLS = LongSeries(("market",), ("date_kst", "arrival_id"))

LAG_POLLS = 10
ROLLING_POLLS = 60
ROLLING_RETURN_SPECS = [
    RollingSpec(f"ret_roll_{kind}_{ROLLING_POLLS}", "ret", kind, ROLLING_POLLS)
    for kind in ("mean", "std")
]


def long_series_rolling(
    spark: SparkSession, data_dir: str, series: LongSeries = MARKET_POLLS
) -> DataFrame:
    """Compute each poll's row number and return, plus the return's lag, lead, rolling mean and standard deviation."""

    def add_window_features(polls: DataFrame, window: str) -> DataFrame:
        lag_lead_cols = {
            f"ret_lag_{LAG_POLLS}": lag("ret", LAG_POLLS, window),
            "next_ret": lead("ret", window),
        }
        return with_rolling_stats(
            _with_return(polls, window).withColumns(lag_lead_cols),
            window,
            ROLLING_RETURN_SPECS,
        )

    numbered_df = series.numbered(_load_polls(spark, data_dir), position="poll_no")
    features_df = series.tiled(
        numbered_df,
        add_window_features,
        before=ROLLING_POLLS,
        after=1,
        position="poll_no",
    )
    return features_df.selectExpr(
        "arrival_id", "* EXCEPT (arrival_id, date_kst, close, length)"
    )


def long_series_ewm(
    spark: SparkSession, data_dir: str, series: LongSeries = MARKET_POLLS
) -> DataFrame:
    """Compute the exponentially weighted means of each market's price at every poll."""
    ewm_specs = [Ewm(f"price_ewm_{span}", "close", span) for span in EWM_SPANS]
    smoothed_df = series.smoothed(_load_polls(spark, data_dir), ewm_specs)
    return smoothed_df.select(
        "arrival_id", "market", *(spec.name for spec in ewm_specs)
    )


def long_series_drawdown(
    spark: SparkSession, data_dir: str, series: LongSeries = MARKET_POLLS
) -> DataFrame:
    """Compute buy-and-hold equity since the market's first poll, its running peak and the drawdown at every poll."""
    equity_df = series.framed_and_compounded(
        _load_polls(spark, data_dir), _with_return, before=1, equity="ret"
    )
    equity_df = equity_df.withColumnRenamed("equity_peak", "peak")
    return equity_df.select(
        "arrival_id",
        "market",
        "equity",
        "peak",
        drawdown("equity", "peak").alias("drawdown"),
    )


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct candle records that have a valid date, including superseded versions."""
    return (
        get_dated_candles(read_table(spark, data_dir, "candles"))
        .select(*MARKET_POLLS.keys, "close")
        .distinct()
    )


def _with_return(polls: DataFrame, window: str) -> DataFrame:
    return polls.withColumn("ret", pct_change("close", window))
