"""Compute returns, labels and the 41 model features from daily bars."""

from pyspark.sql import Column, DataFrame

from tidewick.functions.numeric import (
    direction_label,
    high_low_range,
    open_close_return,
)
from tidewick.functions.windows import forward_return, lag, lead, pct_change
from tidewick.kernels.ewm import Ewm
from tidewick.operators.rolling import RollingSpec, with_rolling_stats
from tidewick.operators.selection import drop_unlabelled
from tidewick.operators.series import MARKET_DAYS, Series

# Lookback periods for the candle features, in bars.
LAGS = (1, 2, 3, 5, 10)
ROLLING_SIZES = (5, 10, 20, 60)
EWM_SPANS = (10, 30, 60)

SAME_DAY_FEATURES = ("hl_range", "oc_return", "vol_chg", "val_chg")
LAG_FEATURES = {
    f"{column}_lag_{n}": (column, n)
    for column in ("ret", "vol_chg", "hl_range")
    for n in LAGS
}
ROLLING_FEATURES = tuple(
    RollingSpec(f"{prefix}_roll_{statistic}_{size}", column, statistic, size)
    for prefix, column, statistic in (
        ("ret", "ret", "mean"),
        ("ret", "ret", "std"),
        ("vol", "volume", "mean"),
        ("hl", "hl_range", "mean"),
    )
    for size in ROLLING_SIZES
)
EWM_FEATURES = tuple(
    Ewm(f"{prefix}_ewm_{span}", column, span)
    for prefix, column in (("ret", "ret"), ("vol", "volume"))
    for span in EWM_SPANS
)
CANDLE_FEATURES = (
    *SAME_DAY_FEATURES,
    *LAG_FEATURES,
    *(feature.name for feature in (*ROLLING_FEATURES, *EWM_FEATURES)),
)
LABELS = ("next_ret", "label")


def with_returns(bars: DataFrame, series: Series = MARKET_DAYS) -> DataFrame:
    """Add ``ret``, the next bar's return and date as ``next_ret`` and ``next_date``, and the direction ``label``."""
    return series.framed(
        bars,
        lambda df, window: df.withColumns(_build_return_columns(window)),
        before=1,
        after=1,
    )


def get_labelled_bars(bars: DataFrame, series: Series = MARKET_DAYS) -> DataFrame:
    """Apply ``with_returns`` and keep the bars whose next return is known."""
    return drop_unlabelled(with_returns(bars, series), "next_ret")


def with_candle_features(
    bars: DataFrame, series: Series = MARKET_DAYS, only: str | None = None
) -> DataFrame:
    """Replace the price and volume columns with ``CANDLE_FEATURES`` and the ``with_returns`` columns.

    Features use only the current and earlier bars. ``only`` is a SQL predicate that filters the output bars and may
    reference the ``with_returns`` columns.
    """
    df = series.framed(bars, _add_change_features, before=1, after=1).drop(
        "open", "high", "low", "close", "value"
    )
    return series.with_history(
        df, _add_lag_and_rolling_features, max(ROLLING_SIZES), EWM_FEATURES, only
    ).drop("volume")


def _build_return_columns(window: str) -> dict[str, Column]:
    next_return = forward_return("close", window)
    lead_cols = {
        "next_ret": next_return,
        "next_date": lead("date_kst", window),
        "label": direction_label(next_return),
    }
    return {"ret": pct_change("close", window), **lead_cols}


def _add_change_features(bars: DataFrame, window: str) -> DataFrame:
    change_cols = {
        "hl_range": high_low_range("high", "low", "close"),
        "oc_return": open_close_return("open", "close"),
        "vol_chg": pct_change("volume", window),
        "val_chg": pct_change("value", window),
    }
    return bars.withColumns(_build_return_columns(window) | change_cols)


def _add_lag_and_rolling_features(bars: DataFrame, window: str) -> DataFrame:
    lag_cols = {
        name: lag(column, offset, window)
        for name, (column, offset) in LAG_FEATURES.items()
    }
    return with_rolling_stats(bars.withColumns(lag_cols), window, ROLLING_FEATURES)
