"""Test time series operators against pandas, for both single-partition and multi-partition series."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import to_sorted_pandas
from tidewick.functions.windows import lag, lead
from tidewick.kernels.ewm import STATE_COLUMN, Ewm, append_means
from tidewick.operators import mixed_series
from tidewick.operators.long_series import LongSeries
from tidewick.operators.mixed_series import (
    MAX_SERIES_ROWS_CONF,
    MixedSeries,
    choose_series_strategy,
)
from tidewick.operators.rolling import RollingSpec, with_rolling_stats
from tidewick.operators.series import Series

LAYOUTS = {
    "one task per series": Series(("key",), ("t",)),
    "many tasks per series": LongSeries(("key",), ("t",), tile_rows=16, blocks=12),
    "many tasks for one series": MixedSeries(
        ("key",), ("t",), LongSeries(("key",), ("t",), blocks=7), ("b",)
    ),
    "whole table in one task": Series((), ("t",)),
    "whole table in many tasks": LongSeries((), ("t",), tile_rows=64, blocks=5),
}


@pytest.fixture(params=LAYOUTS)
def series(request) -> Series:
    return LAYOUTS[request.param]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    """Build five series. The longest has leading nulls and a second run of nulls longer than a block."""
    rng = np.random.default_rng(3)
    keys = np.repeat(list("abcde"), [1, 400, 70, 3, 26])
    x = np.where(
        rng.random(len(keys)) < 0.03, np.nan, rng.normal(0, 0.5, len(keys)).round(1)
    )
    x[1:60] = x[200:310] = x[471:474] = np.nan
    return pd.DataFrame(
        {
            "key": keys,
            "t": np.arange(len(keys)) ** 2,
            "x": x,
            "n": rng.integers(0, 4, len(keys)),
        }
    )


@pytest.fixture
def rows(spark, table):
    return spark.createDataFrame(
        pa.Table.from_pandas(table.sample(frac=1, random_state=1), preserve_index=False)
    )


@pytest.fixture
def per_series(table, series):
    """Return a helper that applies a pandas transform to a column within each series."""
    groups = table.groupby(list(series.by) or np.zeros(len(table)))
    return lambda function, column="x": groups[column].transform(function)


def assert_close(actual, expected):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=1e-9, atol=1e-12
    )


def test_positions_and_tail(rows, series, per_series, table):
    numbered = to_sorted_pandas(series.numbered(rows), "t")
    assert_close(numbered["position"], per_series(lambda x: np.arange(len(x))))
    assert_close(numbered["length"], per_series(len))
    is_in_tail = numbered["length"] - numbered["position"] <= 50
    assert (
        to_sorted_pandas(series.tail(rows, 50), "t")["t"].tolist()
        == table["t"][is_in_tail].tolist()
    )


def test_window_frames_span_tile_boundaries(rows, series, per_series):
    def add_lag_and_lead(df, window):
        return df.withColumns(
            {"back": lag("x", 40, window), "ahead": lead("x", window)}
        )

    result = to_sorted_pandas(
        series.framed(rows, add_lag_and_lead, before=40, after=1), "t"
    )
    assert result.columns.tolist() == [*rows.columns, "back", "ahead"]
    assert_close(result["back"], per_series(lambda x: x.shift(40)))
    assert_close(result["ahead"], per_series(lambda x: x.shift(-1)))


def test_ewm_matches_pandas_across_null_gaps(rows, series, per_series):
    smoothed = to_sorted_pandas(
        series.smoothed(
            rows, [Ewm("fast", "x", 10), Ewm("slow", "x", 200), Ewm("ints", "n", 30)]
        ),
        "t",
    )
    assert_close(
        smoothed["fast"], per_series(lambda x: x.ewm(span=10, adjust=False).mean())
    )
    assert_close(
        smoothed["slow"], per_series(lambda x: x.ewm(span=200, adjust=False).mean())
    )
    assert_close(
        smoothed["ints"], per_series(lambda x: x.ewm(span=30, adjust=False).mean(), "n")
    )


def test_equity_and_peak_handle_losses_over_100_percent(
    rows, series, per_series, table
):
    assert (table["x"] < -1).any()
    equity_curves = to_sorted_pandas(
        series.compounded(rows.withColumn("x", F.col("x") + 0.15), equity="x"), "t"
    )
    assert_close(
        equity_curves["equity"],
        per_series(lambda x: (1 + (x + 0.15).fillna(0)).cumprod()),
    )
    assert_close(
        equity_curves["equity_peak"],
        per_series(lambda x: (1 + (x + 0.15).fillna(0)).cumprod().cummax()),
    )


def test_totals_and_medians(rows, series, per_series):
    totals_df = series.annotated(series.accumulated(rows, "n"), {"mean": F.avg("x")})
    result = to_sorted_pandas(
        series.with_medians(totals_df, {"middle": "x", "middle_t": "t"}), "t"
    )
    assert_close(result["running"], per_series("cumsum", "n"))
    assert_close(result["total"], per_series("sum", "n"))
    assert_close(result["mean"], per_series("mean"))
    assert_close(result["middle"], per_series("median"))
    assert_close(result["middle_t"], per_series("median", "t"))


@pytest.mark.parametrize("full", [True, False])
def test_rolling_stats_match_pandas_across_window_sizes(rows, table, full):
    specs = [
        RollingSpec(f"{statistic}_{size}", "x", statistic, size)
        for statistic in ("mean", "std")
        for size in (1, 2, 7, 14, 60)
    ]
    result = to_sorted_pandas(
        with_rolling_stats(rows, Series(("key",), ("t",)).window, specs, full), "t"
    )
    for spec in specs:
        windows = table.groupby("key")["x"].rolling(
            spec.size, min_periods=spec.size if full else 1
        )
        assert_close(
            result[spec.name], windows.apply(getattr(pd.Series, spec.statistic))
        )


def test_outlier_does_not_affect_rolling_std_after_leaving_window(spark):
    values = [1e15, *[0.1, 0.1, None] * 10]
    df = spark.createDataFrame(list(enumerate(values)), "t int, x double")
    result = to_sorted_pandas(
        with_rolling_stats(
            df, "ORDER BY t", [RollingSpec("sd", "x", "std", 20)], full=False
        ),
        "t",
    )
    assert result["sd"][19] > 1e13
    assert set(result["sd"][20:]) == {0.0}


@pytest.mark.parametrize("only", [None, "t % 89 = 0"])
def test_with_history_uses_full_history_for_filtered_rows(
    rows, series, per_series, table, only
):
    def add_lag(df, window):
        return df.withColumn("back", lag("x", 20, window))

    result = to_sorted_pandas(
        series.with_history(rows, add_lag, 20, [Ewm("mean", "x", 30)], only), "t"
    )
    row_selector = table["t"] % 89 == 0 if only else slice(None)
    assert sorted(result.columns) == sorted([*rows.columns, "back", "mean"])
    assert_close(result["back"], per_series(lambda x: x.shift(20))[row_selector])
    assert_close(
        result["mean"],
        per_series(lambda x: x.ewm(span=30, adjust=False).mean())[row_selector],
    )


def test_long_series_strategy_requires_many_distinct_days(
    spark, configure, monkeypatch
):
    configure(MAX_SERIES_ROWS_CONF, 50)
    df = spark.range(1000).selectExpr(
        "least(id div 50, 3) AS key", "id % 50 AS restated_day", "id AS own_day"
    )
    assert type(choose_series_strategy(df, "key", "restated_day")) is Series
    assert choose_series_strategy(df, "key", "own_day").long_keys == (3,)
    monkeypatch.setattr(mixed_series, "MAX_LISTED_SERIES", 0)
    assert type(choose_series_strategy(df, "key", "own_day")) is LongSeries


def test_ewm_resumes_from_state_captured_in_long_null_gap(
    rows, series, per_series, table
):
    ewm_specs = [Ewm("mean", "x", 200)]
    resume_day = 300**2
    state_request_df = rows.withColumn(
        STATE_COLUMN, F.when(F.col("t") == resume_day, F.array()).cast("array<double>")
    )
    ((state,),) = (
        series.smoothed(state_request_df, ewm_specs)
        .where(F.isnotnull(STATE_COLUMN))
        .select(STATE_COLUMN)
        .collect()
    )
    remaining_df = rows.where(F.col("t") >= resume_day).withColumn(
        STATE_COLUMN, F.when(F.col("t") == resume_day, F.lit(state))
    )
    expected = per_series(lambda x: x.ewm(span=200, adjust=False).mean())[
        table["t"] >= resume_day
    ]
    assert state[1] == 101
    assert_close(
        to_sorted_pandas(series.smoothed(remaining_df, ewm_specs), "t")["mean"],
        expected,
    )


@settings(deadline=None, database=None)
@given(
    points=st.lists(
        st.tuples(st.integers(0, 2), st.none() | st.floats(-1e6, 1e6)),
        min_size=1,
        max_size=60,
    ),
    batch_rows=st.integers(1, 20),
)
def test_ewm_is_independent_of_batch_boundaries(points, batch_rows):
    keys, values = zip(*sorted(points, key=lambda point: point[0]))
    table = pa.table({"key": keys, "x": pa.array(values, pa.float64())})
    batches = append_means(
        iter(table.to_batches(batch_rows)),
        ["key"],
        [Ewm("mean", "x", 10)],
        traced=False,
    )
    expected = (
        table.to_pandas()
        .groupby("key")["x"]
        .transform(lambda x: x.ewm(span=10, adjust=False).mean())
    )
    np.testing.assert_allclose(
        pa.Table.from_batches(batches)["mean"].to_numpy(), expected, atol=1e-8
    )
