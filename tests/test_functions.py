"""Test column functions against hand-calculated values."""

from datetime import date

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.building import INVALID_TIMESTAMPS
from tidewick.functions import aggregates as agg
from tidewick.functions import allocation, dates, numeric


@pytest.fixture
def applied(spark):
    """Return a helper that evaluates a column function on each input. Tuples are unpacked as arguments."""

    def apply(function, inputs: list, data_type: str = "double") -> list:
        arg_tuples = (
            value if isinstance(value, tuple) else (value,) for value in inputs
        )
        result_columns = (
            function(*(F.lit(arg).cast(data_type) for arg in args))
            for args in arg_tuples
        )
        return list(spark.range(1).select(*result_columns).first())

    return apply


@pytest.fixture
def aggregated(spark):
    """Return a helper that evaluates aggregates over columns ``x`` and ``y``, using as many partitions as rows."""

    def aggregate(agg_exprs: list[Column], x: list, y: list | None = None) -> list:
        df = spark.createDataFrame(
            list(zip(x, y or x)), "x double, y double"
        ).repartition(len(x))
        return list(df.select(*agg_exprs).first())

    return aggregate


def close(expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("rule", "inputs", "expected"),
    [
        (
            allocation.alloc_linear,
            [0.0004, 0.0005, -0.01, 0.03, -0.03, None],
            [1, 1.025, 0.5, 2, 0, 1],
        ),
        (allocation.alloc_scaled, [-0.001, 0.001, 0.01, None], [0, 0.4, 2, 0]),
        (
            allocation.alloc_threshold,
            [9.43717e-05, 0.0001, -0.01, None],
            [0, 0.600132, 0, 0],
        ),
        (
            allocation.alloc_from_return,
            [0.0004, -0.0005, 0.002, None],
            [1, 0.875647, 1.462117, 1],
        ),
        (
            allocation.alloc_from_probability,
            [0.514, 0.515, 0.485, 0.6, None],
            [1, 1.089758, 0.910242, 1.537050, 1],
        ),
        (
            allocation.alloc_from_candle_probability,
            [0.51, 0.6, 0.25, 7, None],
            [1, 1.379949, 0.238406, 1.964028, 1],
        ),
    ],
)
def test_allocation_rules(applied, rule, inputs, expected):
    assert applied(rule, inputs) == close(expected)


@pytest.mark.parametrize(
    ("weights", "expected"),
    [
        ((0.7, 0.3, 0.0), 1.230040),
        ((7, 3, 0), 1.230040),
        ((0, 0, 0), 1.5),
        ((1, -2, 0), 1.5),
        ((3, -2, 0), 2),
    ],
)
def test_ensemble_uses_clipped_weighted_mean_or_falls_back_to_first_component(
    applied, weights, expected
):
    blended = applied(
        lambda *components: allocation.alloc_ensemble(components, weights),
        [(1.5, 0.600132, 0.0)],
    )
    assert blended == close([expected])


def test_momentum_signal_selects_source_from_available_columns(spark):
    full_df = spark.createDataFrame(
        [(None, 0.03, 0.01)],
        "lagged_market_forward_excess_returns double, lagged_forward_returns double, risk_free_rate double",
    )
    input_dfs = (
        full_df,
        full_df.drop(full_df.columns[0]),
        full_df.select("lagged_forward_returns"),
    )
    signals = [
        df.select(allocation.momentum_signal(df.columns)).first()[0] for df in input_dfs
    ]
    assert signals == close([0, 0.02, 0])


def test_ratio_functions_differ_on_zero_and_null_denominators(applied):
    inputs = [(1, 0), (1, None), (None, 2), (1, -1e-6)]
    assert applied(numeric.ratio_epsilon, inputs) == close([500_000, None, None, None])
    assert applied(numeric.ratio_filled, inputs) == close(
        [1_000_000, 1_000_000, None, -1_000_000]
    )


def test_direction_label_is_null_for_null_return(applied):
    assert applied(numeric.direction_label, [0.1, 0, -0.1, None]) == [1, 0, 0, None]


def test_candle_date_requires_complete_valid_timestamp(applied):
    valid_timestamps = ["2024-02-29T23:59:59", "2024-03-10T02:30:00"]
    assert applied(dates.candle_date, valid_timestamps, "string") == [
        date(2024, 2, 29),
        date(2024, 3, 10),
    ]
    assert set(
        applied(
            dates.candle_date, [*INVALID_TIMESTAMPS, "0000-01-01T00:00:00"], "string"
        )
    ) == {None}


def test_day_index_conversions(applied):
    assert applied(dates.day_of_cycle, [0, 7, -1], "bigint") == [0, 2, 4]
    calendar_dates = applied(
        dates.index_to_date, [0, 366, 2_921_939, 2_921_940, 2**40], "bigint"
    )
    assert calendar_dates == [date(2000, 1, 1), date(2001, 1, 1), date.max, None, None]


def test_risk_metrics(aggregated):
    metrics = [
        agg.realized_vol("x"),
        agg.sharpe("x", 252),
        agg.total_return("x"),
        agg.cagr("x", 8),
    ]
    assert aggregated(metrics, [-0.1, 0.1, None, -0.2, 0.25]) == close(
        [0.201556, 0.984495, -0.01, -0.0199]
    )


def test_constant_values_have_zero_variance_across_partitions(aggregated):
    metrics = [
        agg.sample_sd("x"),
        agg.sharpe("x", 252),
        agg.vol_ratio("y", "x"),
        agg.correlation("x", "y"),
    ]
    assert aggregated(metrics, [0.1] * 7, [float(day) for day in range(7)]) == [
        0,
        0,
        None,
        None,
    ]


def test_volatility_and_cagr_are_null_for_single_loss_over_100_percent(aggregated):
    assert aggregated(
        [agg.realized_vol("x"), agg.sharpe("x", 252), agg.cagr("x")], [-1.5]
    ) == [None, 0, None]
