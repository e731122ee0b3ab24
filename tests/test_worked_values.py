"""Tests that check reports against values computed by hand or with pandas, independently of the reference SQL."""

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.building import make_candle, append_to_table
from tests.comparing import pairwise_auc
from tidewick.columns import DAY_KEY
from tidewick.operators.series import FACTOR_DAYS
from tidewick.plans.scored_performance import (
    scored_allocation_performance,
    compute_realized_returns,
    summarize_realized_performance,
)

DAYS = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(300)]
RETURNS = np.random.default_rng(0).normal(0, 0.02, len(DAYS) - 1)
UP_PROBABILITIES = np.clip(
    0.6 + 3 * RETURNS + np.random.default_rng(1).normal(0, 0.1, len(RETURNS)), 0, 1
)


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("market")
    closes = np.cumprod([100, *(1 + RETURNS)])
    append_to_table(
        data_dir,
        "candles",
        [
            make_candle("AAA", day, closes[i], arrival_id=i)
            for i, day in enumerate(DAYS)
        ],
    )
    forecast_rows = [
        {"forecast_id": i, "market": "AAA", "date_kst": DAYS[i], "p_up": p_up}
        for i, p_up in enumerate(UP_PROBABILITIES)
    ]
    append_to_table(data_dir, "candle_forecasts", forecast_rows)
    request_params = {
        "start_date": DAYS[50],
        "end_date": DAYS[200],
        "test_days": 30,
        "annualization": 252,
    }
    return append_to_table(
        data_dir,
        "backtest_requests",
        [{"request_id": 1, "market": "AAA", **request_params}],
    )


def compute_expected_metrics(day_slice: slice, periods: int) -> dict[str, float]:
    returns = RETURNS[day_slice]
    edge = UP_PROBABILITIES[day_slice] - 0.5
    tilt = np.where(np.abs(edge) < 0.02, 0, np.tanh(4 * edge))
    k_bounds = [0.0, 1.0]
    for _ in range(50):
        k = np.mean(k_bounds)
        k_bounds[int(((1 + k * tilt) * returns).std() > 1.2 * returns.std())] = k
    metrics = {"vol_constraint_k": k}
    for leg, leg_returns in ("bench", returns), ("strat", (1 + k * tilt) * returns):
        equity = np.cumprod(1 + leg_returns)
        metrics[f"vol_{leg}"] = leg_returns.std(ddof=1)
        metrics[f"sharpe_{leg}"] = (
            leg_returns.mean() / leg_returns.std(ddof=1) * np.sqrt(periods)
        )
        metrics[f"mdd_{leg}"] = (1 - equity / np.maximum.accumulate(equity)).max()
        metrics[f"cum_return_{leg}"] = equity[-1] - 1
    return metrics | {
        "acc_cls": np.mean((edge >= 0) == (returns > 0)),
        "auc_cls": pairwise_auc(returns > 0, edge),
    }


def test_realized_returns_include_only_scored_days_with_next_day_return(spark):
    observations = [
        (1, True, 0.9),
        (2, True, 0.1),
        (3, False, -0.2),
        (4, True, 0.7),
        (6, True, 0.8),
        (7, True, None),
    ]
    rows = [(1, *observation) for observation in observations] + [
        (2, 1, True, None),
        (2, 2, None, 0.3),
    ]
    scoring_df = spark.createDataFrame(
        rows, [*DAY_KEY, "is_scored", "lagged_forward_returns"]
    )
    allocations_df = scoring_df.selectExpr(
        *DAY_KEY, "if(date_id = 1, 2D, 0.5D) AS allocation"
    )
    metrics_df = summarize_realized_performance(
        compute_realized_returns(scoring_df, {"rule": allocations_df}, FACTOR_DAYS),
        ["rule"],
    )
    two_day_metrics, one_day_metrics = sorted(metrics_df.collect())
    sd, annualization_factor = 0.3 / 2**0.5, 252**0.5
    expected_bench = (-0.05 / sd * annualization_factor, -0.12, -0.2)
    expected_strat = (1, 0.05 / sd * annualization_factor, 0.08, -0.1)
    assert tuple(two_day_metrics) == pytest.approx(
        (1, 2, sd * annualization_factor, *expected_bench, *expected_strat)
    )
    assert tuple(one_day_metrics) == pytest.approx(
        (2, 1, None, 0, 0.3, 0, None, 0, 0.6, 0)
    )
