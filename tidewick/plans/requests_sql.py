"""DuckDB reference queries for ``requests``."""

from tidewick.plans.shared_sql import (
    CANDLE_CLS_RULE,
    CANDLE_REG_RULE,
    MARKET_FORECASTS,
    RETURNS,
    capped_equity_subquery,
    sharpe,
)

_VALIDATED_REQUESTS = f"""{RETURNS},
asked AS (
    SELECT * REPLACE (coalesce(model, 'cls') AS model, coalesce(test_days, 180) AS test_days,
                      coalesce(annualization, 365) AS annualization) FROM backtest_requests),
in_range AS (
    SELECT asked.*, date_kst, CASE WHEN next_date <= end_date THEN next_ret END AS r
    FROM asked LEFT JOIN bar_returns ON asked.market = bar_returns.market AND date_kst BETWEEN start_date AND end_date),
checked AS (
    SELECT request_id, model, test_days, annualization, count(date_kst) AS n_bars, count(r) AS n_labelled,
           CASE WHEN start_date IS NULL OR end_date IS NULL OR model NOT IN ('cls', 'reg') OR test_days < 1
                     OR annualization < 1 THEN 'bad_arguments'
                WHEN start_date > end_date THEN 'bad_range' WHEN n_bars = 0 THEN 'no_data'
                WHEN n_labelled < test_days::BIGINT + 60 THEN 'too_short' ELSE 'ok' END AS status
    FROM in_range GROUP BY request_id, model, test_days, annualization, start_date, end_date)"""

BACKTEST_REQUEST_VALIDATION = f"WITH {_VALIDATED_REQUESTS} SELECT * FROM checked"

REQUESTED_BACKTESTS = f"""WITH {_VALIDATED_REQUESTS}, {MARKET_FORECASTS},
tested AS (
    SELECT request_id, annualization, date_kst, forecast_id, r,
           if(model = 'cls', {CANDLE_CLS_RULE}, {CANDLE_REG_RULE}) AS a
    FROM in_range LEFT JOIN market_forecasts USING (market, date_kst)
    WHERE r IS NOT NULL AND request_id IN (SELECT request_id FROM checked WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY date_kst DESC) <= test_days)
SELECT request_id, count(forecast_id) AS n_forecasts, k AS vol_constraint_k,
       {sharpe("r", "annualization")} AS sharpe_bench, {sharpe("s", "annualization")} AS sharpe_strat,
       product(1 + r) - 1 AS cum_return_bench, product(1 + s) - 1 AS cum_return_strat
FROM {capped_equity_subquery("tested", "request_id")} GROUP BY request_id, annualization, k"""
