"""DuckDB SQL reference queries for ``candle_backtests``."""

from tidewick.plans.shared_sql import (
    CANDLE_CLS_RULE,
    CANDLE_REG_RULE,
    MARKET_FORECASTS,
    RETURNS,
    capped_equity_subquery,
    format_each,
    momentum,
    sd,
    sharpe,
)

_RISK_METRICS = f"""{sd("s")} / nullif({sd("r")}, 0) AS vol_ratio,
    {sharpe("s", 365)} AS sharpe_strat, {sharpe("r", 365)} AS sharpe_bench,
    {format_each("max(1 - eq_{0} / greatest(peak_{0}, 1e-12)) AS mdd_{0}", ("strat", "bench"))}"""
_CUMULATIVE_RETURNS = format_each(
    "arg_max(eq_{0}, date_kst) - 1 AS cum_return_{0}", ("strat", "bench")
)

_FORECAST_BACKTEST = f"""{RETURNS}, {MARKET_FORECASTS},
tested AS (
    SELECT market, model, date_kst, next_date, n_total, p_up, r_hat, next_ret AS r,
           if(model = 'cls', {CANDLE_CLS_RULE}, {CANDLE_REG_RULE}) AS a
    FROM (SELECT *, unnest(['cls', 'reg']) AS model FROM labelled) LEFT JOIN market_forecasts USING (market, date_kst)
    WHERE is_test AND n_total >= 240 AND market IN (SELECT market FROM candle_forecasts)),
curves AS {capped_equity_subquery("tested", "market, model")}"""

MOMENTUM_BACKTEST = f"""WITH {RETURNS},
tested AS (
    SELECT market, date_kst, next_ret AS r, {momentum("ret")} AS a FROM labelled WHERE is_test AND n_total >= 240)
SELECT market, k AS vol_constraint_k, {_RISK_METRICS}, {_CUMULATIVE_RETURNS} FROM {capped_equity_subquery("tested", "market")} GROUP BY market, k"""

BUY_AND_HOLD_RISK = f"""WITH {RETURNS},
curve AS (
    SELECT market, date_kst, ret, product(1 + ret) OVER (PARTITION BY market ORDER BY date_kst) AS equity
    FROM bar_returns WHERE ret IS NOT NULL)
SELECT market, count(*) AS n_returns, {sd("ret")} * sqrt(365) AS volatility, {sharpe("ret", 365)} AS sharpe,
       arg_max(equity, date_kst) - 1 AS total_return,
       CASE WHEN arg_max(equity, date_kst) >= 0 THEN pow(arg_max(equity, date_kst), 365 / n_returns) - 1 END AS cagr,
       max(1 - equity / greatest(peak, 1e-12)) AS max_drawdown
FROM (SELECT *, max(equity) OVER (PARTITION BY market ORDER BY date_kst) AS peak FROM curve) GROUP BY market"""

BACKTEST_TABLE = f"""WITH {_FORECAST_BACKTEST}
SELECT market, model, next_date AS date_kst, r AS bench_ret_next, a AS allocation_raw, adj AS allocation_adj,
       s AS strategy_ret, eq_bench AS benchmark_equity, eq_strat AS strategy_equity
FROM curves"""

BACKTEST_METRICS = f"""WITH {_FORECAST_BACKTEST},
areas AS (
    SELECT market, model, avg((sign(up.p_up - other.p_up) + 1) / 2) AS auc
    FROM tested up JOIN tested other USING (market, model)
    WHERE model = 'cls' AND up.r > 0 AND other.r <= 0 GROUP BY ALL)
SELECT market, model, n_total, count(*) AS test_days, k AS vol_constraint_k,
       {sd("r")} AS vol_bench, {sd("s")} AS vol_strat, {_RISK_METRICS},
       avg(((p_up >= 0.5) = (r > 0))::INT) FILTER (model = 'cls') AS acc_cls, auc AS auc_cls,
       sqrt(avg(pow(r_hat - r, 2)) FILTER (model = 'reg')) AS rmse_reg, {_CUMULATIVE_RETURNS}
FROM curves LEFT JOIN areas USING (market, model) GROUP BY market, model, n_total, k, auc"""
