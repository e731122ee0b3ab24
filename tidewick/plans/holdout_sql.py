"""DuckDB SQL equivalents of the ``holdout`` plans."""

from tidewick.plans.shared_sql import FACTOR_RULE, FORECAST_DAYS, sd, sharpe

_STRATEGY_RETURNS = f"""{FORECAST_DAYS},
earned AS (
    SELECT series_id, date_id, is_train, r, {FACTOR_RULE} AS a, a * r AS s FROM forecast_days WHERE r IS NOT NULL)"""

HOLDOUT_CURVES = f"""WITH {_STRATEGY_RETURNS},
curves AS (
    SELECT series_id, date_id,
           DATE '2000-01-01' + (CASE WHEN date_id BETWEEN -730119 AND 2921939 THEN date_id END)::INT AS calendar_date,
           a AS allocation, r AS benchmark_return, s AS strategy_return,
           product(1 + r) OVER w AS benchmark_equity, product(1 + s) OVER w AS strategy_equity
    FROM earned WHERE NOT is_train WINDOW w AS (PARTITION BY series_id ORDER BY date_id))
SELECT *, strategy_equity / nullif(max(strategy_equity) OVER (PARTITION BY series_id ORDER BY date_id), 0) - 1
           AS drawdown
FROM curves"""

HOLDOUT_METRICS = f"""WITH {_STRATEGY_RETURNS},
curves AS (
    SELECT *, product(1 + x) OVER (PARTITION BY series_id, leg ORDER BY date_id) AS equity
    FROM (SELECT series_id, date_id, unnest(['benchmark', 'strategy']) AS leg, unnest([r, s]) AS x FROM earned
          WHERE NOT is_train))
SELECT series_id, leg, count(*) AS n_days,
       CASE WHEN arg_max(equity, date_id) >= 0 THEN pow(arg_max(equity, date_id), 252 / n_days) - 1 END AS cagr,
       {sd("x")} * sqrt(252) AS volatility, {sharpe("x", 252)} AS sharpe,
       min(equity / nullif(peak, 0) - 1) AS max_drawdown
FROM (SELECT *, max(equity) OVER (PARTITION BY series_id, leg ORDER BY date_id) AS peak FROM curves)
GROUP BY series_id, leg"""

ROLLING_RISK = f"""WITH {_STRATEGY_RETURNS}
SELECT series_id, date_id, s AS strategy_return,
       CASE WHEN count(*) OVER w = 60 THEN stddev_samp(s) OVER w * (min(s) OVER w < max(s) OVER w)::INT * sqrt(252) END
           AS rolling_vol,
       252 * avg(s) OVER w / nullif(rolling_vol, 0) AS rolling_sharpe
FROM earned WINDOW w AS (PARTITION BY series_id ORDER BY date_id ROWS 59 PRECEDING)"""
