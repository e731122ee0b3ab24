"""DuckDB SQL reference queries for ``candle_forecasts``."""

from tidewick.plans.shared_sql import (
    CANDLE_CLS_RULE,
    CANDLE_REG_RULE,
    MARKET_FORECASTS,
    RETURNS,
    sd,
    vol_scale_subquery,
)

_ALIGNED = f"""{RETURNS}, {MARKET_FORECASTS},
aligned AS (
    SELECT *, next_ret AS r, {CANDLE_CLS_RULE} AS a FROM labelled JOIN market_forecasts USING (market, date_kst))"""

CANDLE_ALLOCATIONS = f"""WITH {MARKET_FORECASTS}
SELECT market, date_kst, {CANDLE_CLS_RULE} AS alloc_cls, {CANDLE_REG_RULE} AS alloc_reg FROM market_forecasts"""

FORECAST_ALIGNMENT = f"""WITH {_ALIGNED}
SELECT market, date_kst AS forecast_date, next_date AS earned_date, p_up, r_hat, next_ret, (r > 0)::INT AS label
FROM aligned"""

VOL_CONSTRAINT = f"""WITH {_ALIGNED}
SELECT market, count(*) AS n_days, k, {sd("r")} AS vol_bench, {sd("a * r")} AS vol_raw,
       {sd("(1 + k * (a - 1)) * r")} AS vol_capped,
       coalesce(vol_bench > 0 AND vol_raw > 1.2 * vol_bench, false) AS was_capped
FROM aligned JOIN {vol_scale_subquery("aligned", "market")} USING (market) GROUP BY market, k"""

EXACT_MONTHLY_AUC = f"""WITH {_ALIGNED},
ranked AS (
    SELECT date_trunc('month', date_kst)::DATE AS month_start, r > 0 AS is_up,
           rank() OVER (PARTITION BY month_start ORDER BY p_up)
               + (count(*) OVER (PARTITION BY month_start, p_up) - 1) / 2 AS mid_rank
    FROM aligned WHERE p_up IS NOT NULL)
SELECT month_start, count(*) AS n_pairs, count(*) FILTER (is_up) AS n_up,
       (sum(mid_rank) FILTER (is_up) - n_up * (n_up + 1) / 2) / nullif(n_up * (n_pairs - n_up), 0) AS approx_auc
FROM ranked GROUP BY month_start"""
