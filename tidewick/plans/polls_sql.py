"""DuckDB reference queries for ``polls``."""

from tidewick.plans.shared_sql import POLLS, ewm

_PRICE_EWM_SPANS = {f"price_ewm_{span}": span for span in (10, 30, 60)}

_POLL_RETURNS = f"""{POLLS},
poll_returns AS (
    SELECT arrival_id, market, close, row_number() OVER w - 1 AS pos, close / nullif(lag(close) OVER w, 0) - 1 AS ret
    FROM polls WINDOW w AS (PARTITION BY market ORDER BY date_kst, arrival_id))"""

LONG_SERIES_ROLLING = f"""WITH {_POLL_RETURNS}
SELECT arrival_id, market, pos AS poll_no, ret, lag(ret, 10) OVER w AS ret_lag_10, lead(ret) OVER w AS next_ret,
       CASE WHEN count(ret) OVER w60 = 60 THEN avg(ret) OVER w60 END AS ret_roll_mean_60,
       CASE WHEN count(ret) OVER w60 = 60 THEN stddev_samp(ret) OVER w60 END AS ret_roll_std_60
FROM poll_returns
WINDOW w AS (PARTITION BY market ORDER BY pos), w60 AS (PARTITION BY market ORDER BY pos ROWS 59 PRECEDING)"""

LONG_SERIES_EWM = f"""WITH {_POLL_RETURNS}
SELECT arrival_id, market, {", ".join(_PRICE_EWM_SPANS)}
FROM poll_returns JOIN {ewm("poll_returns", "market", "close", _PRICE_EWM_SPANS)} USING (market, pos)"""

LONG_SERIES_DRAWDOWN = f"""WITH {_POLL_RETURNS},
curve AS (SELECT *, product(1 + coalesce(ret, 0)) OVER (PARTITION BY market ORDER BY pos) AS equity FROM poll_returns)
SELECT arrival_id, market, equity, max(equity) OVER (PARTITION BY market ORDER BY pos) AS peak,
       1 - equity / greatest(peak, 1e-12) AS drawdown
FROM curve"""
