"""DuckDB SQL equivalents of the final tables produced by the streaming jobs in ``factors``."""

from tidewick.plans.factor_matrices_sql import HISTORY_FEATURE_SUFFIXES, base_features
from tidewick.plans.shared_sql import SCORING, format_each, momentum, sharpe

_SIGNAL = "lagged_market_forward_excess_returns"

STREAM_MOMENTUM_ALLOCATIONS = f"""
SELECT DISTINCT row_id, series_id, date_id, if(isfinite({_SIGNAL}), {_SIGNAL}, 0) AS signal,
       {momentum("signal")} AS allocation
FROM scoring_rows"""

SCORING_DAY_FEATURES = f"""WITH {SCORING},
timeline AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id) AS pos FROM scoring),
{base_features()}
SELECT series_id, date_id, base, {format_each("x_{0}", HISTORY_FEATURE_SUFFIXES)} FROM base_features"""

MOMENTUM_METRICS = f"""WITH {SCORING},
settled AS (
    SELECT today.series_id, today.date_id, {momentum(f"today.{_SIGNAL}")} * tomorrow.lagged_forward_returns AS s
    FROM scoring today
    JOIN scoring tomorrow ON tomorrow.series_id = today.series_id AND tomorrow.date_id = today.date_id::HUGEINT + 1
    WHERE tomorrow.lagged_forward_returns IS NOT NULL),
curves AS (SELECT *, product(1 + s) OVER (PARTITION BY series_id ORDER BY date_id) AS curve FROM settled)
SELECT series_id, count(*) AS n_settled, arg_max(curve, date_id) AS equity,
       max(1 - curve / greatest(peak, 1e-12)) AS max_drawdown, {sharpe("s", 252)} AS sharpe
FROM (SELECT *, max(curve) OVER (PARTITION BY series_id ORDER BY date_id) AS peak FROM curves) GROUP BY series_id"""
