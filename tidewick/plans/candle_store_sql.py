"""DuckDB SQL reference queries for ``candle_store``."""

from tidewick.plans.candle_matrices_sql import BAR_FEATURES
from tidewick.plans.shared_sql import BARS, PRICES

_IS_LATE_ARRIVAL = "fetched_at >= TIMESTAMPTZ '2025-11-01 00:00:00+00'"

STORED_BARS = f"""WITH {BARS}
SELECT market, date_kst, {", ".join(PRICES)}, arrival_id, n_versions
FROM bars JOIN (SELECT market, date_kst, count(*) AS n_versions FROM polls GROUP BY ALL) USING (market, date_kst)"""

REFRESHED_FEATURES = f"""WITH {BAR_FEATURES},
affected AS (
    SELECT market, date_kst FROM bar_returns QUALIFY pos >= min(pos) FILTER ({_IS_LATE_ARRIVAL}) OVER (PARTITION BY market) - 1),
actions AS (SELECT market, date_kst, if(bool_and({_IS_LATE_ARRIVAL}), 'insert', 'update') AS action FROM polls GROUP BY ALL)
SELECT * FROM affected JOIN actions USING (market, date_kst) JOIN bar_features USING (market, date_kst)"""
