"""DuckDB reference query for the momentum allocations in ``simple_strategies``."""

from tidewick.plans.shared_sql import SCORING, momentum

MOMENTUM_ALLOCATIONS = f"""WITH {SCORING}
SELECT series_id, date_id, coalesce(lagged_market_forward_excess_returns, 0) AS signal,
       {momentum("signal")} AS allocation
FROM scoring"""
