"""DuckDB SQL equivalents of the final tables produced by the streaming jobs in ``candles``."""

from tidewick.plans.candle_ingest_sql import PAGE_BARS
from tidewick.plans.candle_matrices_sql import BAR_FEATURES, FEATURE_NAMES
from tidewick.plans.shared_sql import PRICES

CURRENT_PAGE_BARS = f"WITH {PAGE_BARS} SELECT market, date_kst, page_id, {', '.join(PRICES)} FROM page_bars"

LATEST_FEATURES = f"""WITH {BAR_FEATURES}
SELECT market, date_kst, arrival_id, pos AS n_bars, {", ".join(FEATURE_NAMES)}
FROM bar_features JOIN bar_returns USING (market, date_kst) WHERE next_date IS NULL"""
