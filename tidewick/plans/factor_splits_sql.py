"""DuckDB SQL equivalents of the ``factor_splits`` plans."""

from tidewick.plans.shared_sql import HISTORY

SPLIT_BY_FRACTION = f"""WITH {HISTORY},
cutoff AS (SELECT date_id FROM history QUALIFY row_number() OVER (ORDER BY date_id) - 1 = 4 * count(*) OVER () // 5)
SELECT series_id, date_id, pos AS day_pos, if(is_train, 'train', 'holdout') AS split,
       if(date_id < (SELECT date_id FROM cutoff), 'train', 'holdout') AS pooled_split
FROM history"""

EXPANDING_FOLDS = f"""WITH {HISTORY}
SELECT series_id, fold, date_id, if(pos < n - (6 - fold) * (n // 6), 'train', 'validation') AS role
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM history) WHERE n >= 6 AND pos < n - (5 - fold) * (n // 6)"""
