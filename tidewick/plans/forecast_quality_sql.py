"""DuckDB SQL equivalents of the ``forecast_quality`` plans."""

from tidewick.plans.shared_sql import FORECAST_DAYS, pearson

CLASSIFIER_QUALITY = f"""WITH {FORECAST_DAYS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scope ORDER BY p_up) + (count(*) OVER (PARTITION BY scope, p_up) - 1) / 2
               AS mid_rank
    FROM (SELECT unnest([series_id::VARCHAR, 'all']) AS scope, p_up, excess > 0 AS is_up FROM forecast_days
          WHERE p_up IS NOT NULL AND excess IS NOT NULL))
SELECT scope, count(*) AS n_pairs, count(*) FILTER (is_up) AS n_up, avg(((p_up >= 0.5) = is_up)::INT) AS accuracy,
       (sum(mid_rank) FILTER (is_up) - n_up * (n_up + 1) / 2) / nullif(n_up * (n_pairs - n_up), 0) AS auc
FROM ranked GROUP BY scope"""

FOLD_SCORES = f"""WITH {FORECAST_DAYS},
scores AS (
    SELECT series_id, fold, count(boosted_pred) AS n_pairs, {pearson("boosted_pred", "coalesce(excess, 0)")} AS score
    FROM (SELECT *, least(n, 800) // 6 AS t, unnest([1, 2, 3, 4, 5]) AS fold FROM forecast_days)
    WHERE pos >= n - (6 - fold) * t AND pos < n - (5 - fold) * t GROUP BY series_id, fold)
SELECT *, score IS NOT NULL
          AND row_number() OVER (PARTITION BY series_id ORDER BY round(score, 9) DESC NULLS LAST, fold) = 1 AS is_best
FROM scores"""

FORECAST_RMSE = f"""WITH {FORECAST_DAYS}
SELECT series_id, model, count(miss) FILTER (is_train) AS n_train, count(miss) FILTER (NOT is_train) AS n_validation,
       sqrt(avg(miss * miss) FILTER (is_train)) AS rmse_train,
       sqrt(avg(miss * miss) FILTER (NOT is_train)) AS rmse_validation,
       rmse_validation / nullif(rmse_train, 0) AS overfit_ratio
FROM (SELECT series_id, is_train, unnest(['boosted', 'deep']) AS model,
             unnest([boosted_pred - excess, deep_pred - r]) AS miss FROM forecast_days)
GROUP BY series_id, model"""
