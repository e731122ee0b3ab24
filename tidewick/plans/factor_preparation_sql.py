"""DuckDB SQL equivalents of the ``factor_preparation`` plans."""

from tidewick.plans.shared_sql import FACTORS, HISTORY, SCORING, format_each, sd

_IMPUTED_COLUMNS = f"""{format_each("coalesce(own.{0}, fills.{0}) AS {0}", FACTORS)},
    {format_each("(own.{0} IS NULL AND fills.{0} IS NOT NULL)::INT", FACTORS, " + ")} AS n_filled"""

FACTOR_COLUMN_SELECTION = f"""WITH {HISTORY},
cells AS (
    SELECT series_id, n - pos <= 800 AS is_recent, unnest([{format_each("'{0}'", FACTORS)}]) AS factor,
           unnest([{format_each("({0} IS NULL)::INT", FACTORS)}]) AS is_null FROM history)
SELECT series_id, factor, avg(is_null) AS null_fraction, avg(is_null) FILTER (is_recent) AS recent_null_fraction,
       null_fraction <= 0.5 AS keep_deep, recent_null_fraction < 0.5 AND factor NOT LIKE 'd%' AS keep_boosted
FROM cells GROUP BY series_id, factor"""

BENCHMARK_RETURN_SUMMARY = f"""WITH {HISTORY}
SELECT series_id, count(*) AS n_days, count(forward_returns) AS n_returns, avg(forward_returns) AS mean_return,
       {sd("forward_returns", "pop")} AS sd_return, min(forward_returns) AS min_return,
       max(forward_returns) AS max_return, coalesce(sd_return < 1e-6, false) AS is_flat
FROM history GROUP BY series_id"""

RETURN_SIGN_STATS = f"""WITH {HISTORY}
SELECT series_id, count(*) FILTER (r > 0) AS n_up, count(*) FILTER (r <= 0) AS n_other,
       count(*) - count(r) AS n_missing, avg(r) FILTER (r > 0) AS mean_up, avg(r) FILTER (r <= 0) AS mean_other
FROM (SELECT series_id, forward_returns AS r FROM history WHERE n - pos <= 180) GROUP BY series_id"""

REALIZED_RETURN_LOOKUP = f"""WITH {HISTORY}, {SCORING}
SELECT series_id, date_id, is_scored, pos IS NOT NULL AS in_history, forward_returns
FROM scoring LEFT JOIN history USING (series_id, date_id)"""

IMPUTE_MEAN = f"""WITH {HISTORY}, {SCORING},
fills AS (
    SELECT series_id, {format_each("avg({0}) AS {0}", FACTORS)}
    FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM scoring ANTI JOIN history USING (series_id))
    GROUP BY series_id)
SELECT series_id, date_id, {_IMPUTED_COLUMNS} FROM scoring own JOIN fills USING (series_id)"""

IMPUTE_MEDIAN = f"""WITH {HISTORY},
fills AS (SELECT series_id, {format_each("median({0}) AS {0}", FACTORS)} FROM history WHERE is_train GROUP BY series_id)
SELECT series_id, date_id, {_IMPUTED_COLUMNS} FROM history own LEFT JOIN fills USING (series_id)"""

EXACT_MEDIAN_FILLS = f"""WITH {HISTORY}
SELECT unnest([{format_each("'{0}'", FACTORS)}]) AS factor, unnest([{format_each("median({0})", FACTORS)}]) AS median FROM history"""

IMPUTE_MODE = f"""WITH {HISTORY},
modes AS (
    SELECT series_id, regime AS commonest FROM history WHERE regime IS NOT NULL GROUP BY series_id, regime
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, regime) = 1)
SELECT series_id, date_id, coalesce(history.regime, commonest) AS regime,
       history.regime IS NULL AND commonest IS NOT NULL AS was_filled
FROM history LEFT JOIN modes USING (series_id)"""

STANDARDIZE_FACTORS = f"""WITH {HISTORY},
scaling AS (
    SELECT series_id, {format_each("avg({0}) AS mean_{0}, if(min({0}) = max({0}), 1, stddev_pop({0})) AS scale_{0}", FACTORS)}
    FROM history WHERE is_train GROUP BY series_id)
SELECT series_id, date_id, is_train, {format_each("({0} - mean_{0}) / scale_{0} AS {0}", FACTORS)}
FROM history LEFT JOIN scaling USING (series_id)"""

RECENT_TRAINING_WINDOW = f"""WITH {HISTORY}
SELECT series_id, date_id, pos - greatest(n - 800, 0) AS window_pos, {format_each("coalesce({0}, 0) AS {0}", FACTORS)},
       400 * coalesce(market_forward_excess_returns, 0) AS scaled_target
FROM history WHERE n - pos <= 800"""
