"""DuckDB SQL equivalents of the ``forecast_allocations`` plans."""

from tidewick.plans.shared_sql import (
    FACTOR_RULE,
    FORECAST_DAYS,
    FORECASTS,
    clip,
    format_each,
    momentum,
    s_curve_allocation,
    sd,
    sharpe,
    vol_scale_subquery,
    threshold_allocation,
)

_BLENDED_ALLOCATION = (
    f"0.7 * {FACTOR_RULE} + 0.3 * {threshold_allocation('boosted_pred')}"
)
_SCALED_ALLOCATION = clip("400 * coalesce(boosted_pred, 0)")

RETURN_RULE_ALLOCATIONS = f"""WITH {FORECASTS}
SELECT series_id, date_id, {clip("1 + 50 * coalesce(boosted_pred, 0)")} AS alloc_linear,
       {momentum("boosted_pred")} AS alloc_dead_zone, {_SCALED_ALLOCATION} AS alloc_scaled,
       {threshold_allocation("boosted_pred")} AS alloc_threshold
FROM forecasts"""

ENSEMBLE_BLEND = f"""WITH {FORECASTS}
SELECT series_id, date_id, {FACTOR_RULE} AS alloc_classifier, {threshold_allocation("boosted_pred")} AS alloc_boosted,
       if(deep_pred IS NULL, alloc_classifier, {threshold_allocation("deep_pred")}) AS alloc_deep, {_BLENDED_ALLOCATION} AS allocation,
       (3 - list_count([p_up, boosted_pred, deep_pred]))::INT AS n_failed
FROM forecasts"""

ALLOCATION_SUMMARY = f"""WITH {FORECASTS}
SELECT series_id, count(*) AS n_days,
       avg(p) AS mean_p, stddev_pop(p) AS sd_p, min(p) AS min_p, max(p) AS max_p,
       avg(a) AS mean_allocation, stddev_pop(a) AS sd_allocation, min(a) AS min_allocation, max(a) AS max_allocation
FROM (SELECT series_id, coalesce(p_up, 0.5) AS p, {_BLENDED_ALLOCATION} AS a FROM forecasts) GROUP BY series_id"""

VOL_SCALE = f"""WITH {FORECAST_DAYS},
recent AS (SELECT series_id, date_id, r, {_SCALED_ALLOCATION} AS a FROM forecast_days WHERE n - pos <= 800 AND r IS NOT NULL),
scales AS (
    SELECT series_id, {sd("r", "pop")} AS bench, {sd("a * r", "pop")} AS strat,
           if(bench = 0 OR strat = 0, 1, least(1, 1.2 * bench / strat)) AS vol_scale
    FROM recent GROUP BY series_id)
SELECT series_id, date_id, a AS allocation_raw, vol_scale, vol_scale * a AS allocation
FROM recent JOIN scales USING (series_id)"""

VOL_CONSTRAINT_OUT_OF_SAMPLE = f"""WITH {FORECAST_DAYS},
allocated AS (SELECT series_id, is_train, r, {FACTOR_RULE} AS a FROM forecast_days WHERE r IS NOT NULL),
trained AS (SELECT * FROM allocated WHERE is_train),
sides AS (
    SELECT series_id, is_train, k, count(*) AS n_days, {sd("(1 + k * (a - 1)) * r")} / nullif({sd("r")}, 0) AS ratio
    FROM allocated JOIN {vol_scale_subquery("trained", "series_id")} USING (series_id) GROUP BY ALL HAVING n_days >= 2)
SELECT series_id, train.n_days AS n_train, holdout.n_days AS n_holdout, k,
       train.ratio AS ratio_train, holdout.ratio AS ratio_holdout
FROM sides train JOIN sides holdout USING (series_id, k) WHERE train.is_train AND NOT holdout.is_train"""

BLEND_SETTINGS_SWEEP = f"""WITH {FORECAST_DAYS},
grid AS (
    SELECT list(blend_settings) AS settings FROM blend_settings
    WHERE {format_each("isfinite({0})", ("dead_zone", "gain", "w_classifier", "w_boosted", "w_deep"), " AND ")}),
trials AS (
    SELECT setting_id, series_id, r, {s_curve_allocation("(p_up - 0.5)", "dead_zone", "gain")} AS c,
           {threshold_allocation("boosted_pred")} AS b, if(deep_pred IS NULL, c, {threshold_allocation("deep_pred")}) AS d,
           w_classifier + w_boosted + w_deep AS weight,
           r * {clip("if(weight > 0, (w_classifier * c + w_boosted * b + w_deep * d) / weight, c)")} AS s
    FROM (SELECT *, unnest((SELECT settings FROM grid), recursive := true) FROM forecast_days
          WHERE forecast_id IS NOT NULL AND r IS NOT NULL))
SELECT setting_id, series_id, count(*) AS n_days, {sharpe("s", 252)} AS sharpe,
       {sd("s")} / nullif({sd("r")}, 0) AS vol_ratio, product(1 + s) - 1 AS total_return
FROM trials GROUP BY setting_id, series_id"""

STRATEGY_COMPARISON = f"""WITH {FORECAST_DAYS},
earnings AS (
    SELECT series_id, unnest(['buy_and_hold', 'momentum', 'scaled', 'ensemble']) AS strategy,
           r * unnest([1, {momentum("m")}, {_SCALED_ALLOCATION}, {_BLENDED_ALLOCATION}]) AS s
    FROM (SELECT *, lag(excess) OVER (PARTITION BY series_id ORDER BY pos) AS m FROM forecast_days)
    WHERE r IS NOT NULL),
results AS (
    SELECT series_id, strategy, count(*) AS n_days, {sd("s")} * sqrt(252) AS volatility, {sharpe("s", 252)} AS sharpe,
           product(1 + s) - 1 AS total_return
    FROM earnings GROUP BY series_id, strategy)
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY round(sharpe, 9) DESC, strategy)::INT AS sharpe_rank
FROM results"""
