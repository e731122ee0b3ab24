"""DuckDB SQL reference queries for ``candle_matrices``."""

from tidewick.plans.shared_sql import BARS, RETURNS, format_each, ewm

_LAGS = {
    f"{name}_lag_{lag}": f"lag({name}, {lag}) OVER w"
    for name in ("ret", "vol_chg", "hl_range")
    for lag in (1, 2, 3, 5, 10)
}
_ROLLING = {
    f"{prefix}_{size}": f"CASE WHEN count({name}) OVER w{size} = {size} THEN {agg_func}({name}) OVER w{size} END"
    for prefix, agg_func, name in (
        ("ret_roll_mean", "avg", "ret"),
        ("ret_roll_std", "stddev_samp", "ret"),
        ("vol_roll_mean", "avg", "volume"),
        ("hl_roll_mean", "avg", "hl_range"),
    )
    for size in (5, 10, 20, 60)
}
_RET_EWM_SPANS = {f"ret_ewm_{span}": span for span in (10, 30, 60)}
_VOL_EWM_SPANS = {f"vol_ewm_{span}": span for span in (10, 30, 60)}
_RANGES = "(high - low) / nullif(close, 0) AS hl_range, (close - open) / nullif(open, 0) AS oc_return"

FEATURE_NAMES = [
    "hl_range",
    "oc_return",
    "vol_chg",
    "val_chg",
    *_LAGS,
    *_ROLLING,
    *_RET_EWM_SPANS,
    *_VOL_EWM_SPANS,
]

BAR_FEATURES = f"""{RETURNS},
changes AS (
    SELECT *, {_RANGES}, volume / nullif(lag(volume) OVER w, 0) - 1 AS vol_chg,
           value / nullif(lag(value) OVER w, 0) - 1 AS val_chg
    FROM bar_returns WINDOW w AS (PARTITION BY market ORDER BY date_kst)),
bar_features AS (
    SELECT market, date_kst, hl_range, oc_return, vol_chg, val_chg,
           {", ".join(f"{sql} AS {name}" for name, sql in (_LAGS | _ROLLING).items())},
           {", ".join(_RET_EWM_SPANS | _VOL_EWM_SPANS)}, next_ret, (next_ret > 0)::INT AS label
    FROM changes
    JOIN {ewm("bar_returns", "market", "ret", _RET_EWM_SPANS)} USING (market, pos)
    JOIN {ewm("bar_returns", "market", "volume", _VOL_EWM_SPANS)} USING (market, pos)
    WINDOW w AS (PARTITION BY market ORDER BY date_kst),
           {format_each("w{0} AS (PARTITION BY market ORDER BY date_kst ROWS {0} - 1 PRECEDING)", (5, 10, 20, 60))})"""

CANDLE_RETURNS_LABELS = f"""WITH {RETURNS}
SELECT market, date_kst, ret, log_close - lag(log_close) OVER (PARTITION BY market ORDER BY date_kst) AS log_ret,
       {_RANGES}, next_ret, next_date, (next_ret > 0)::INT AS label
FROM (SELECT *, ln(CASE WHEN close > 0 THEN close END) AS log_close FROM bar_returns)"""

CANDLE_PADDED_CHANGES = f"""WITH {BARS},
carried AS (
    SELECT market, date_kst, {format_each("last_value({0} IGNORE NULLS) OVER w AS last_{0}", ("close", "volume", "value"))}
    FROM bars WINDOW w AS (PARTITION BY market ORDER BY date_kst))
SELECT market, date_kst, last_close / nullif(lag(last_close) OVER w, 0) - 1 AS close_chg,
       last_volume / nullif(lag(last_volume) OVER w, 0) - 1 AS vol_chg,
       last_value / nullif(lag(last_value) OVER w, 0) - 1 AS val_chg
FROM carried WINDOW w AS (PARTITION BY market ORDER BY date_kst)"""

CANDLE_FEATURES = f"WITH {BAR_FEATURES} SELECT * FROM bar_features"

SPLIT_LAST_DAYS = f"""WITH {RETURNS}
SELECT market, date_kst, if(is_test, 'test', 'train') AS split, next_ret FROM labelled WHERE n_total >= 240"""

CANDLE_TRAINING_MATRIX = f"""WITH {BAR_FEATURES},
accepted AS (
    SELECT bar_features.*, is_test FROM bar_features JOIN labelled USING (market, date_kst) WHERE n_total >= 240),
fills AS (SELECT market, {format_each("median({0}) AS {0}", FEATURE_NAMES)} FROM accepted WHERE NOT is_test GROUP BY market)
SELECT market, date_kst, if(is_test, 'test', 'train') AS split,
       {format_each("coalesce(accepted.{0}, fills.{0}) AS {0}", FEATURE_NAMES)}, next_ret, label
FROM accepted JOIN fills USING (market)"""
