"""DuckDB SQL equivalents of the ``factor_matrices`` plans."""

from tidewick.plans.shared_sql import (
    FACTORS,
    HISTORY,
    LAGGED_OUTCOMES,
    OUTCOMES,
    SCORING,
    format_each,
    ewm,
)

FAMILIES = "deimpsv"
HISTORY_FEATURE_SUFFIXES = [
    *("lag_1", "lag_5"),
    *(
        "roll_mean_5",
        "roll_mean_10",
        "roll_mean_20",
        "roll_std_5",
        "roll_std_10",
        "roll_std_20",
    ),
    *("ema_10", "ema_30", "ema_60"),
]

_PASSTHROUGH_COLUMNS = [*FACTORS, "day_of_cycle"]


def base_features(screening: bool = False) -> str:
    """Build the ``base_features`` CTE, with one row per ``timeline`` row and base factor."""
    rolling_exprs = ", ".join(
        f"CASE WHEN count(x) OVER w{size} >= {size if screening else 1} THEN {agg_func}(x) OVER w{size} END"
        f" AS x_roll_{name}_{size}"
        for name, agg_func in (("mean", "avg"), ("std", "stddev_samp"))
        for size in (5, 10, 20)
    )
    ratio_expr = (
        "x / coalesce(nullif(z, 0), 1e-6)"
        if screening
        else "x / if(z = 0, 2e-6, nullif(z + 1e-6, 0))"
    )
    ema_subquery = ewm(
        "stacked",
        "series_id, base",
        "x",
        {f"x_ema_{span}": span for span in (10, 30, 60)},
    )
    return f"""stacked AS (
        SELECT *, unnest([{format_each("'{0}1'", FAMILIES)}]) AS base, unnest([{format_each("{0}1", FAMILIES)}]) AS x,
               unnest([{format_each("{0}2", FAMILIES)}]) AS z FROM timeline),
    base_features AS (
        SELECT *, ((date_id % 5 + 5) % 5)::INT AS day_of_cycle, lag(x) OVER w AS x_lag_1, lag(x, 5) OVER w AS x_lag_5,
               {rolling_exprs}, {ratio_expr} AS x_div_z, x - z AS x_minus_z
        FROM stacked JOIN {ema_subquery} USING (series_id, base, pos)
        WINDOW w AS (PARTITION BY series_id, base ORDER BY pos),
               {format_each("w{0} AS (PARTITION BY series_id, base ORDER BY pos ROWS {0} - 1 PRECEDING)", (5, 10, 20))})"""


def _long_format_sql(passthrough_cols: list[str], where: str = "true") -> str:
    feature_cols = format_each("x_{0}", [*HISTORY_FEATURE_SUFFIXES, "div_z", "minus_z"])
    return f"SELECT series_id, date_id, base, {', '.join(passthrough_cols)}, {feature_cols} FROM base_features WHERE {where}"


def _wide_format_sql(passthrough_cols: list[str], where: str = "true") -> str:
    features = [
        (family, suffix, f"{family}1_{suffix}")
        for family in FAMILIES
        for suffix in HISTORY_FEATURE_SUFFIXES
    ]
    features += [
        (family, f"{op}_z", f"{family}1_{op}_{family}2")
        for family in FAMILIES
        for op in ("div", "minus")
    ]
    pivot_exprs = ", ".join(
        f"max(x_{suffix}) FILTER (base = '{family}1') AS {name}"
        for family, suffix, name in features
    )
    return f"SELECT series_id, date_id, {', '.join(passthrough_cols)}, {pivot_exprs} FROM base_features WHERE {where} GROUP BY ALL"


_TRAINING_CTES = f"""{HISTORY},
timeline AS (
    SELECT *, {format_each("lag({0}) OVER (PARTITION BY series_id ORDER BY pos) AS lagged_{0}", OUTCOMES)} FROM history),
{base_features()}"""

_SCORING_CTES = f"""{HISTORY}, {SCORING},
timeline AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id) AS pos
    FROM (SELECT * FROM scoring UNION ALL BY NAME
          SELECT * EXCLUDE (pos) FROM history ANTI JOIN scoring USING (series_id, date_id))),
{base_features()}"""

SCREENING_CTES = (
    f"{HISTORY}, timeline AS (SELECT * FROM history), {base_features(screening=True)}"
)

FACTOR_FEATURES = (
    f"WITH {_TRAINING_CTES} {_long_format_sql(_PASSTHROUGH_COLUMNS + LAGGED_OUTCOMES)}"
)
FACTOR_FEATURE_MATRIX = (
    f"WITH {_TRAINING_CTES} {_wide_format_sql(_PASSTHROUGH_COLUMNS + LAGGED_OUTCOMES)}"
)
SCORING_FEATURES = f"WITH {_SCORING_CTES} {_long_format_sql(_PASSTHROUGH_COLUMNS + LAGGED_OUTCOMES, 'row_id IS NOT NULL')}"
SCORING_FEATURE_MATRIX = f"WITH {_SCORING_CTES} {_wide_format_sql(_PASSTHROUGH_COLUMNS + LAGGED_OUTCOMES, 'row_id IS NOT NULL')}"
SCREENING_FEATURES = f"WITH {SCREENING_CTES} {_long_format_sql(_PASSTHROUGH_COLUMNS)}"
SCREENING_FEATURE_MATRIX = (
    f"WITH {SCREENING_CTES} {_wide_format_sql(_PASSTHROUGH_COLUMNS)}"
)
