"""Shared SQL fragments for the DuckDB reference queries that the tests compare results against.

To stay independent of the library, the SQL redefines every constant and uses a different algorithm where possible:
ranking instead of aggregation, a weighted sum instead of a scan, a numerical search instead of a closed form.
"""

from collections.abc import Iterable, Mapping

FACTORS = "d1 d2 e1 e2 e3 i1 i2 m1 m2 m3 p1 p2 p3 s1 s2 v1 v2 v3".split()
OUTCOMES = ["forward_returns", "risk_free_rate", "market_forward_excess_returns"]
LAGGED_OUTCOMES = [f"lagged_{name}" for name in OUTCOMES]
PRICES = {
    "open": "opening_price",
    "high": "high_price",
    "low": "low_price",
    "close": "trade_price",
    "volume": "candle_acc_trade_volume",
    "value": "candle_acc_trade_price",
}


def format_each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Substitute each item for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(item) for item in items)


def finite_or_null(names: Iterable[str]) -> str:
    """Build SQL that casts the columns to double and replaces NaN and infinity with null."""
    return format_each(
        "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END AS {0}", names
    )


def parse_local_date(text: str) -> str:
    """Build SQL that parses a local timestamp string to a date, or null if the string does not round-trip exactly."""
    timestamp_sql = f"try_strptime({text}, '%Y-%m-%dT%H:%M:%S')"
    return f"CASE WHEN strftime({timestamp_sql}, '%Y-%m-%dT%H:%M:%S') = {text} THEN {timestamp_sql}::DATE END"


def sd(value: str, kind: str = "samp") -> str:
    """Build SQL for a standard deviation that is exactly 0 when all values are equal."""
    return f"(stddev_{kind}({value}) * (min({value}) < max({value}))::INT)"


def sharpe(value: str, periods_per_year: int | str) -> str:
    """Build SQL for the annualized Sharpe ratio, defaulting to 0 when it is undefined."""
    return (
        f"coalesce(avg({value}) / nullif({sd(value)}, 0) * sqrt({periods_per_year}), 0)"
    )


def pearson(x: str, y: str, min_stddev: float = 0.0) -> str:
    """Build SQL for the Pearson correlation over non-null pairs.

    The result is null if either input is constant or has a standard deviation below ``min_stddev``.
    """
    paired_exprs = (
        f"CASE WHEN {other} IS NOT NULL THEN {column} END"
        for column, other in ((x, y), (y, x))
    )
    least_stddev_sql = f"least({', '.join(sd(expr, 'pop') for expr in paired_exprs)})"
    return f"CASE WHEN {least_stddev_sql} > 0 AND {least_stddev_sql} >= {min_stddev} THEN corr({x}, {y}) END"


def clip(value: str) -> str:
    """Build SQL that clips a non-null value to [0, 2]."""
    return f"least(greatest({value}, 0), 2)"


def s_curve_allocation(signal: str, dead_zone: float | str, gain: float | str) -> str:
    """Build SQL for the tanh allocation rule with a dead zone."""
    return f"CASE WHEN {signal} IS NULL OR abs({signal}) < {dead_zone} THEN 1 ELSE 1 + tanh({gain} * {signal}) END"


def momentum(signal: str) -> str:
    """Build SQL for the linear allocation rule with a dead zone."""
    return f"CASE WHEN {signal} IS NULL OR abs({signal}) < 0.0005 THEN 1 ELSE {clip(f'1 + 50 * {signal}')} END"


def threshold_allocation(signal: str) -> str:
    """Build SQL for the binary allocation rule: a fixed allocation above the threshold, otherwise 0."""
    return f"CASE WHEN {signal} > 9.43717e-05 THEN 0.600132e0 ELSE 0 END"


def ewm(source: str, by: str, column: str, spans: Mapping[str, int]) -> str:
    """Build a subquery returning ``by``, ``pos`` and the named exponentially weighted means of ``column``.

    Each mean is computed as a weighted sum of the values up to the current row.
    """
    alphas = {name: f"(2e0 / {span + 1})" for name, span in spans.items()}
    terms_sql = ", ".join(
        f"""coalesce({alpha} / (pow(1 - {alpha}, gap) + {alpha}), 1) * x AS term_{name},
            sum(coalesce(gap * ln(1 - {alpha}) - ln(pow(1 - {alpha}, gap) + {alpha}), 0))
                OVER (PARTITION BY {by} ORDER BY pos) AS fade_{name}"""
        for name, alpha in alphas.items()
    )
    weighted_sums_sql = format_each(
        "sum(past.term_{0} * exp(cur.fade_{0} - past.fade_{0})) AS {0}", spans
    )
    return f"""(
        WITH gaps AS (SELECT {by}, pos, {column} AS x, pos - lag(pos) OVER (PARTITION BY {by} ORDER BY pos) AS gap
                      FROM {source} WHERE {column} IS NOT NULL),
        terms AS (SELECT {by}, pos, {terms_sql} FROM gaps),
        sums AS (SELECT {by}, cur.pos, {weighted_sums_sql} FROM terms cur JOIN terms past USING ({by})
                 WHERE past.pos <= cur.pos GROUP BY ALL)
        SELECT {by}, pos, {", ".join(spans)} FROM {source} ASOF LEFT JOIN sums USING ({by}, pos))"""


def vol_scale_subquery(source: str, by: str) -> str:
    """Build a subquery that finds the volatility cap's scale factor ``k`` for each ``by`` group using bisection.

    ``source`` must provide allocations ``a`` and returns ``r``.
    """
    return f"""(
        WITH RECURSIVE search({by}, k, step) AS (
            SELECT DISTINCT {by}, 0::DOUBLE, 1::DOUBLE FROM {source}
            UNION ALL
            SELECT {by},
                   CASE WHEN {sd("r")} = 0 OR {sd("(1 + (k + step) * (a - 1)) * r")} <= 1.2 * {sd("r")}
                        THEN k + step ELSE k END,
                   step / 2
            FROM search JOIN {source} USING ({by}) WHERE k < 1 AND step > 1e-14 GROUP BY {by}, k, step)
        SELECT {by}, max(k) AS k FROM search GROUP BY ALL)"""


def capped_equity_subquery(source: str, by: str) -> str:
    """Build a subquery adding ``k``, the capped allocation ``adj``, its return ``s`` and both equity curves and peaks."""
    return f"""(
        SELECT *, max(eq_bench) OVER w AS peak_bench, max(eq_strat) OVER w AS peak_strat FROM (
            SELECT *, product(1 + r) OVER v AS eq_bench, product(1 + s) OVER v AS eq_strat FROM (
                SELECT *, 1 + k * (a - 1) AS adj, adj * r AS s
                FROM {source} JOIN {vol_scale_subquery(source, by)} USING ({by}))
            WINDOW v AS (PARTITION BY {by} ORDER BY date_kst))
        WINDOW w AS (PARTITION BY {by} ORDER BY date_kst))"""


FACTOR_RULE = s_curve_allocation("(p_up - 0.5)", 0.015, 6)
CANDLE_CLS_RULE = s_curve_allocation(
    "(CASE WHEN p_up < 0 THEN 0 WHEN p_up > 1 THEN 1 ELSE p_up END - 0.5)", 0.02, 4
)
CANDLE_REG_RULE = s_curve_allocation("r_hat", 0.0005, 250)

POLLS = f"""polls AS (
    SELECT DISTINCT arrival_id, market, fetched_at, {parse_local_date("candle_date_time_kst")} AS date_kst,
           {", ".join(f'CASE WHEN isfinite({raw}) THEN {raw} END AS "{name}"' for name, raw in PRICES.items())}
    FROM candles WHERE date_kst IS NOT NULL)"""

BARS = f"""{POLLS},
bars AS (SELECT * FROM polls QUALIFY row_number() OVER (PARTITION BY market, date_kst ORDER BY arrival_id DESC) = 1)"""

RETURNS = f"""{BARS},
bar_returns AS (
    SELECT *, row_number() OVER w AS pos, close / nullif(lag(close) OVER w, 0) - 1 AS ret,
           lead(close) OVER w / nullif(close, 0) - 1 AS next_ret, lead(date_kst) OVER w AS next_date
    FROM bars WINDOW w AS (PARTITION BY market ORDER BY date_kst)),
labelled AS (
    SELECT *, count(*) OVER (PARTITION BY market) AS n_total,
           row_number() OVER (PARTITION BY market ORDER BY date_kst DESC) <= 180 AS is_test
    FROM bar_returns WHERE next_ret IS NOT NULL)"""

MARKET_FORECASTS = f"""market_forecasts AS (
    SELECT forecast_id, market, date_kst, {finite_or_null(["p_up", "r_hat"])} FROM candle_forecasts
    QUALIFY row_number() OVER (PARTITION BY market, date_kst ORDER BY forecast_id DESC) = 1)"""

HISTORY = f"""history AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id) - 1 AS pos,
           count(*) OVER (PARTITION BY series_id) AS n, pos < 4 * n // 5 AS is_train
    FROM (SELECT series_id, date_id, {finite_or_null(FACTORS)}, regime, {finite_or_null(OUTCOMES)} FROM factor_history
          QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY row_id DESC) = 1))"""

SCORING = f"""scoring AS (
    SELECT series_id, date_id, row_id, is_scored, {finite_or_null(FACTORS + LAGGED_OUTCOMES)} FROM scoring_rows
    QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY row_id DESC) = 1)"""

FORECASTS = f"""forecasts AS (
    SELECT forecast_id, series_id, date_id, {finite_or_null(["p_up", "boosted_pred", "deep_pred"])} FROM factor_forecasts
    QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY forecast_id DESC) = 1)"""

FORECAST_DAYS = f"""{HISTORY}, {FORECASTS},
forecast_days AS (
    SELECT *, forward_returns AS r, market_forward_excess_returns AS excess
    FROM history LEFT JOIN forecasts USING (series_id, date_id))"""
