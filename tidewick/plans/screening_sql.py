"""DuckDB reference queries for ``screening``."""

from tidewick.plans.factor_matrices_sql import SCREENING_FEATURE_MATRIX
from tidewick.plans.shared_sql import FACTORS, HISTORY, format_each, pearson

_TARGET = "market_forward_excess_returns"

_FAMILY = """CASE WHEN contains(feature, 'lag') THEN 'lag' WHEN contains(feature, 'roll_mean') THEN 'roll_mean'
    WHEN contains(feature, 'roll_std') THEN 'roll_std' WHEN contains(feature, 'ema') THEN 'ema'
    WHEN contains(feature, 'div') OR contains(feature, 'minus') THEN 'interaction' ELSE 'raw' END"""

_CORRELATIONS = f"""{HISTORY},
cells AS (
    FROM ({SCREENING_FEATURE_MATRIX})
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (series_id, date_id))))),
correlations AS (
    SELECT series_id, feature, {pearson("x", _TARGET, 1e-9)} AS r, count(x + {_TARGET}) AS n_pairs
    FROM cells JOIN history USING (series_id, date_id) GROUP BY series_id, feature)"""

POOLED_TARGET_CORRELATION = f"""WITH {HISTORY}
SELECT factor, count(x + {_TARGET}) AS n_pairs, {pearson("x", _TARGET)} AS r
FROM (SELECT {_TARGET}, unnest([{format_each("'{0}'", FACTORS)}]) AS factor, unnest([{", ".join(FACTORS)}]) AS x FROM history)
GROUP BY factor"""

TOP_CORRELATED_FEATURES = f"""WITH {_CORRELATIONS}
SELECT series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY round(abs(r), 9) DESC NULLS LAST, feature)::INT
           AS feature_rank,
       feature, r, n_pairs
FROM correlations QUALIFY feature_rank <= 30"""

FAMILY_CORRELATION = f"""WITH {_CORRELATIONS}
SELECT series_id, {_FAMILY} AS family, count(*) AS n_features, count(r) AS n_scored, avg(abs(r)) AS mean_abs_r
FROM correlations GROUP BY ALL"""

POOLED_FEATURE_SCREENING = f"""WITH {_CORRELATIONS}
SELECT feature, {_FAMILY} AS family, {pearson("x", _TARGET, 1e-9)} AS r, count(x + {_TARGET}) AS n_pairs
FROM cells JOIN history USING (series_id, date_id) GROUP BY feature"""
