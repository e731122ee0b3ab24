"""DuckDB SQL reference queries for ``candle_ingest``."""

from tidewick.plans.shared_sql import (
    BARS,
    PRICES,
    RETURNS,
    parse_local_date,
    format_each,
    sd,
)

_NUMERIC_FIELDS = ", ".join(
    f"""CASE WHEN json_type(candle, '$.{source_field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              AND isfinite(try_cast(candle ->> '$.{source_field}' AS DOUBLE))
             THEN try_cast(candle ->> '$.{source_field}' AS DOUBLE) END AS "{name}" """
    for name, source_field in PRICES.items()
)
_IN_DATE_RANGE = "date_kst BETWEEN DATE '2021-01-01' AND DATE '2025-11-28'"
_DATASET_COLUMNS = f"""market, date_kst, {", ".join(PRICES)},
    row_number() OVER (PARTITION BY market ORDER BY date_kst) - 1 AS date_id"""

PAGE_BARS = f"""bodies AS (
    SELECT DISTINCT page_id, market, status_code,
           CASE WHEN status_code = 200 AND json_valid(body) THEN body ELSE 'null' END AS doc FROM candle_pages),
responses AS (
    SELECT *, json_extract(doc, '$[*]') AS items,
           json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]')) AS usable FROM bodies),
listed AS (
    SELECT page_id, market, place, candle ->> '$.market' AS named_market,
           candle ->> '$.candle_date_time_kst' AS written, {parse_local_date("written")} AS date_kst, {_NUMERIC_FIELDS}
    FROM (SELECT page_id, market, unnest(items) AS candle, generate_subscripts(items, 1) AS place
          FROM responses WHERE usable)),
page_bars AS (
    SELECT * FROM listed WHERE date_kst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market, date_kst ORDER BY page_id DESC, place DESC) = 1)"""

CANDLE_PAGE_AUDIT = f"""WITH {PAGE_BARS}
SELECT page_id, market,
       CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error' WHEN NOT usable THEN 'malformed'
            WHEN count(place) = 0 THEN 'empty' WHEN count(date_kst) = 0 THEN 'undated' ELSE 'ok' END AS status,
       count(place) AS n_candles, count(place) - count(date_kst) AS n_undated,
       min(date_kst) AS earliest_date, max(date_kst) AS latest_date
FROM responses LEFT JOIN listed USING (page_id, market) GROUP BY page_id, market, status_code, usable"""

REJECTED_CANDLE_PAGES = f"""WITH {PAGE_BARS}
SELECT page_id, NULL::INT AS place, market, if(status_code = 200, 'malformed', 'http_error') AS reason,
       NULL::VARCHAR AS candle_date_time_kst
FROM responses WHERE NOT usable
UNION ALL
SELECT page_id, (place - 1)::INT, market, 'undated', written FROM listed WHERE date_kst IS NULL"""

BACKFILL_RESUME_POINTS = f"""WITH {PAGE_BARS},
held AS (
    SELECT market, min(date_kst) AS earliest_date, count(DISTINCT date_kst) FILTER ({_IN_DATE_RANGE}) AS n_held
    FROM listed WHERE date_kst <= DATE '2025-11-28' GROUP BY market),
asked AS (
    SELECT market, count(*) FILTER (NOT usable) AS n_failed_pages, bool_or(usable AND len(items) = 0) AS ran_out
    FROM responses GROUP BY market)
SELECT market, earliest_date, coalesce(n_held, 0) AS n_days, n_failed_pages,
       CASE WHEN earliest_date <= DATE '2021-01-01' THEN 'complete' WHEN ran_out THEN 'exhausted'
            ELSE 'resume' END AS state,
       CASE WHEN state = 'resume'
            THEN coalesce(earliest_date, DATE '2025-11-29')::VARCHAR || 'T00:00:00+09:00' END AS next_cursor
FROM asked LEFT JOIN held USING (market)"""

CANDLES_FROM_PAGES = (
    f"WITH {PAGE_BARS} SELECT {_DATASET_COLUMNS} FROM page_bars WHERE {_IN_DATE_RANGE}"
)

CANDLE_NORMALIZE = (
    f"WITH {BARS} SELECT {_DATASET_COLUMNS} FROM bars WHERE {_IN_DATE_RANGE}"
)

DATASET_PROFILE = f"WITH {BARS} " + format_each(
    """SELECT market, '{0}' AS column_name, min(date_kst) AS first_date, max(date_kst) AS last_date,
              count(*) AS n_rows, count(*) - count({0}) AS n_null FROM bars GROUP BY market""",
    PRICES,
    " UNION ALL ",
)

MARKET_QUALITY_CHECKS = f"""WITH {RETURNS}
SELECT market, count(date_kst) AS n_bars, count(next_ret) AS n_labelled, {sd("next_ret", "pop")} AS return_sd,
       n_labelled < 240 AS too_short, coalesce(return_sd < 1e-6, false) AS is_flat
FROM (SELECT DISTINCT market FROM candles) LEFT JOIN bar_returns USING (market) GROUP BY market"""
