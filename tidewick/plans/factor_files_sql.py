"""DuckDB SQL equivalents of the ``factor_files`` plans. Line breaks inside quoted fields are not supported."""

from tidewick.plans.shared_sql import FACTORS, HISTORY, OUTCOMES, format_each

_COLUMNS = ", ".join([*FACTORS, "regime", *OUTCOMES])
_PIVOT_NUMBER_TEMPLATE = "max(number) FILTER (name = '{0}') AS {0}"

_CELLS = r"""deliveries AS (
    SELECT DISTINCT file_id, series_id, regexp_extract_all(coalesce(csv_text, ''), '[^\r\n]+') AS lines
    FROM factor_files),
records AS (
    SELECT file_id, line_no, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS texts,
           len(texts) <> first_value(len(texts)) OVER (PARTITION BY file_id ORDER BY line_no) AS is_ragged
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM deliveries)),
texts AS (
    SELECT file_id, line_no, column_no::INT AS column_no,
           if(starts_with(written, '"'), replace(written[2:-2], '""', '"'), written) AS cell
    FROM (SELECT *, unnest(texts) AS written, generate_subscripts(texts, 1) AS column_no FROM records
          WHERE NOT is_ragged)),
headers AS (
    SELECT file_id, column_no, cell AS column_name, lower(cell) AS name,
           column_no = min(column_no) OVER (PARTITION BY file_id, lower(cell)) AS is_first
    FROM texts WHERE line_no = 1),
cells AS (
    SELECT *, nullif(trim(cell, ' '), '') AS content,
           CASE WHEN regexp_full_match(content, '[+-]?[0-9]+') THEN try_cast(content AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(content, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(content AS DOUBLE)) THEN try_cast(content AS DOUBLE) END AS number
    FROM texts JOIN headers USING (file_id, column_no) WHERE line_no > 1)"""

_DELIVERED = f"""{_CELLS},
typed AS (
    SELECT file_id, line_no, max(whole) FILTER (name = 'date_id') AS date_id, {format_each(_PIVOT_NUMBER_TEMPLATE, FACTORS + OUTCOMES)},
           nullif(max(cell) FILTER (name = 'regime'), '') AS regime
    FROM cells WHERE is_first GROUP BY file_id, line_no
    HAVING date_id IS NOT NULL AND bool_or(name = 'market_forward_excess_returns')),
delivered AS (
    SELECT file_id, date_id, series_id, {_COLUMNS} FROM typed JOIN deliveries USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY file_id, date_id ORDER BY line_no DESC) = 1)"""

FACTOR_CSV_VALIDATION = f"""WITH {_CELLS},
shapes AS (SELECT file_id, count(*) - 1 AS n_all, count(*) FILTER (is_ragged) AS n_odd FROM records GROUP BY file_id),
layouts AS (SELECT file_id, list(name) AS header FROM headers GROUP BY file_id),
refusals AS (
    SELECT file_id, count(content) - count(number) AS n_refused FROM cells
    WHERE name IN ('date_id', {format_each("'{0}'", OUTCOMES)}) OR regexp_full_match(name, '[mevspdit][0-9]+')
    GROUP BY file_id)
SELECT file_id, series_id,
       CASE WHEN header IS NULL THEN 'empty' WHEN NOT list_contains(header, 'date_id') THEN 'no_date_id'
            WHEN NOT list_contains(header, 'market_forward_excess_returns') THEN 'no_target'
            WHEN n_all = 0 THEN 'no_rows' WHEN n_odd > 0 THEN 'ragged' WHEN n_refused > 0 THEN 'bad_numbers'
            ELSE 'ok' END AS status,
       coalesce(n_all, 0) AS n_records, coalesce(n_odd, 0) AS n_ragged, coalesce(n_refused, 0) AS n_bad_cells
FROM deliveries LEFT JOIN shapes USING (file_id) LEFT JOIN layouts USING (file_id) LEFT JOIN refusals USING (file_id)"""

FACTOR_CSV_SCHEMA_INFERENCE = f"""WITH {_CELLS}
SELECT file_id, column_no, column_name,
       CASE count(content) WHEN 0 THEN 'empty' WHEN count(whole) THEN 'long' WHEN count(number) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(content) AS n_values,
       inferred_type IN ('long', 'double') AND name NOT IN ('row_id', 'id', 'date_id', {format_each("'{0}'", OUTCOMES)})
           AS is_feature
FROM headers LEFT JOIN cells USING (file_id, column_no, column_name, name)
GROUP BY file_id, column_no, column_name, name"""

REJECTED_FACTOR_RECORDS = f"""WITH {_CELLS},
files AS (
    SELECT *, status IN ('empty', 'no_date_id', 'no_target', 'no_rows') AS is_unusable FROM ({FACTOR_CSV_VALIDATION})),
dated AS (SELECT file_id, line_no FROM cells WHERE name = 'date_id' AND is_first AND whole IS NOT NULL)
SELECT file_id, series_id, NULL::INT AS record_no, status AS reason, NULL::VARCHAR AS record
FROM files WHERE is_unusable
UNION ALL
SELECT file_id, series_id, (line_no - 1)::INT, if(is_ragged, 'ragged', 'bad_date_id'), line
FROM files JOIN records USING (file_id) ANTI JOIN dated USING (file_id, line_no)
WHERE NOT is_unusable AND line_no > 1"""

DELIVERED_DAYS = f"WITH {_DELIVERED} SELECT * FROM delivered"

MERGED_HISTORY = f"""WITH {_DELIVERED}, {HISTORY},
changes AS (
    SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY series_id, date_id ORDER BY file_id DESC) = 1)
SELECT series_id, date_id, if(pos IS NULL, 'inserted', 'updated') AS action, file_id, {_COLUMNS}
FROM changes LEFT JOIN (SELECT series_id, date_id, pos FROM history) USING (series_id, date_id)
UNION ALL
SELECT series_id, date_id, 'kept', NULL, {_COLUMNS} FROM history ANTI JOIN changes USING (series_id, date_id)"""
