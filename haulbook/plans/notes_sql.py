"""DuckDB reference queries for the note analyses."""

from haulbook.plans import sql_fragments as sql

NOTE_FIELDS_EXTRACT = f"""
SELECT id AS processo_id, {sql.TRIP} AS viagem, {sql.SERVICE_DAY} AS data_processo,
       {sql.DATE_MARKER} IS NOT NULL AS from_note, {sql.SERVICE_WORD} AS label_word
FROM processo
"""

NOTE_LABEL_WORDS = f"""
SELECT word, count(*) AS shipments, count(DISTINCT pessoa_cliente_id) AS customers,
       min(id) AS first_processo_id
FROM (SELECT *, {sql.SERVICE_WORD} AS word FROM processo) WHERE word IS NOT NULL GROUP BY ALL
"""

NOTE_COVERAGE = f"""
SELECT filial_id, {sql.MONTH} AS month, count(*) AS shipments, count({sql.TRIP}) AS with_trip,
       count({sql.DATE_MARKER}) AS with_marker,
       count(*) FILTER ({sql.TRIP} IS NULL AND contains({sql.NORMALIZED_NOTE}, 'VG')) AS near_misses,
       count(*) FILTER ({sql.NORMALIZED_NOTE} = '') AS blank
FROM processo GROUP BY ALL
"""

SERVICE_DATE_LAG = f"""
WITH tries AS (
    SELECT id, filial_id, {sql.DAY} AS day, {sql.DATE_MARKER} AS marker,
           year(dt_processo) + unnest([-1, 0, 1]) AS tried
    FROM processo WHERE day IS NOT NULL AND marker IS NOT NULL
), lags AS (
    SELECT filial_id,
           CAST(day - CAST(try_strptime(marker || '/' || tried, '%d/%m/%Y') AS DATE) AS INT) AS lag
    FROM tries
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY abs(lag) NULLS LAST, tried) = 1
)
SELECT filial_id, count(*) AS marked, count(*) - count(lag) AS impossible, avg(lag) AS mean_lag,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) * 95 + 99) // 100] AS p95_lag
FROM lags GROUP BY ALL
"""
