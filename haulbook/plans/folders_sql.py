"""DuckDB reference queries for the billing folder analyses that are based on file names."""

from haulbook.plans import sql_fragments as sql

WORKBOOK_DISCOVERY = f"""
SELECT pasta, nome,
       CASE WHEN {sql.IS_REPORT_FILE} THEN 'report' WHEN nome = chosen THEN 'tracker'
            WHEN {sql.IS_TRACKER_FILE} THEN 'spare_tracker' ELSE 'ignored' END AS role,
       octet_length(conteudo) AS size_bytes, if(role = 'report', chosen, NULL) AS tracker_nome
FROM (
    SELECT *, min(nome) FILTER ({sql.IS_TRACKER_FILE}) OVER (PARTITION BY pasta) AS chosen
    FROM pasta_arquivo
)
"""

WORKBOOK_PERIOD_PARSE = f"""
SELECT pasta, nome,
       {sql.day_first("typed.first")} AS period_start, {sql.day_first("typed.last")} AS period_end,
       CASE WHEN typed.first = '' THEN 'no_period'
            WHEN period_start IS NULL OR period_end IS NULL THEN 'bad_date'
            WHEN period_start > period_end THEN 'reversed' ELSE 'ok' END AS verdict
FROM (
    SELECT *, regexp_extract(nome, '_([0-9/-]+)_a_([0-9/-]+)', ['first', 'last']) AS typed
    FROM pasta_arquivo WHERE {sql.IS_REPORT_FILE}
)
"""

FOLDER_PERIOD_GAPS = f"""
WITH claimed AS (
    SELECT DISTINCT pasta,
           CAST(unnest(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS DATE) AS day
    FROM ({WORKBOOK_PERIOD_PARSE}) WHERE verdict = 'ok'
), steps AS (
    SELECT *, lead(day) OVER (PARTITION BY pasta ORDER BY day) AS next_day FROM claimed
)
SELECT pasta, day + 1 AS first_day, next_day - 1 AS last_day,
       CAST(next_day - day - 1 AS INT) AS days
FROM steps WHERE next_day - day > 1
"""
