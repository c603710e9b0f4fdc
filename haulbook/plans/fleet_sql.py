"""DuckDB reference queries for the fleet analyses."""

from haulbook.plans import sql_fragments as sql

LEG_BUSINESS_LINES = f"""
SELECT processo_id, day, equipamento_tracao, equipamento_id, nm_negocio, nm_local_op
FROM {sql.LEG_LINES}
"""

ASSIGNMENT_TIMELINE = f"""
WITH days AS (
    SELECT id, DATE '2024-01-01' + CAST(unnest(range(731)) AS INT) AS day FROM view_equipamento
), sets AS (
    SELECT id, day, list_sort(list_distinct(list(tipo_negocio_id))) AS lines
    FROM days LEFT JOIN equipamento_negocio a ON a.equipamento_id = id AND {sql.ASSIGNMENT_COVERS_DAY}
    GROUP BY ALL
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY id, lines ORDER BY day) AS INT) AS run
    FROM sets
)
SELECT id AS equipamento_id, min(day) AS first_day, max(day) AS last_day, lines,
       CASE len(lines) WHEN 0 THEN 'gap' WHEN 1 THEN 'single' ELSE 'overlap' END AS state
FROM runs GROUP BY id, lines, run
"""

UNREGISTERED_PLATES = f"""
WITH typed AS (
    SELECT equipamento_tracao, plate, count(*) AS legs
    FROM {sql.LEGS} ANTI JOIN view_equipamento ON nr_equipamento = equipamento_tracao
    WHERE equipamento_tracao IS NOT NULL GROUP BY ALL
), vehicles AS (
    SELECT id, {sql.clean_plate("nr_equipamento")} AS registered FROM view_equipamento
), nearest AS (
    SELECT equipamento_tracao, id, {sql.hamming_distance("plate", "registered")} AS slips
    FROM typed JOIN vehicles ON length(plate) = length(registered)
    WHERE plate NOT IN ('', 'NAN') AND slips <= 1
    QUALIFY rank() OVER (PARTITION BY equipamento_tracao ORDER BY slips) = 1
)
SELECT equipamento_tracao, legs,
       CASE WHEN plate IN ('', 'NAN') THEN 'blank' WHEN min(slips) = 0 THEN 'spelling'
            WHEN min(slips) = 1 THEN 'one_character' ELSE 'unknown' END AS kind,
       count(id) AS candidates, min(id) AS equipamento_id
FROM typed LEFT JOIN nearest USING (equipamento_tracao) GROUP BY equipamento_tracao, plate, legs
"""
