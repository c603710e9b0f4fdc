"""DuckDB SQL equivalents of the trip analyses."""

from haulbook.plans import sql_fragments as sql
from haulbook.plans.charges_sql import CHARGE_TOTALS

TRIPS_NOT_TRACKED = f"""
SELECT viagem, count(*) AS shipments, {sql.total("vr_receber")} AS amount, min(day) AS first_day
FROM {sql.SHIPMENTS} ANTI JOIN {sql.TRACKER_TRIP_RECORDS} ON trip_key = CAST(viagem AS VARCHAR)
WHERE {sql.IS_BILLABLE} AND viagem IS NOT NULL GROUP BY ALL
"""

TRACKED_TRIPS_UNBILLED = f"""
SELECT trip_key, seen AS plate, dt_registro, count(processo_id) AS unbillable_shipments
FROM {sql.FIRST_TRACKER_RECORDS} LEFT JOIN {sql.SHIPMENTS} ON trip_key = CAST(viagem AS VARCHAR)
GROUP BY ALL HAVING count(*) FILTER ({sql.IS_BILLABLE}) = 0
"""

TRIPS_BILLED_TWICE = f"""
SELECT processo_id, first(processo_id) OVER service AS original_id, viagem, vr_receber,
       CAST(day - first(day) OVER service AS INT) AS days_apart,
       coalesce(cte_id = first(cte_id) OVER service, false) AS same_waybill
FROM {sql.SHIPMENTS}
WHERE {sql.IS_BILLABLE} AND pessoa_cliente_id IS NOT NULL AND vr_receber > 0 AND viagem IS NOT NULL
WINDOW service AS (PARTITION BY pessoa_cliente_id, viagem, vr_receber ORDER BY processo_id)
QUALIFY processo_id <> original_id
"""

TRIP_STATEMENT = f"""
WITH billed AS (SELECT * FROM {sql.SHIPMENTS} WHERE {sql.IS_BILLABLE} AND viagem IS NOT NULL)
SELECT viagem, count(*) AS shipments, min(day) AS first_day, max(day) AS last_day,
       {sql.total("vr_receber")} AS amount,
       (SELECT count(DISTINCT plate) FROM billed o JOIN {sql.LEGS} USING (processo_id)
        WHERE o.viagem = b.viagem AND plate NOT IN ('', 'NAN')) AS plates,
       {sql.render_per_charge(sql.total("{name}") + " AS {name}")}
FROM billed b LEFT JOIN {CHARGE_TOTALS} USING (processo_id) GROUP BY viagem
"""

LINKED_TRIP_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT list_filter(
        TRY_CAST(regexp_extract_all(dc_observacao, {sql.TRIP_PATTERN}, 1) AS BIGINT[]),
        lambda trip: trip IS NOT NULL
    ) AS trips
    FROM processo
), links AS (
    SELECT * FROM (SELECT trips[1] AS a, unnest(trips) AS b FROM named) WHERE a <> b
), {sql.reachability_cte("links")},
origins AS (SELECT DISTINCT min(other) AS origin, count(*) AS trips FROM reachable GROUP BY node),
walks(viagem, origin, hops, trips) AS (
    SELECT origin, origin, 0, trips FROM origins
    UNION
    SELECT b, origin, hops + 1, trips FROM walks JOIN arcs ON a = viagem WHERE hops < trips
)
SELECT viagem, origin, min(hops) AS hops, trips FROM walks GROUP BY ALL
"""

MISSING_TRIP_RECOVERY = f"""
WITH asked AS (
    SELECT DISTINCT processo_id, plate, dt_processo
    FROM processo JOIN {sql.LEGS} ON processo_id = id
    WHERE dt_processo IS NOT NULL AND plate NOT IN ('', 'NAN')
      AND NOT regexp_matches(coalesce(dc_observacao, ''), {sql.TRIP_PATTERN})
)
SELECT processo_id, plate, first(s.trip_key ORDER BY s.dt_registro DESC, linha) AS trip_key,
       max(s.dt_registro) AS dt_registro, count(DISTINCT s.trip_key) AS candidates
FROM asked LEFT JOIN {sql.TRACKER_TRIP_RECORDS} s
  ON seen = plate AND s.dt_registro BETWEEN dt_processo - INTERVAL 168 HOUR AND dt_processo
GROUP BY ALL
"""
