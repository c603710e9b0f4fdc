"""DuckDB SQL equivalent of the revenue transfer balances."""

from haulbook.plans import sql_fragments as sql


def _vehicle(plate_col: str) -> str:
    return f"(SELECT min(id) FROM vehicles WHERE registered = {plate_col})"


def _line(vehicle_col: str) -> str:
    return f"""(
        SELECT a.tipo_negocio_id FROM equipamento_negocio a
        WHERE a.equipamento_id = {vehicle_col} AND a.tipo_negocio_id IS NOT NULL AND {sql.ASSIGNMENT_COVERS_DAY}
        ORDER BY a.dt_inicio DESC, a.tipo_negocio_id LIMIT 1
    )"""


TRUCK_REVENUE_TRANSFERS = f"""
WITH vehicles AS (
    SELECT id, {sql.clean_plate("nr_equipamento")} AS registered FROM view_equipamento
    WHERE registered NOT IN ('', 'NAN')
), doubtful AS (
    SELECT month, day, vr_total, plate, tracker_plate
    FROM {sql.CHECKED_LEGS} WHERE {sql.IS_BILLABLE} AND day IS NOT NULL
    QUALIFY status = 'mismatch' AND NOT bool_or(status = 'ok') OVER (PARTITION BY processo_id)
), moved AS (
    FROM (
        SELECT *, {_vehicle("plate")} AS giver, {_vehicle("tracker_plate")} AS taker FROM doubtful
    ) WHERE taker IS NOT NULL
), entries AS (
    SELECT month, giver AS equipamento_id, {_line("giver")} AS line_id, vr_total, false AS receives
    FROM moved
    UNION ALL SELECT month, taker, {_line("taker")}, vr_total, true FROM moved
)
SELECT month, equipamento_id, line_id, count(*) FILTER (NOT receives) AS legs_out,
       count(*) FILTER (receives) AS legs_in, {sql.total("vr_total", "NOT receives")} AS amount_out,
       {sql.total("vr_total", "receives")} AS amount_in,
       CAST(amount_in - amount_out AS DECIMAL(25, 2)) AS net
FROM entries GROUP BY month, equipamento_id, line_id
"""
