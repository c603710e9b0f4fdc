"""DuckDB reference queries for each stage of the audit."""

from haulbook.plans import sql_fragments as sql

SHIPMENT_OPERATIONS = f"""
SELECT processo_id, nr_cnpj_filial, nm_cliente, operacao FROM {sql.classify_rows(sql.SHIPMENTS)}
"""

SHIPMENT_LABELS = f"""
SELECT processo_id, operacao, dc_observacao, apontamento FROM {sql.classify_rows(sql.SHIPMENTS)}
"""

TRIP_PLATES = f"SELECT trip_key, seen AS tracker_plate FROM {sql.FIRST_TRACKER_RECORDS}"

UNTRACKED_SHIPMENTS = f"""
SELECT processo_id, viagem
FROM {sql.SHIPMENTS} ANTI JOIN {sql.TRACKER_TRIP_RECORDS} ON trip_key = CAST(viagem AS VARCHAR)
WHERE viagem IS NOT NULL
"""

LEG_MESSAGES = f"""
SELECT processo_id, equipamento_tracao, viagem, status, validar_placa FROM {sql.CHECKED_LEGS}
"""

LEG_MESSAGES_WITHOUT_TRACKER = f"""
SELECT processo_id, equipamento_tracao, viagem, 'not_checked' AS status,
       'Validação não realizada' AS validar_placa
FROM {sql.SHIPMENT_LEGS}
"""

MESSAGE_COUNTS = (
    f"SELECT validar_placa, count(*) AS row_count FROM {sql.CHECKED_LEGS} GROUP BY ALL"
)

OUTCOME_TOTALS = f"""
SELECT count(*) AS row_count, count(viagem) AS with_trip, {sql.OUTCOME_COUNTS}
FROM {sql.CHECKED_LEGS}
"""
