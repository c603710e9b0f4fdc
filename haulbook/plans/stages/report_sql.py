"""DuckDB reference queries for each stage of the report."""

from haulbook.plans import sql_fragments as sql
from haulbook.plans.charges_sql import CHARGES_WIDEN
from haulbook.plans.report_sql import BILLING_REPORT, DEFAULT_CANDIDATES

BILLABLE_SHIPMENTS = (
    f"SELECT id AS processo_id, tp_situacao FROM processo WHERE {sql.IS_BILLABLE}"
)

SHIPMENTS_IN_PERIOD = f"""
SELECT id AS processo_id, dt_processo FROM processo WHERE {sql.DEFAULT_PERIOD_FILTER}
"""

REQUESTED_CUSTOMERS = f"""
SELECT id AS pessoa_cliente_id, {sql.CUSTOMER_LABEL} AS nm_cliente
FROM pessoa WHERE {sql.DEFAULT_CUSTOMER_FILTER}
"""

SHIPMENTS_OF_CUSTOMERS = f"""
SELECT processo_id, nm_cliente FROM {sql.SHIPMENTS} WHERE {sql.DEFAULT_CUSTOMER_FILTER}
"""

SHIPMENTS_WITH_PARENTS = f"""
SELECT p.id AS processo_id, filial_id, config_id
FROM processo p
JOIN {sql.lookup_table("filial")} b ON b.id = filial_id
JOIN {sql.lookup_table("config_processo")} c ON c.id = config_id
"""

SHIPMENT_LEGS = (
    f"SELECT processo_id, equipamento_tracao, vr_total, day FROM {sql.SHIPMENT_LEGS}"
)

LEG_VEHICLES = f"""
SELECT processo_id, equipamento_tracao, v.id AS equipamento_id
FROM {sql.SHIPMENT_LEGS} LEFT JOIN view_equipamento v ON nr_equipamento = equipamento_tracao
"""

LEG_ASSIGNMENTS = f"""
SELECT processo_id, day, equipamento_id, vehicle_line_id AS tipo_negocio_id, dt_inicio, dt_final
FROM {sql.LEG_LINES}
"""

LEGS_BY_LINE_PAIR = f"""
SELECT nm_negocio, nm_local_op, count(*) AS row_count FROM {sql.LEG_LINES} GROUP BY ALL
"""

BILLABLE_CHARGE_COLUMNS = f"""
{CHARGES_WIDEN} WHERE processo_id IN (SELECT id FROM processo WHERE {sql.IS_BILLABLE})
"""

SHIPMENT_WAYBILLS = f"SELECT processo_id, nr_cte, nr_cnpj_filial FROM {sql.SHIPMENTS}"

RECEIVABLE_INVOICES = f"""
SELECT finreceber_id, max(fatura_id) AS fatura_id FROM {sql.INVOICE_RECEIVABLE_LINKS} GROUP BY ALL
"""

SHIPMENT_INVOICES = f"SELECT processo_id, fatura_id FROM {sql.SHIPMENTS}"

UNMERGED_ROWS = f"SELECT * FROM {DEFAULT_CANDIDATES}"

MERGED_ROWS = f"SELECT DISTINCT * FROM {DEFAULT_CANDIDATES}"

SHIPMENTS_WITH_NOTE_FIELDS = f"""
SELECT *, {sql.TRIP} AS viagem, {sql.SERVICE_DAY} AS data_processo FROM processo
"""

LEGS_AS_PRINTED = f"""
SELECT processo_id, equipamento_tracao, {sql.format_money("vr_total")} AS vr_total FROM {sql.LEGS}
"""

SORTED_ROWS = (
    f"SELECT * FROM ({BILLING_REPORT}) ORDER BY dt_processo, nr_cte NULLS LAST"
)

ROWS_PER_CUSTOMER = (
    f"SELECT nm_cliente, count(*) AS row_count FROM ({MERGED_ROWS}) GROUP BY ALL"
)

TRIP_COVERAGE = f"""
SELECT pessoa_cliente_id, count(*) AS row_count, count({sql.TRIP}) AS with_trip
FROM processo GROUP BY ALL
"""

MARKER_COVERAGE = f"""
SELECT pessoa_cliente_id, count(*) AS row_count, count({sql.DATE_MARKER}) AS with_marker
FROM processo GROUP BY ALL
"""
