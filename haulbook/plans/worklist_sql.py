"""DuckDB SQL equivalent of the audit worklists."""

from haulbook.plans import sql_fragments as sql
from haulbook.plans.charges_sql import CHARGE_OUTLIERS, PRORATION_BALANCE
from haulbook.plans.labels_sql import BILLING_LABEL_CLASSIFY
from haulbook.plans.plates_sql import PLATE_RECONCILE
from haulbook.plans.trips_sql import TRIPS_BILLED_TWICE

AUDIT_WORKLIST = f"""
WITH found(processo_id, finding, turn) AS (
    SELECT processo_id, status,
           list_position(['mismatch', 'trip_not_tracked', 'no_plate', 'no_trip'], status)
    FROM ({PLATE_RECONCILE}) WHERE status <> 'ok'
    UNION SELECT processo_id, 'no_label', 5 FROM ({BILLING_LABEL_CLASSIFY}) l
    WHERE apontamento = 'NÃO DEFINIDO' AND EXISTS (
        FROM {sql.lookup_table("regra")} r
        WHERE r.nr_cnpj = nr_cnpj_filial AND r.nm_cliente = l.nm_cliente
    )
    UNION SELECT processo_id, 'unbalanced', 6 FROM ({PRORATION_BALANCE}) WHERE verdict <> 'balanced'
    UNION SELECT processo_id, 'billed_twice', 7 FROM ({TRIPS_BILLED_TWICE})
    UNION SELECT processo_id, 'charge_outlier', 8 FROM ({CHARGE_OUTLIERS})
)
SELECT processo_id, filial_id,
       row_number() OVER (
           PARTITION BY filial_id ORDER BY abs(vr_receber) DESC NULLS LAST, processo_id
       ) AS place,
       findings, vr_receber, fatura_id
FROM {sql.SHIPMENTS}
JOIN (SELECT processo_id, list(finding ORDER BY turn) AS findings FROM found GROUP BY ALL)
USING (processo_id)
WHERE {sql.IS_BILLABLE}
"""
