"""DuckDB reference queries for the invoice analyses."""

from haulbook.plans import sql_fragments as sql
from haulbook.plans.controls_sql import SHIPMENT_SELECTION
from haulbook.plans.charges_sql import CHARGE_TOTALS

SHIPMENT_LATEST_INVOICE = f"""
SELECT id AS processo_id, finreceber_id, {sql.LATEST_INVOICE} AS fatura_id,
       (SELECT count(*) FROM {sql.INVOICE_RECEIVABLE_LINKS} t WHERE t.finreceber_id = p.finreceber_id) AS invoices
FROM processo p
"""

INVOICE_STATEMENT = f"""
SELECT fatura_id, count(*) AS shipments, min(day) AS first_day, max(day) AS last_day,
       {sql.total("vr_receber")} AS amount, {sql.render_per_charge(sql.total("{name}") + " AS {name}")}
FROM {sql.SHIPMENTS} LEFT JOIN {CHARGE_TOTALS} USING (processo_id)
WHERE {sql.IS_BILLABLE} AND fatura_id IS NOT NULL GROUP BY ALL
"""

UNINVOICED_AGING = f"""
SELECT pessoa_cliente_id,
       CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            WHEN age >= 0 THEN '0-30' ELSE 'undated' END AS bucket,
       count(*) AS shipments, {sql.total("vr_receber")} AS amount, min(day) AS oldest_day
FROM (SELECT *, DATE '2025-12-31' - day AS age FROM {sql.SHIPMENTS})
WHERE {sql.IS_BILLABLE} AND fatura_id IS NULL AND coalesce(age, 0) >= 0 GROUP BY ALL
"""

CUSTOMER_MONTHLY_BILLING = f"""
WITH billed AS (
    SELECT pessoa_cliente_id, {sql.MONTH} AS month, id, vr_receber FROM processo
    WHERE {sql.IS_BILLABLE} AND dt_processo IS NOT NULL AND pessoa_cliente_id IS NOT NULL
), months AS (
    SELECT pessoa_cliente_id,
           CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM billed GROUP BY pessoa_cliente_id
), monthly AS (
    SELECT pessoa_cliente_id, month, count(id) AS shipments, {sql.total("vr_receber")} AS amount
    FROM months LEFT JOIN billed USING (pessoa_cliente_id, month) GROUP BY ALL
)
SELECT *,
       CAST(amount - lag(amount) OVER (PARTITION BY pessoa_cliente_id ORDER BY month)
            AS DECIMAL(25, 2)) AS amount_change,
       CAST(sum(amount) OVER (PARTITION BY pessoa_cliente_id, year(month) ORDER BY month)
            AS DECIMAL(25, 2)) AS year_to_date
FROM monthly
"""

INVOICE_SETTLEMENT_GROUPS = f"""
WITH RECURSIVE ties AS {sql.INVOICE_RECEIVABLE_LINKS},
arcs AS (
    SELECT DISTINCT x.fatura_id AS a, y.fatura_id AS b FROM ties x JOIN ties y USING (finreceber_id)
), reached(fatura_id, start) AS (
    SELECT a, a FROM arcs GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, start FROM reached JOIN arcs ON a = fatura_id WHERE b > start
), members AS (
    SELECT fatura_id, min(start) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT fatura_id) AS invoices,
           count(DISTINCT finreceber_id) AS receivables
    FROM members JOIN ties USING (fatura_id) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
"""

INVOICE_REPORT_GAPS = f"""
WITH covers AS (
    SELECT fatura_id, processo_id, verdict, vr_receber,
           if(verdict = 'kept', max(fatura_id) OVER (PARTITION BY processo_id), NULL) AS shown_under
    FROM ({SHIPMENT_SELECTION}) JOIN processo ON id = processo_id
    JOIN {sql.INVOICE_RECEIVABLE_LINKS} USING (finreceber_id)
)
SELECT fatura_id, processo_id, if(verdict = 'kept', 'later_invoice', verdict) AS reason,
       shown_under, vr_receber, count(*) OVER invoice AS covered,
       count(*) FILTER (shown_under = fatura_id) OVER invoice AS shown
FROM covers WINDOW invoice AS (PARTITION BY fatura_id)
QUALIFY shown > 0 AND shown_under IS DISTINCT FROM fatura_id
"""
