"""DuckDB reference queries for the billing label analyses."""

from haulbook.plans import sql_fragments as sql

BILLING_LABEL_CLASSIFY = f"""
SELECT processo_id, nr_cnpj_filial, nm_cliente, operacao, apontamento
FROM {sql.classify_rows(sql.SHIPMENTS)}
"""

BILLING_LABEL_ROLLUP = f"""
SELECT CAST(grouping(month) + grouping(operacao) + grouping(apontamento) AS INT) AS level,
       month, operacao, apontamento, count(*) AS shipments, {sql.total("vr_receber")} AS amount
FROM {sql.classify_rows(sql.SHIPMENTS)} WHERE {sql.IS_BILLABLE} AND day IS NOT NULL
GROUP BY ROLLUP (month, operacao, apontamento)
"""

RULE_GAPS = f"""
SELECT nr_cnpj_filial, nm_cliente, count(*) AS shipments, {sql.total("vr_receber")} AS amount,
       EXISTS (FROM {sql.lookup_table("regra")} r WHERE r.nm_cliente = s.nm_cliente) AS ruled_elsewhere
FROM {sql.SHIPMENTS} s
WHERE {sql.IS_BILLABLE} AND NOT EXISTS (
    FROM {sql.lookup_table("regra")} r WHERE r.nr_cnpj = s.nr_cnpj_filial AND r.nm_cliente = s.nm_cliente
)
GROUP BY nr_cnpj_filial, nm_cliente
"""
