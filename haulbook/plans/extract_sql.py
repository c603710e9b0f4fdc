"""DuckDB reference query for the source data extract of a single report."""

from haulbook.plans import sql_fragments as sql
from haulbook.plans.report_sql import selection_predicate

_REQUEST_FILTER = (
    "day BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"
    " AND contains(lower(nm_fantasia), 'trelvano')"
)

REPORT_SOURCE_EXTRACT = f"""
WITH chosen AS (SELECT * FROM {sql.SHIPMENTS} WHERE {selection_predicate(_REQUEST_FILTER)}),
legs AS (SELECT * FROM {sql.LEGS} JOIN chosen USING (processo_id)),
due AS (SELECT id FROM finreceber_parcela SEMI JOIN chosen USING (finreceber_id)),
extracted(source_table, key_value) AS (
    SELECT 'processo', id FROM chosen
    UNION ALL SELECT 'processo_rodoviario', processo_id FROM legs
    UNION ALL SELECT 'processo_comp_valor_c', processo_id FROM processo_comp_valor_c
    WHERE {sql.IS_REPORTED_CHARGE} AND processo_id IN (SELECT id FROM chosen)
    UNION ALL SELECT 'pessoa', id FROM pessoa WHERE id IN (SELECT pessoa_cliente_id FROM chosen)
    UNION ALL SELECT 'cte', id FROM cte WHERE id IN (SELECT cte_id FROM chosen)
    UNION ALL SELECT 'finreceber_parcela', id FROM due
    UNION ALL SELECT 'fatura_receber_parcela', finreceber_parcela_id FROM fatura_receber_parcela
    WHERE finreceber_parcela_id IN (SELECT id FROM due)
    UNION ALL SELECT 'view_equipamento', id FROM view_equipamento
    WHERE nr_equipamento IN (SELECT equipamento_tracao FROM legs)
    UNION ALL SELECT 'equipamento_negocio', equipamento_id FROM equipamento_negocio a WHERE EXISTS (
        FROM view_equipamento v JOIN legs ON equipamento_tracao = nr_equipamento
        WHERE v.id = a.equipamento_id AND {sql.ASSIGNMENT_COVERS_DAY}
    )
    UNION ALL SELECT 'cadastro', id FROM cadastro
)
SELECT source_table, key_value, count(*) AS row_count FROM extracted GROUP BY ALL
"""
