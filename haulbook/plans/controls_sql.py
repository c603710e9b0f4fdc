"""DuckDB reference queries for the data quality checks."""

from haulbook.plans import sql_fragments as sql
from haulbook.plans.controls import FOREIGN_KEYS
from haulbook.plans.report_sql import DEFAULT_CANDIDATES
from haulbook.sources.tables import LOOKUP_SCHEMAS


def _foreign_key_counts_sql(foreign_key: str, target: str) -> str:
    (table, column), (target_table, target_column) = foreign_key.split(
        "."
    ), target.split(".")
    target_relation = (
        sql.lookup_table(target_table)
        if target_table in LOOKUP_SCHEMAS
        else target_table
    )
    return f"""
        SELECT '{foreign_key}' AS link, count(*) AS row_count, count(*) - count({column}) AS null_refs,
               count({column}) - count(target) AS orphans
        FROM {table}
        LEFT JOIN (SELECT DISTINCT {target_column} AS target FROM {target_relation}) ON target = {column}
    """


SHIPMENT_SELECTION = f"""
SELECT processo_id, day,
       CASE WHEN ({sql.IS_BILLABLE}) IS NOT TRUE THEN 'status'
            WHEN ({sql.DEFAULT_PERIOD_FILTER}) IS NOT TRUE THEN 'period'
            WHEN (filial_id IN (SELECT id FROM {sql.lookup_table("filial")})) IS NOT TRUE THEN 'branch'
            WHEN (config_id IN (SELECT id FROM {sql.lookup_table("config_processo")})) IS NOT TRUE
                THEN 'config'
            WHEN ({sql.DEFAULT_CUSTOMER_FILTER}) IS NOT TRUE THEN 'customer'
            ELSE 'kept' END AS verdict
FROM {sql.SHIPMENTS}
"""

REFERENCE_INTEGRITY = "UNION ALL".join(
    _foreign_key_counts_sql(foreign_key, target)
    for foreign_key, target in FOREIGN_KEYS.items()
)

WAYBILL_NUMBER_BREAKS = """
WITH numbers AS (
    SELECT filial_id, nr_cte, count(*) AS waybills,
           lead(nr_cte) OVER (PARTITION BY filial_id ORDER BY nr_cte) AS next_used
    FROM cte WHERE filial_id IS NOT NULL AND nr_cte IS NOT NULL GROUP BY filial_id, nr_cte
)
SELECT filial_id, nr_cte + 1 AS first_number, next_used - 1 AS last_number, 'gap' AS kind,
       next_used - nr_cte - 1 AS size
FROM numbers WHERE next_used - nr_cte > 1
UNION ALL
SELECT filial_id, nr_cte, nr_cte, 'repeat', waybills FROM numbers WHERE waybills > 1
"""

AUDIT_REVIEW_SAMPLE = f"""
WITH totals AS (
    SELECT id AS processo_id, vr_receber,
           CAST(sum(vr_receber) OVER (ORDER BY id) AS DECIMAL(25, 2)) AS running_total
    FROM processo WHERE {sql.IS_BILLABLE} AND vr_receber > 0
)
SELECT *, CAST(floor(running_total) AS BIGINT) // 100000
          - CAST(floor(running_total - vr_receber) AS BIGINT) // 100000 AS hits
FROM totals WHERE hits > 0
"""

REPORT_CONTROL_TOTALS = f"""
WITH reported AS (
    SELECT {sql.MONTH} AS month, charge, {sql.total("amount")} AS reported
    FROM (SELECT DISTINCT * FROM {DEFAULT_CANDIDATES})
    UNPIVOT (amount FOR charge IN ({sql.render_per_charge("{name}")})) GROUP BY ALL
), booked AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, vl_comp,
           CASE comp_valor_id {sql.render_per_charge("WHEN {code} THEN '{name}'", " ")} END AS charge
    FROM ({SHIPMENT_SELECTION}) JOIN processo_comp_valor_c USING (processo_id)
    WHERE verdict = 'kept'
)
SELECT month, charge, {sql.total("vl_comp")} AS booked, reported,
       CAST(reported - {sql.total("vl_comp")} AS DECIMAL(25, 2)) AS excess
FROM reported LEFT JOIN booked USING (month, charge) GROUP BY month, charge, reported
"""

DUPLICATE_CUSTOMERS = """
SELECT id AS pessoa_cliente_id, nm_fantasia, nr_cnpj_cpf,
       regexp_replace(nr_cnpj_cpf, '[^0-9]', '', 'g') AS tax_id,
       min(id) OVER (PARTITION BY tax_id) AS first_id, count(*) OVER (PARTITION BY tax_id) AS ids
FROM pessoa WHERE tax_id <> '' QUALIFY ids > 1
"""
