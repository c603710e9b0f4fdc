"""DuckDB reference queries for the billing report."""

from haulbook.plans import sql_fragments as sql

_CHARGE_AMOUNT_JOINS = sql.render_per_charge(
    "LEFT JOIN (SELECT DISTINCT processo_id, vl_comp AS amount_{code} FROM processo_comp_valor_c"
    " WHERE comp_valor_id = {code}) USING (processo_id)",
    "\n",
)
_PRORATED_CHARGES = sql.render_per_charge(
    sql.share("amount_{code}", "vr_total", "vr_receber", 9) + " AS {name}"
)


def selection_predicate(condition: str) -> str:
    """Build a predicate for billable shipments that match ``condition`` and have valid parents."""
    return f"""{sql.IS_BILLABLE} AND {condition}
        AND filial_id IN (SELECT id FROM {sql.lookup_table("filial")})
        AND config_id IN (SELECT id FROM {sql.lookup_table("config_processo")})"""


def candidate_rows_sql(condition: str) -> str:
    """Select the sixteen source columns per distinct leg, business line and charge combination."""
    return f"""(
        SELECT day AS dt_processo, nr_cte, nm_negocio, nm_local_op, nm_cliente, equipamento_tracao,
               vr_total, {_PRORATED_CHARGES}, fatura_id, nr_cnpj_filial, dc_observacao
        FROM (
            SELECT DISTINCT * EXCLUDE (equipamento_id, vehicle_line_id, dt_inicio, dt_final)
            FROM {sql.LEG_LINES}
            WHERE {selection_predicate(condition)}
        )
        {_CHARGE_AMOUNT_JOINS}
    )"""


def typed_rows_sql(candidates: str) -> str:
    """Deduplicate the candidate rows and add the fields extracted from the note."""
    return f"""(
        SELECT *, {sql.TRIP} AS viagem, {sql.SERVICE_DAY} AS data_processo
        FROM (SELECT DISTINCT * FROM {candidates})
    )"""


DEFAULT_CANDIDATES = candidate_rows_sql(
    f"{sql.DEFAULT_PERIOD_FILTER} AND {sql.DEFAULT_CUSTOMER_FILTER}"
)

BILLING_REPORT = f"""
SELECT * REPLACE (
    strftime(dt_processo, '%d-%m-%Y') AS dt_processo,
    {", ".join(f"{sql.format_money(name)} AS {name}" for name in ("vr_total", *sql.CHARGE_CODES))}
)
FROM {typed_rows_sql(DEFAULT_CANDIDATES)}
"""

REPORT_RUN_COUNTS = f"""
SELECT count(*) AS row_count, count(viagem) AS with_trip, count({sql.DATE_MARKER}) AS with_marker
FROM {typed_rows_sql(DEFAULT_CANDIDATES)}
"""

REPORT_WORKBOOK_EXPORT = f"""
WITH placed AS (
    SELECT date_trunc('quarter', dt_processo) AS quarter, nr_cte,
           strftime(dt_processo, '%d-%m-%Y') AS printed,
           row_number() OVER (PARTITION BY quarter ORDER BY printed, nr_cte NULLS LAST) - 1 AS n
    FROM {typed_rows_sql(DEFAULT_CANDIDATES)}
)
SELECT strftime(quarter, '%d-%m-%Y_a_')
           || strftime(last_day(quarter + INTERVAL 2 MONTH), '%d-%m-%Y') AS period,
       CAST(n // 1048575 + 1 AS INT) AS volume, n % 1048575 + 2 AS linha,
       printed AS dt_processo, nr_cte
FROM placed
"""
