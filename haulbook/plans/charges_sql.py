"""DuckDB reference queries for the charge analyses."""

from haulbook.plans import sql_fragments as sql

_CHARGE_JOINS = sql.render_per_charge(
    "LEFT JOIN (SELECT processo_id, vl_comp AS {name} FROM processo_comp_valor_c"
    " WHERE comp_valor_id = {code}) USING (processo_id)",
    "\n",
)
CHARGE_SUMS = sql.render_per_charge(
    sql.total("vl_comp", "comp_valor_id = {code}") + " AS {name}"
)
CHARGE_TOTALS = (
    f"(SELECT processo_id, {CHARGE_SUMS} FROM processo_comp_valor_c GROUP BY ALL)"
)

CHARGES_WIDEN = (
    f"SELECT * FROM (SELECT id AS processo_id FROM processo) {_CHARGE_JOINS}"
)

LEG_CHARGE_PRORATION = f"""
SELECT processo_id, equipamento_tracao, vr_total, comp_valor_id, vl_comp,
       {sql.share("vl_comp", "vr_total", "vr_receber", 9)} AS share,
       {sql.format_money("share")} AS share_text
FROM {sql.LEGS} JOIN processo_comp_valor_c USING (processo_id) JOIN processo ON id = processo_id
WHERE {sql.IS_REPORTED_CHARGE}
"""

PRORATION_BALANCE = f"""
WITH sums AS (
    SELECT id AS processo_id, vr_receber,
           (SELECT count(*) FROM processo_rodoviario l WHERE l.processo_id = id) AS legs,
           (SELECT {sql.total("vr_total")} FROM processo_rodoviario l WHERE l.processo_id = id)
               AS legs_total,
           (SELECT {sql.total("vl_comp", sql.IS_REPORTED_CHARGE)} FROM processo_comp_valor_c c
            WHERE c.processo_id = id) AS charges_total
    FROM processo WHERE {sql.IS_BILLABLE}
)
SELECT processo_id, legs_total, charges_total,
       CAST({sql.share("charges_total", "legs_total", "vr_receber", 2)} AS DECIMAL(25, 2))
           AS allocated,
       CAST(charges_total - allocated AS DECIMAL(25, 2)) AS unallocated,
       CASE WHEN legs = 0 THEN 'no_legs' WHEN vr_receber IS NULL THEN 'no_receivable'
            WHEN vr_receber = 0 THEN 'zero_receivable' WHEN legs_total = vr_receber THEN 'balanced'
            WHEN legs_total < vr_receber THEN 'under' ELSE 'over' END AS verdict
FROM sums
"""

REPEATED_CHARGE_FANOUT = f"""
WITH codes AS (
    SELECT processo_id, comp_valor_id, count(*) AS n, count(DISTINCT [vl_comp]) AS amounts
    FROM processo_comp_valor_c JOIN processo ON id = processo_id
    WHERE {sql.IS_REPORTED_CHARGE} GROUP BY ALL
)
SELECT processo_id,
       string_agg(comp_valor_id, ',' ORDER BY comp_valor_id) FILTER (n > 1) AS repeated_codes,
       CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n - amounts) AS BIGINT) AS equal_lines,
       CAST(product(amounts) AS BIGINT) AS combinations
FROM codes GROUP BY ALL HAVING max(n) > 1
"""

MERGED_LEG_VALUE = f"""
SELECT processo_id, equipamento_tracao, vr_total, count(*) AS copies,
       CAST(coalesce(sum(vr_total) - vr_total, 0) AS DECIMAL(25, 2)) AS hidden_value
FROM {sql.LEGS} JOIN processo ON id = processo_id WHERE {sql.IS_BILLABLE}
GROUP BY processo_id, equipamento_tracao, vr_total HAVING copies > 1
"""

CHARGE_OUTLIERS = f"""
WITH amounts AS (
    SELECT processo_id, comp_valor_id, pessoa_cliente_id, {sql.total("vl_comp")} AS amount
    FROM processo_comp_valor_c JOIN processo ON id = processo_id
    WHERE {sql.IS_BILLABLE} GROUP BY ALL HAVING amount > 0
), medians AS (
    SELECT comp_valor_id, pessoa_cliente_id,
           list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median, count(*) AS group_size
    FROM amounts GROUP BY ALL
)
SELECT * FROM amounts JOIN medians USING (comp_valor_id, pessoa_cliente_id)
WHERE group_size >= 20 AND amount > 10 * median
"""

BUSINESS_LINE_CHARGES = f"""
WITH chosen AS (
    SELECT equipamento_tracao, day,
           first(vehicle_line_id ORDER BY dt_inicio DESC, vehicle_line_id)
               FILTER (vehicle_line_id IS NOT NULL) AS vehicle_line_id
    FROM {sql.LEG_LINES} GROUP BY ALL
), legs AS (
    SELECT *, tipo_negocio_id AS shipment_line_id
    FROM {sql.SHIPMENTS} JOIN {sql.LEGS} USING (processo_id)
    LEFT JOIN {CHARGE_TOTALS} USING (processo_id) LEFT JOIN chosen USING (equipamento_tracao, day)
    WHERE {sql.IS_BILLABLE} AND day IS NOT NULL
)
SELECT month, vehicle_line_id, shipment_line_id, count(*) AS legs,
       {sql.render_per_charge(sql.total(sql.share("{name}", "vr_total", "vr_receber", 2)) + " AS {name}")}
FROM legs GROUP BY ALL
"""
