"""DuckDB reference queries that compute exact values for the approximate aggregations."""

from haulbook.plans import sql_fragments as sql

DISTINCT_TRIPS_PLATES = f"""
SELECT filial_id, month, count(DISTINCT processo_id) AS shipments, count(DISTINCT viagem) AS trips,
       count(DISTINCT plate) FILTER (plate NOT IN ('', 'NAN')) AS plates
FROM {sql.SHIPMENT_LEGS} WHERE {sql.IS_BILLABLE} AND day IS NOT NULL AND filial_id IS NOT NULL
GROUP BY ROLLUP (filial_id, month)
"""

SORTED_CHARGE_AMOUNTS = f"""
SELECT tipo_negocio_id, comp_valor_id, list(vl_comp ORDER BY vl_comp) AS amounts
FROM processo_comp_valor_c JOIN processo ON id = processo_id
WHERE {sql.IS_BILLABLE} AND comp_valor_id IS NOT NULL AND vl_comp IS NOT NULL GROUP BY ALL
"""

APPROX_FREQUENT_PLATES = f"""
SELECT plate, count(*) AS legs FROM {sql.LEGS} WHERE plate <> '' GROUP BY plate
QUALIFY legs >= 0.0045 * sum(legs) OVER ()
"""
