"""DuckDB reference queries for the join cost analyses."""

from haulbook.operators.bloom import FILTER_BYTES
from haulbook.plans.controls import FOREIGN_KEYS
from haulbook.plans.controls_sql import SHIPMENT_SELECTION
from haulbook.plans.plates_sql import PLATE_RECONCILE
from haulbook.plans.report_sql import BILLING_REPORT


def _hot_keys_sql(link: str) -> str:
    table, column = link.split(".")
    return f"""(
        SELECT '{link}' AS link, CAST({column} AS VARCHAR) AS hot_value, count(*) AS row_count,
               CAST(sum(count(*)) OVER () AS BIGINT) AS link_rows
        FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} QUALIFY row_count * 200 >= link_rows
    )"""


def _filter_funnel_sql(table: str, column: str, key_table: str, key: str) -> str:
    return f"""(
        SELECT '{table}' AS source_table, count(*) AS row_count,
               count(*) FILTER ({column} BETWEEN (SELECT min({key}) FROM {key_table})
                                             AND (SELECT max({key}) FROM {key_table})) AS in_key_range,
               count(*) FILTER ({column} IN (SELECT {key} FROM {key_table})) AS needed,
               (SELECT max({key}) - min({key}) < least(64 * count({key}), {8 * FILTER_BYTES})
                FROM {key_table}) IS TRUE AS by_bitmap
        FROM {table}
    )"""


JOIN_KEY_HOTSPOTS = " UNION ALL ".join(map(_hot_keys_sql, FOREIGN_KEYS))

# Covers only the filter funnel columns that do not depend on a hash function.
REPORT_ROWS_NEEDED = f"""
WITH chosen AS (
    FROM processo
    WHERE id IN (SELECT processo_id FROM ({SHIPMENT_SELECTION}) WHERE verdict = 'kept')
), due AS (FROM finreceber_parcela SEMI JOIN chosen USING (finreceber_id))
{_filter_funnel_sql("processo_rodoviario", "processo_id", "chosen", "id")}
UNION ALL {_filter_funnel_sql("processo_comp_valor_c", "processo_id", "chosen", "id")}
UNION ALL {_filter_funnel_sql("cte", "id", "chosen", "cte_id")}
UNION ALL {_filter_funnel_sql("finreceber_parcela", "finreceber_id", "chosen", "finreceber_id")}
UNION ALL {_filter_funnel_sql("fatura_receber_parcela", "finreceber_parcela_id", "due", "id")}
"""

BUCKETED_PLATE_CHECK = PLATE_RECONCILE

BUCKETED_BILLING_REPORT = BILLING_REPORT
