"""DuckDB reference query for the monthly close."""

from haulbook.plans import sql_fragments as sql
from haulbook.plans.report_sql import candidate_rows_sql, typed_rows_sql

MONTHLY_CLOSE_ALL_CUSTOMERS = f"""
SELECT {sql.MONTH} AS month, * FROM {typed_rows_sql(candidate_rows_sql("day IS NOT NULL"))}
"""
