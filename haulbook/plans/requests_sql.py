"""DuckDB reference query that computes the outcome of each standing request independently."""

from haulbook.plans import sql_fragments as sql
from haulbook.plans.report_sql import (
    candidate_rows_sql,
    selection_predicate,
    typed_rows_sql,
)
from haulbook.plans.requests import STANDING_REQUESTS


def _request_outcome_sql(
    request_number: int, customer: str, start: str, end: str
) -> str:
    start_date = sql.day_first(f"'{start}'")
    end_date = sql.day_first(f"'{end}'")
    customer_filter = f"contains(lower(nm_fantasia), lower('{customer}'))"
    condition = f"day BETWEEN {start_date} AND {end_date} AND {customer_filter}"
    return f"""
    SELECT {request_number} AS request,
           CASE WHEN {start_date} IS NULL OR {end_date} IS NULL THEN 'bad_date'
                WHEN count(*) = 0 THEN 'empty' ELSE 'written' END AS outcome,
           if(count(*) > 0, replace('CONSULTA_EMISSAO_{start}_a_{end}.xlsx', '/', '-'), NULL)
               AS nome,
           (SELECT count(*) FROM {sql.SHIPMENTS} WHERE {selection_predicate(condition)}) AS shipments,
           count(*) AS row_count, count(viagem) AS with_trip, count({sql.DATE_MARKER}) AS with_marker
    FROM {typed_rows_sql(candidate_rows_sql(condition))}
    """


REPORT_REQUEST_BATCH = "UNION ALL".join(
    _request_outcome_sql(request_number, *request)
    for request_number, request in enumerate(STANDING_REQUESTS, 1)
)
