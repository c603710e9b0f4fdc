"""DuckDB reference query for identifying report and tracker workbooks."""

from haulbook.plans import sql_fragments as sql

WORKBOOK_FILES = f"""
SELECT pasta, nome, modificado_em, if({sql.IS_REPORT_FILE}, 'report', 'tracker') AS kind
FROM pasta_arquivo WHERE {sql.IS_REPORT_FILE} OR {sql.IS_TRACKER_FILE}
"""
