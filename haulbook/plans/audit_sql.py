"""DuckDB reference query for the audited report."""

from haulbook.plans import sql_fragments as sql
from haulbook.plans.report_sql import BILLING_REPORT

REPORT_TO_AUDIT = f"""
SELECT * EXCLUDE (status, tracker_plate) FROM {sql.checked(sql.classify_rows(f"({BILLING_REPORT})"))}
"""
