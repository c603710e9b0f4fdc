"""Combine shipment audit findings into one ranked worklist per branch."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import UNDEFINED
from haulbook.operators.joins import lookup, semi_join
from haulbook.operators.rows import count_where, union_by_name
from haulbook.operators.rules import RULE_KEY, deduplicate_rules
from haulbook.plans.charges import charge_outliers, proration_balance
from haulbook.plans.labels import billing_label_classify
from haulbook.plans.lookups import with_latest_invoice
from haulbook.plans.plates import plate_reconcile
from haulbook.plans.trips import trips_billed_twice
from haulbook.session import generate_work_path
from haulbook.sources.tables import Source, Tables, is_billable, open_tables
from haulbook.sources.volumes import write_volumes

log = logging.getLogger(__name__)

WORKLIST_PREFIX = "WORKLIST-"

# Finding types, in the order they are listed in a worklist.
PLATE_FINDINGS = ("mismatch", "trip_not_tracked", "no_plate", "no_trip")
FINDINGS = (*PLATE_FINDINGS, "no_label", "unbalanced", "billed_twice", "charge_outlier")

_WORKLIST_COLUMNS = (
    "processo_id",
    "filial_id",
    "place",
    "findings",
    "vr_receber",
    "fatura_id",
)


class Worklists(NamedTuple):
    """The rows of all worklists and the shipment count per finding type."""

    rows: DataFrame
    counts: dict[str, int]


def shipment_findings(tables: Tables) -> DataFrame:
    """Return the plate, label and amount ``findings`` of each billable shipment that has any."""
    billable_df = tables.read("processo").filter(is_billable())
    spark = billable_df.sparkSession
    tables = tables.replacing(processo=billable_df)
    unlabelled_df = billing_label_classify(spark, tables).filter(
        F.col("apontamento") == UNDEFINED
    )
    dfs_by_finding = {
        "no_label": semi_join(
            unlabelled_df, deduplicate_rules(tables.rules), *RULE_KEY
        ),
        "unbalanced": proration_balance(spark, tables).filter(
            F.col("verdict") != "balanced"
        ),
        "billed_twice": trips_billed_twice(spark, tables),
        "charge_outlier": charge_outliers(spark, tables),
    }
    plate_findings_df = plate_reconcile(spark, tables).filter(
        F.col("status").isin(*PLATE_FINDINGS)
    )
    findings_df = union_by_name(
        plate_findings_df.select("processo_id", F.col("status").alias("finding")),
        *[
            df.select("processo_id", F.lit(name).alias("finding"))
            for name, df in dfs_by_finding.items()
        ],
    )
    flags = [F.when(F.bool_or(F.col("finding") == name), name) for name in FINDINGS]
    return findings_df.groupBy("processo_id").agg(
        F.array_compact(F.array(*flags)).alias("findings")
    )


def write_worklists(tables: Tables, output_folder: str) -> Worklists:
    """Write each branch's full worklist to a workbook, sorted by descending absolute amount.

    All existing worklist workbooks are replaced, including those of branches with no findings now.
    """
    shipments_df = lookup(
        tables.billable, shipment_findings(tables), "processo_id", "inner"
    )
    branch = F.coalesce(F.col("filial_id").cast("string"), F.lit("none"))
    worklist_df = with_latest_invoice(shipments_df, tables).select(
        *[name for name in _WORKLIST_COLUMNS if name != "place"],
        F.array_join("findings", ", ").alias("spelled"),
        F.concat(F.lit(WORKLIST_PREFIX), branch).alias("workbook"),
    )
    header = {
        "spelled" if name == "findings" else name: name for name in _WORKLIST_COLUMNS
    }
    sort_order = [F.abs("vr_receber").desc_nulls_last(), "processo_id"]
    written_df = write_volumes(
        worklist_df, output_folder, header, sort_order, [WORKLIST_PREFIX]
    )
    finding_conditions = {name: F.array_contains("findings", name) for name in FINDINGS}
    counts = written_df.agg(*count_where(**finding_conditions)).first().asDict()
    log.info("wrote worklists to %s: %s", output_folder, counts)
    return Worklists(written_df.select(*_WORKLIST_COLUMNS), counts)


def audit_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Write the worklists to a new working directory and return their rows."""
    return write_worklists(
        open_tables(spark, source), generate_work_path(spark, "worklists")
    ).rows
