"""Data quality checks on the sources: report exclusions, referential integrity, audit samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import CHARGE_COLUMNS
from haulbook.functions.dates import in_period, truncate_to_month
from haulbook.functions.money import TOTAL_TYPE, total
from haulbook.operators.charges import charge_totals
from haulbook.operators.joins import lookup
from haulbook.operators.ordered import with_preceding_aggregates
from haulbook.operators.rows import union_by_name
from haulbook.plans.lookups import get_customer_labels
from haulbook.plans.report import (
    DEFAULT_REQUEST,
    ReportRequest,
    report_tasks,
    select_shipments,
    build_typed_report,
)
from haulbook.session import materialize
from haulbook.sources.tables import Source, is_billable, open_tables

# Foreign keys that the report joins on, as referencing column -> referenced column.
FOREIGN_KEYS = {
    "processo.filial_id": "filial.id",
    "processo.config_id": "config_processo.id",
    "processo.tipo_negocio_id": "tipo_negocio.id",
    "processo.pessoa_cliente_id": "pessoa.id",
    "processo.cte_id": "cte.id",
    "processo.finreceber_id": "finreceber_parcela.finreceber_id",
    "processo_rodoviario.processo_id": "processo.id",
    "processo_rodoviario.equipamento_tracao_nr_equipamento": "view_equipamento.nr_equipamento",
    "processo_comp_valor_c.processo_id": "processo.id",
    "cte.filial_id": "filial.id",
    "equipamento_negocio.equipamento_id": "view_equipamento.id",
    "equipamento_negocio.tipo_negocio_id": "tipo_negocio.id",
    "fatura_receber_parcela.finreceber_parcela_id": "finreceber_parcela.id",
}


def shipment_selection(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Label each shipment ``kept`` if the report includes it, or with the first filter it fails."""
    tables = open_tables(spark, source)
    return with_selection_verdict(tables.shipments, tables, request).select(
        "processo_id", "day", "verdict"
    )


def with_selection_verdict(
    shipments: DataFrame, tables: Tables, request: ReportRequest
) -> DataFrame:
    """Add the ``verdict`` column described in :func:`shipment_selection`."""
    input_columns = shipments.columns
    conditions = {"status": is_billable(), "period": in_period("day", request.period)}
    for name, join_key, lookup_df in (
        ("branch", "filial_id", tables.branches),
        ("config", "config_id", tables.configurations),
        (
            "customer",
            "pessoa_cliente_id",
            get_customer_labels(tables, request.customer),
        ),
    ):
        match_flags = lookup_df.select(join_key, F.lit(True).alias(name))
        shipments = lookup(shipments, match_flags, join_key, spread_by="processo_id")
        conditions[name] = F.col(name)
    failures = [
        F.when(~condition.eqNullSafe(True), name)
        for name, condition in conditions.items()
    ]
    verdict = F.coalesce(*failures, F.lit("kept"))
    return shipments.select(*input_columns, verdict.alias("verdict"))


def reference_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned references for each entry in :data:`FOREIGN_KEYS`.

    Such references silently drop report rows or leave their fields blank.

    Each table is scanned once. Referencing and referenced values are unioned and matched in one
    aggregation instead of a join, so skewed keys are partially aggregated before the shuffle.
    """
    tables = open_tables(spark, source)
    key_structs_by_table: dict[str, list[Column]] = {}
    for index, key_pair in enumerate(FOREIGN_KEYS.items()):
        for ref_count, qualified_column in zip((1, 0), key_pair):
            table, column = qualified_column.split(".")
            value = F.col(column).cast("string").alias("value")
            key_struct = F.struct(
                F.lit(index).alias("number"), value, F.lit(ref_count).alias("uses")
            )
            key_structs_by_table.setdefault(table, []).append(key_struct)
    key_dfs = [
        tables.read(name).select(F.inline(F.array(*structs)))
        for name, structs in key_structs_by_table.items()
    ]
    value_counts = (
        union_by_name(*key_dfs)
        .groupBy("number", "value")
        .agg(F.sum("uses").alias("uses"), (F.min("uses") == 0).alias("exists"))
    )
    integrity_counts = value_counts.groupBy("number").agg(
        F.sum("uses").alias("row_count"),
        F.sum(F.when(F.isnull("value"), F.col("uses"))).alias("null_refs"),
        F.sum(F.when(F.isnotnull("value") & ~F.col("exists"), F.col("uses"))).alias(
            "orphans"
        ),
    )
    foreign_keys = spark.range(1).select(
        F.posexplode(F.lit(list(FOREIGN_KEYS))).alias("number", "link")
    )
    return (
        foreign_keys.join(integrity_counts, "number", "left").drop("number").fillna(0)
    )


def waybill_number_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps and duplicate numbers in each branch's waybill sequence."""
    number_counts = (
        open_tables(spark, source)
        .waybills.groupBy("filial_id", "nr_cte")
        .count()
        .dropna()
    )
    number = F.col("nr_cte")
    previous = F.col("previous")

    def build_finding(kind: str, first: Column, last: Column, size: Column) -> Column:
        return F.struct(
            first.alias("first_number"),
            last.alias("last_number"),
            F.lit(kind).alias("kind"),
            size.alias("size"),
        )

    gap = build_finding(
        "gap", previous + 1, number - 1, F.try_subtract(number - 1, previous)
    )
    findings = F.array(
        F.when(previous + 1 < number, gap),
        F.when(
            F.col("count") > 1, build_finding("repeat", number, number, F.col("count"))
        ),
    )
    with_previous = with_preceding_aggregates(
        number_counts, ["nr_cte"], ["filial_id"], maxima={"previous": "nr_cte"}
    )
    return with_previous.select("filial_id", F.inline(F.array_compact(findings)))


def audit_review_sample(
    spark: SparkSession, source: Source, interval: Decimal = Decimal("100000.00")
) -> DataFrame:
    """Draw a monetary-unit sample of billable shipments.

    Amounts are accumulated in shipment ID order, and a shipment is selected when it takes the
    running total to or past another multiple of ``interval``. Larger amounts are therefore more
    likely to be sampled.
    """
    billable = open_tables(spark, source).billable.filter(F.col("vr_receber") > 0)
    amounts = billable.select("processo_id", "vr_receber")

    def count_sampling_points(total_column: str) -> Column:
        return F.call_function("div", total_column, F.lit(interval))

    return (
        with_preceding_aggregates(
            amounts, ["processo_id"], sums={"before": "vr_receber"}
        )
        .withColumn(
            "running_total", (F.col("before") + F.col("vr_receber")).cast(TOTAL_TYPE)
        )
        .withColumn(
            "hits",
            count_sampling_points("running_total") - count_sampling_points("before"),
        )
        .filter(F.col("hits") > 0)
        .drop("before")
    )


def report_control_totals(
    spark: SparkSession, source: Source, request: ReportRequest = DEFAULT_REQUEST
) -> DataFrame:
    """Reconcile ``booked`` amounts with the report's totals per month and charge.

    Repeated charge codes and overlapping assignments inflate the report, while duplicate legs,
    duplicate charge lines and missing legs reduce it, so a customer who sums a column may not get
    the booked amount.
    """
    tables = open_tables(spark, source)
    shipments = select_shipments(tables, request.customer, request.period)

    def sum_charges_by_month(df: DataFrame, value_column: str) -> DataFrame:
        sums = [total(name).alias(name) for name in CHARGE_COLUMNS]
        monthly_totals = df.groupBy(
            truncate_to_month("dt_processo").alias("month")
        ).agg(*sums)
        return monthly_totals.unpivot(
            "month", list(CHARGE_COLUMNS), "charge", value_column
        )

    shipment_dates = shipments.select("processo_id", F.col("day").alias("dt_processo"))
    booked = shipment_dates.join(charge_totals(tables.charges), "processo_id")
    with report_tasks(shipments):
        return materialize(
            union_by_name(
                sum_charges_by_month(booked, "booked"),
                sum_charges_by_month(build_typed_report(tables, shipments), "reported"),
            )
            .groupBy("month", "charge")
            .agg(total("booked").alias("booked"), total("reported").alias("reported"))
            .withColumn(
                "excess", (F.col("reported") - F.col("booked")).cast(TOTAL_TYPE)
            )
        )


def duplicate_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers that share a tax ID, ignoring punctuation.

    Each row includes the lowest customer ID in its group. A company registered under two IDs gets
    two labels, and an audit rule covers only one of them.
    """
    normalized_tax_id = F.nullif(
        F.regexp_replace("nr_cnpj_cpf", "[^0-9]", ""), F.lit("")
    )
    customers = open_tables(spark, source).customers.withColumn(
        "tax_id", normalized_tax_id
    )
    duplicate_tax_ids = (
        customers.groupBy("tax_id")
        .agg(F.min("pessoa_cliente_id").alias("first_id"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    return lookup(customers, duplicate_tax_ids, "tax_id", "inner")
