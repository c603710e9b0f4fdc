"""Shared lookups that enrich shipments with customer, waybill, invoice, trip and business line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.identifiers import clean_plate, is_plate_present
from haulbook.functions.notes import trip_number
from haulbook.functions.text import customer_label
from haulbook.operators.intervals import fill_gaps, merge_periods
from haulbook.operators.joins import lookup, semi_join, is_auto_broadcastable
from haulbook.operators.keys import KeySet, build_key_sets
from haulbook.operators.rows import with_pushdown_barrier
from haulbook.session import materialize
from haulbook.sources.tables import Tables


def build_join_key_sets(
    tables: Tables, shipments: DataFrame, scratch_dir: str | None = None
) -> tuple[dict[str, KeySet], DataFrame]:
    """Build the set of join keys that links each large table to the materialized ``shipments``.

    Also returns the shipments' instalments, which are materialized to find the invoice link keys.
    """
    key_columns = "processo_id", "cte_id", "finreceber_id"
    shipment_keys, waybill_keys, receivable_keys = build_key_sets(
        shipments, *key_columns, folder=scratch_dir
    )
    instalments = materialize(
        tables.rows_with("finreceber_parcela", receivable_keys), scratch_dir
    )
    [instalment_keys] = build_key_sets(instalments, "id", folder=scratch_dir)
    keys_by_table = {
        "processo_rodoviario": shipment_keys,
        "processo_comp_valor_c": shipment_keys,
        "cte": waybill_keys,
        "finreceber_parcela": receivable_keys,
        "fatura_receber_parcela": instalment_keys,
    }
    return keys_by_table, instalments


def prune_tables_to_shipments(
    tables: Tables, shipments: DataFrame, scratch_dir: str | None = None
) -> Tables:
    """Prune the tables to the rows related to the materialized ``shipments``, before any shuffle.

    Keys increase over time, so key ranges let a monthly report or a micro-batch skip most files.
    Each scan is then filtered by key, using a broadcast, bitmap or Bloom filter, or per bucket.
    """
    keys_by_table, instalments = build_join_key_sets(tables, shipments, scratch_dir)
    del keys_by_table["finreceber_parcela"]
    pruned = {
        name: tables.rows_with(name, keys) for name, keys in keys_by_table.items()
    }
    pruned["finreceber_parcela"] = instalments

    def filter_fleet_table(name: str, column: str, keys_df: DataFrame) -> DataFrame:
        return semi_join(tables.read(name), keys_df.toDF(column), column)

    plates = (
        pruned["processo_rodoviario"]
        .select("equipamento_tracao_nr_equipamento")
        .distinct()
    )
    vehicles = materialize(
        filter_fleet_table("view_equipamento", "nr_equipamento", plates), scratch_dir
    )
    assignments = filter_fleet_table(
        "equipamento_negocio", "equipamento_id", vehicles.select("id")
    )
    return tables.replacing(
        **pruned, view_equipamento=vehicles, equipamento_negocio=assignments
    )


def get_customer_labels(tables: Tables, name_fragment: str | None = None) -> DataFrame:
    """Return ``pessoa_cliente_id`` and ``nm_cliente`` per customer, optionally filtered by name."""
    customers = (
        tables.customers
        if name_fragment is None
        else tables.customers_named(name_fragment)
    )
    label = customer_label("nm_fantasia", "nr_cnpj_cpf")
    return customers.select("pessoa_cliente_id", label.alias("nm_cliente"))


def with_customer_label(shipments: DataFrame, tables: Tables) -> DataFrame:
    """Add ``nm_cliente``, null if the customer is unknown."""
    return lookup(
        shipments,
        get_customer_labels(tables),
        "pessoa_cliente_id",
        spread_by="processo_id",
    )


def filter_by_customer_name(
    shipments: DataFrame,
    tables: Tables,
    name_fragment: str,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Keep the shipments whose customer name matches ``name_fragment`` and add ``nm_cliente``.

    The matching customers are materialized first, so Spark knows their size when it plans the
    join and need not shuffle every shipment to find out. If they are too large to broadcast, a
    Bloom filter drops other customers' shipments before the shuffle.
    """
    customers = materialize(get_customer_labels(tables, name_fragment), scratch_dir)
    if not is_auto_broadcastable(customers):
        [customer_keys] = build_key_sets(
            customers, "pessoa_cliente_id", folder=scratch_dir
        )
        shipments = customer_keys.screen(shipments, "pessoa_cliente_id")
    return lookup(shipments, customers, "pessoa_cliente_id", "inner")


def filter_valid_parents(shipments: DataFrame, tables: Tables) -> DataFrame:
    """Keep the shipments whose branch and configuration exist."""
    with_valid_branch = lookup(shipments, tables.branches, "filial_id", "left_semi")
    return lookup(with_valid_branch, tables.configurations, "config_id", "left_semi")


def with_waybill(shipments: DataFrame, tables: Tables) -> DataFrame:
    """Add ``nr_cte`` and ``nr_cnpj_filial``, the tax id of the branch that issued the waybill."""
    waybills = lookup(tables.waybills, tables.branches, "filial_id").select(
        "cte_id", "nr_cte", F.col("nr_cnpj").alias("nr_cnpj_filial")
    )
    return lookup(shipments, waybills, "cte_id", spread_by="processo_id")


def with_business_line_name(
    df: DataFrame, tables: Tables, output_column: str
) -> DataFrame:
    """Replace ``tipo_negocio_id`` with the business line's name, in ``output_column``."""
    business_lines = tables.business_lines.withColumnRenamed(
        "nm_negocio", output_column
    )
    return lookup(df, business_lines, "tipo_negocio_id").drop("tipo_negocio_id")


def with_trip(shipments: DataFrame) -> DataFrame:
    """Add ``viagem``, the trip number extracted from the note."""
    return shipments.withColumn("viagem", trip_number("dc_observacao"))


def with_trip_key(shipments: DataFrame) -> DataFrame:
    """Add ``viagem`` and ``trip_key``, its string form used as the join key for the tracker."""
    return with_trip(shipments).withColumn("trip_key", F.col("viagem").cast("string"))


def filter_shipments_with_trip(shipments: DataFrame) -> DataFrame:
    """Keep the shipments whose note has a trip number and add ``viagem`` and ``trip_key``."""
    parsed = with_pushdown_barrier(shipments, "viagem", trip_number("dc_observacao"))
    return parsed.dropna(subset="viagem").withColumn(
        "trip_key", F.col("viagem").cast("string")
    )


def get_leg_plates(tables: Tables) -> DataFrame:
    """Return ``processo_id`` and the cleaned ``plate`` of every leg that has a plate."""
    legs = with_pushdown_barrier(
        tables.legs, "plate", clean_plate("equipamento_tracao")
    )
    return legs.filter(is_plate_present("plate")).select("processo_id", "plate")


def get_invoice_receivable_links(tables: Tables) -> DataFrame:
    """Return ``fatura_id`` and ``finreceber_id`` for each link from an invoice to a receivable."""
    links = tables.invoice_links.filter(F.col("fatura_id").isNotNull())
    instalments = tables.instalments.filter(F.col("finreceber_id").isNotNull())
    joined = lookup(links, instalments, "finreceber_parcela_id", "inner")
    return joined.select("fatura_id", "finreceber_id")


def get_latest_invoices(tables: Tables) -> DataFrame:
    """Return the highest ``fatura_id`` for each invoiced receivable."""
    return (
        get_invoice_receivable_links(tables)
        .groupBy("finreceber_id")
        .agg(F.max("fatura_id").alias("fatura_id"))
    )


def with_latest_invoice(shipments: DataFrame, tables: Tables) -> DataFrame:
    """Add the latest ``fatura_id``, null if the shipment's receivable has no invoice."""
    return lookup(
        shipments, get_latest_invoices(tables), "finreceber_id", spread_by="processo_id"
    )


def get_plate_assignments(tables: Tables) -> DataFrame:
    """Return the assignments of registered vehicles, each with its vehicle's plate."""
    return lookup(tables.assignments, tables.vehicles, "equipamento_id", "inner")


def get_plate_business_line_periods(tables: Tables) -> DataFrame:
    """Return non-overlapping periods for each registered plate and ``nm_negocio``.

    ``nm_negocio`` is null while a vehicle has no assignment, so a plate that is registered twice
    can have both a business line and a null on the same date. A date matches at most one period
    per plate and business line, however many vehicles and assignments share the plate.
    """
    period_columns = "dt_inicio", "dt_final"
    assignments = with_business_line_name(tables.assignments, tables, "nm_negocio")
    gap_filled = fill_gaps(
        tables.vehicles, assignments, "equipamento_id", "nm_negocio", *period_columns
    )
    plate_periods = lookup(gap_filled, tables.vehicles, "equipamento_id", "inner")
    return merge_periods(
        plate_periods, ["equipamento_tracao", "nm_negocio"], *period_columns
    )
