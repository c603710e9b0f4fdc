"""Schemas of the carrier's source tables, and the views over them that the jobs use."""

from __future__ import annotations

from collections.abc import Callable
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import BILLABLE_STATUSES
from haulbook.functions.dates import truncate_to_day
from haulbook.functions.text import contains_ignoring_case
from haulbook.operators.joins import join_children
from haulbook.operators.keys import KeySet

SCHEMAS = {
    "processo": (
        "id bigint, dt_processo timestamp_ntz, tp_situacao string, filial_id bigint,"
        " config_id bigint, tipo_negocio_id bigint, pessoa_cliente_id bigint, cte_id bigint,"
        " finreceber_id bigint, vr_receber decimal(15,2), dc_observacao string"
    ),
    "processo_rodoviario": (
        "processo_id bigint, equipamento_tracao_nr_equipamento string, vr_total decimal(15,2)"
    ),
    "processo_comp_valor_c": "processo_id bigint, comp_valor_id int, vl_comp decimal(15,2)",
    "cte": "id bigint, nr_cte bigint, filial_id bigint",
    "pessoa": "id bigint, nm_fantasia string, nr_cnpj_cpf string",
    "view_equipamento": "id bigint, nr_equipamento string",
    "equipamento_negocio": (
        "equipamento_id bigint, tipo_negocio_id bigint, dt_inicio date, dt_final date"
    ),
    "finreceber_parcela": "id bigint, finreceber_id bigint",
    "fatura_receber_parcela": "faturareceber_id bigint, finreceber_parcela_id bigint",
    "cadastro": (
        "id bigint, tabela string, nr_cnpj string, nm_negocio string, nm_cliente string,"
        " operacao string, prefixos array<string>, sufixo string"
    ),
    "grid_viagem": "linha bigint, id string, placa string, dt_registro timestamp_ntz",
    "pasta_arquivo": "pasta string, nome string, modificado_em timestamp_ntz, conteudo binary",
}

# Join key of each large table that reports join to shipments, directly or indirectly.
TABLE_KEYS = {
    "processo_rodoviario": "processo_id",
    "processo_comp_valor_c": "processo_id",
    "cte": "id",
    "finreceber_parcela": "finreceber_id",
    "fatura_receber_parcela": "finreceber_parcela_id",
}

# Small lookup tables. A database stores them separately; a Parquet export unions them in ``cadastro``.
LOOKUP_SCHEMAS = {
    "filial": "id bigint, nr_cnpj string",
    "config_processo": "id bigint",
    "tipo_negocio": "id bigint, nm_negocio string",
    "regra": (
        "id bigint, nr_cnpj string, nm_cliente string, operacao string, prefixos array<string>,"
        " sufixo string"
    ),
}


def is_billable() -> Column:
    """Return whether a shipment's status is billable, or null if the status is null."""
    return F.col("tp_situacao").isin(*BILLABLE_STATUSES)


class Tables:
    """Lazy views of the source tables, with join keys named consistently across tables.

    ``read_table`` returns a table by its name in :data:`SCHEMAS` or :data:`LOOKUP_SCHEMAS`, so
    ``Tables(spark.table)`` works on a catalog that holds them.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.read = read_table

    @classmethod
    def of(cls, **dfs: DataFrame) -> Tables:
        """Create an instance from batch or streaming DataFrames, keyed by table name."""
        return cls(dfs.__getitem__)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden, such as ``processo=batch_df``."""
        return Tables(
            lambda name: overrides[name] if name in overrides else self.read(name)
        )

    def rows_with(self, name: str, keys: KeySet) -> DataFrame:
        """Return the rows of a table in :data:`TABLE_KEYS` whose join key is in ``keys``."""
        return keys.select(self.read(name), TABLE_KEYS[name])

    @property
    def shipments(self) -> DataFrame:
        """Shipments, keyed by ``processo_id``, with their calendar ``day``."""
        return self._keyed("processo", "processo_id").withColumn(
            "day", truncate_to_day("dt_processo")
        )

    @property
    def billable(self) -> DataFrame:
        """Shipments with a billable status."""
        return self.shipments.filter(is_billable())

    @property
    def dated_billable(self) -> DataFrame:
        """Billable shipments with a non-null date."""
        return self.billable.filter(F.col("dt_processo").isNotNull())

    @property
    def legs(self) -> DataFrame:
        """Road legs, with the raw license plate in ``equipamento_tracao``."""
        legs_df = self.read("processo_rodoviario")
        return legs_df.withColumnRenamed(
            "equipamento_tracao_nr_equipamento", "equipamento_tracao"
        )

    def shipment_legs(
        self, enrich: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Left join shipments to legs; a shipment without legs gets one row with null leg columns.

        ``enrich`` adds columns that depend only on the shipment. It may be applied before or
        after the join, so it must preserve all rows and pass through unknown columns.
        """
        return join_children(enrich(self.shipments), self.legs, "processo_id")

    @property
    def charges(self) -> DataFrame:
        """Charge lines for all charge codes."""
        return self.read("processo_comp_valor_c")

    @property
    def waybills(self) -> DataFrame:
        """Electronic waybills, keyed by ``cte_id``."""
        return self._keyed("cte", "cte_id")

    @property
    def customers(self) -> DataFrame:
        """Customers, keyed by ``pessoa_cliente_id``."""
        return self._keyed("pessoa", "pessoa_cliente_id")

    def customers_named(self, substring: str) -> DataFrame:
        """Return the customers whose trade name contains ``substring``, ignoring case."""
        return self.customers.filter(contains_ignoring_case("nm_fantasia", substring))

    @property
    def vehicles(self) -> DataFrame:
        """Vehicles, keyed by ``equipamento_id``, with their plate in ``equipamento_tracao``."""
        vehicles_df = self._keyed("view_equipamento", "equipamento_id")
        return vehicles_df.withColumnRenamed("nr_equipamento", "equipamento_tracao")

    @property
    def assignments(self) -> DataFrame:
        """Assignments of vehicles to business lines, with their validity periods."""
        return self.read("equipamento_negocio")

    @property
    def instalments(self) -> DataFrame:
        """Instalments of receivables, keyed by ``finreceber_parcela_id``."""
        return self._keyed("finreceber_parcela", "finreceber_parcela_id")

    @property
    def invoice_links(self) -> DataFrame:
        """Links from invoices (``fatura_id``) to instalments."""
        links_df = self.read("fatura_receber_parcela")
        return links_df.withColumnRenamed("faturareceber_id", "fatura_id")

    @property
    def branches(self) -> DataFrame:
        """Branches, keyed by ``filial_id``."""
        return self._keyed("filial", "filial_id")

    @property
    def configurations(self) -> DataFrame:
        """Shipment configurations, keyed by ``config_id``."""
        return self._keyed("config_processo", "config_id")

    @property
    def business_lines(self) -> DataFrame:
        """Business lines, keyed by ``tipo_negocio_id``."""
        return self._keyed("tipo_negocio", "tipo_negocio_id")

    @property
    def rules(self) -> DataFrame:
        """Audit rules."""
        return self.read("regra")

    @property
    def tracker(self) -> DataFrame:
        """The trip tracker's export."""
        return self.read("grid_viagem")

    @property
    def files(self) -> DataFrame:
        """Files in the billing desk's folders, with their binary content."""
        return self.read("pasta_arquivo")

    def _keyed(self, name: str, key: str) -> DataFrame:
        return self.read(name).withColumnRenamed("id", key)


Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a folder with one ``<table>.parquet`` per table, or return a :class:`Tables` unchanged."""
    if isinstance(source, Tables):
        return source

    def read_table(name: str) -> DataFrame:
        if name in LOOKUP_SCHEMAS:
            reader = spark.read.schema(f"tabela string, {LOOKUP_SCHEMAS[name]}")
            lookups_df = reader.parquet(f"{source}/cadastro.parquet")
            return lookups_df.filter(F.col("tabela") == name).drop("tabela")
        return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")

    return Tables(read_table)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read audit rules from a file containing a JSON array, failing on malformed input."""
    return spark.read.json(
        path, LOOKUP_SCHEMAS["regra"], multiLine=True, mode="FAILFAST"
    )
