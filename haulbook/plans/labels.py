"""Analyses of operations, billing labels and gaps in rule coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.dates import truncate_to_month
from haulbook.functions.money import total
from haulbook.operators.joins import lookup, anti_join
from haulbook.operators.rows import rollup_with_total
from haulbook.operators.rules import RULE_KEY, classify, deduplicate_rules
from haulbook.plans.lookups import with_customer_label, with_waybill
from haulbook.sources.tables import Source, Tables, open_tables


def with_rule_key(shipments: DataFrame, tables: Tables) -> DataFrame:
    """Add the join key for the rules: the waybill branch's tax id and the customer label."""
    return with_waybill(with_customer_label(shipments, tables), tables)


def billing_label_classify(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each shipment's operation and billing label from the rules and its note."""
    tables = open_tables(spark, source)
    labelled = classify(with_rule_key(tables.shipments, tables), tables.rules)
    return labelled.select("processo_id", *RULE_KEY, "operacao", "apontamento")


def billing_label_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up billed amounts by month, operation and label. Level 3 is the grand total."""
    tables = open_tables(spark, source)
    keys = ["month", "operacao", "apontamento"]
    base_totals = (
        classify(with_rule_key(tables.dated_billable, tables), tables.rules)
        .withColumn("month", truncate_to_month("day"))
        .groupBy(*keys)
        .agg(F.count("*").alias("shipments"), total("vr_receber").alias("amount"))
    )
    aggregations = F.zeroifnull(F.sum("shipments")).alias("shipments"), total(
        "amount"
    ).alias("amount")
    return rollup_with_total(base_totals, keys, *aggregations)


def rule_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the billed (branch, customer) pairs that match no rule, with their total amounts."""
    tables = open_tables(spark, source)
    pair_totals = (
        with_rule_key(tables.billable, tables)
        .groupBy(*RULE_KEY)
        .agg(F.count("*").alias("shipments"), total("vr_receber").alias("amount"))
    )
    unmatched = anti_join(pair_totals, deduplicate_rules(tables.rules), *RULE_KEY)
    customers_with_rules = tables.rules.select(
        "nm_cliente", F.lit(True).alias("ruled_elsewhere")
    ).distinct()
    return lookup(unmatched, customers_with_rules, "nm_cliente").fillna(
        {"ruled_elsewhere": False}
    )
