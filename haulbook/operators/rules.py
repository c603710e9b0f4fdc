"""Rule-based classification of billed rows for the audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.conventions import PLAIN_TRIP_WORD, UNDEFINED
from haulbook.functions.notes import service_word
from haulbook.functions.text import ColumnOrName, normalize, starts_with_any
from haulbook.operators.joins import lookup, semi_join
from haulbook.operators.rows import first_per_key

RULE_KEY = ("nr_cnpj_filial", "nm_cliente")

# Schema of ``rule_used``: hashes of the row's rule key and of the rule contents for that key.
RULE_USED_SCHEMA = "struct<key: bigint, terms: bigint>"


def deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    """Keep the rule with the lowest id for each branch tax id and customer label."""
    keyed_df = rules_df.withColumnRenamed("nr_cnpj", "nr_cnpj_filial")
    keyed_df = keyed_df.select(*RULE_KEY, "id", "operacao", "prefixos", "sufixo")
    return first_per_key(keyed_df, RULE_KEY, "id").drop("id")


def label_word(note: ColumnOrName, trip_prefixes: ColumnOrName) -> Column:
    """Return ``PLAIN_TRIP_WORD`` if the note starts with a trip prefix, else its service word."""
    is_plain_trip = starts_with_any(normalize(note), trip_prefixes)
    return F.when(is_plain_trip, PLAIN_TRIP_WORD).otherwise(service_word(note))


def classify(df: DataFrame, rules_df: DataFrame, *, trace: bool = False) -> DataFrame:
    """Add or replace ``operacao`` and the billing label ``apontamento``.

    Rules are matched exactly on ``nr_cnpj_filial`` and ``nm_cliente``. The label is the
    :func:`label_word` of ``dc_observacao``, followed by the rule's suffix. Values that cannot be
    determined default to :data:`UNDEFINED`. The row count is preserved. With ``trace``, a
    ``rule_used`` column is added so :func:`find_stale_classifications` can detect stale rows later.
    """
    joined_df = lookup(
        df.drop("operacao", "apontamento"), deduplicate_rules(rules_df), RULE_KEY
    )
    if trace:
        joined_df = joined_df.withColumn(
            "rule_used", F.struct(_key_hash(), _terms_hash())
        )
    label = F.concat(label_word("dc_observacao", "prefixos"), F.lit(" "), "sufixo")
    return joined_df.withColumns(
        {
            "operacao": F.coalesce("operacao", F.lit(UNDEFINED)),
            "apontamento": F.coalesce(
                F.when(F.isnotnull("sufixo"), label), F.lit(UNDEFINED)
            ),
        }
    ).drop("prefixos", "sufixo")


def find_stale_classifications(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the rows whose rule was added, changed or removed since ``rule_used`` was recorded.

    Rule order, prefix order, rule ids and lower-priority duplicate rules are ignored.
    """
    current_rules_df = deduplicate_rules(rules_df).select(
        _key_hash(), "operacao", "prefixos", "sufixo"
    )
    used_rules_df = lookup(df.select("rule_used.*").distinct(), current_rules_df, "key")
    stale_df = used_rules_df.filter(F.col("terms") != _terms_hash()).select(
        "key", "terms"
    )
    keyed_df = df.withColumns(
        {name: F.col("rule_used")[name] for name in stale_df.columns}
    )
    return semi_join(keyed_df, stale_df, *stale_df.columns).drop(*stale_df.columns)


def _key_hash() -> Column:
    branch, customer = map(F.col, RULE_KEY)
    is_complete = branch.isNotNull() & customer.isNotNull()
    return F.when(is_complete, F.xxhash64(branch, customer)).alias("key")


def _terms_hash() -> Column:
    prefixes = F.array_compact(F.coalesce("prefixos", F.array()))
    terms = F.struct("operacao", "sufixo", F.sort_array(F.array_distinct(prefixes)))
    return F.xxhash64(F.to_json(terms)).alias("terms")
