"""Column-level transformations, each returning derived values with their source keys or inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import FREIGHT_CODE, PLAIN_TRIP_PREFIXES, TRIP_KEYWORD
from haulbook.functions import dates, identifiers, money, notes, text
from haulbook.operators.combinations import skew_join
from haulbook.sources.tables import Source, open_tables

NOTE_COLUMN = "dc_observacao"


def dates_in_file_names(spark: SparkSession, source: Source) -> DataFrame:
    """Extract date-like strings from file names and parse them day-first; null if invalid."""
    date_strings = F.regexp_extract_all("nome", F.lit("[0-9]+[-/][0-9]+[-/][0-9]+"), 0)
    files_df = open_tables(spark, source).files
    matches_df = files_df.select(
        "pasta", "nome", F.explode(date_strings).alias("typed")
    )
    return matches_df.withColumn("day", dates.parse_day_first("typed"))


def shipment_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's timestamp and calendar date."""
    return open_tables(spark, source).shipments.select(
        "processo_id", "dt_processo", "day"
    )


def printed_days(spark: SparkSession, source: Source) -> DataFrame:
    """Format each shipment's date in the two formats used by the report."""
    return _select_per_shipment(
        spark,
        source,
        day_first=dates.format_day_first("day"),
        day_month=dates.format_day_month("day"),
    )


def full_customer_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each customer's trade name and tax ID into an untruncated label."""
    label = text.full_customer_label("nm_fantasia", "nr_cnpj_cpf")
    return open_tables(spark, source).customers.select(
        "pessoa_cliente_id", label.alias("label")
    )


def cut_customer_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's label as used for rule matching, and whether it was truncated."""
    label = text.customer_label("nm_fantasia", "nr_cnpj_cpf")
    is_truncated = label != text.full_customer_label("nm_fantasia", "nr_cnpj_cpf")
    return open_tables(spark, source).customers.select(
        "pessoa_cliente_id", label.alias("nm_cliente"), is_truncated.alias("was_cut")
    )


def freight_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each leg's prorated share of each freight charge, with the three input amounts."""
    tables = open_tables(spark, source)
    freight_df = tables.charges.filter(F.col("comp_valor_id") == FREIGHT_CODE)
    amount_cols = ["vl_comp", "vr_total", "vr_receber"]
    return skew_join(freight_df, tables.legs, "processo_id", tables.shipments).select(
        "processo_id", *amount_cols, money.prorate(*amount_cols).alias("share")
    )


def printed_receivables(spark: SparkSession, source: Source) -> DataFrame:
    """Format each shipment's receivable as a currency string."""
    return _select_per_shipment(spark, source, printed=money.format_money("vr_receber"))


def note_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the trip number from each note."""
    return _select_per_shipment(spark, source, viagem=notes.trip_number(NOTE_COLUMN))


def note_service_days(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the service date from each note, falling back to the shipment date."""
    return _select_per_shipment(
        spark, source, data_processo=notes.service_day(NOTE_COLUMN, "day")
    )


def normalized_notes(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each note for matching against the label rules."""
    return _select_per_shipment(spark, source, note=text.normalize(NOTE_COLUMN))


def plain_trip_openings(spark: SparkSession, source: Source) -> DataFrame:
    """Flag notes that start with a prefix that usually indicates a plain trip."""
    has_prefix = text.starts_with_any(
        text.normalize(NOTE_COLUMN), F.lit(list(PLAIN_TRIP_PREFIXES))
    )
    return _select_per_shipment(spark, source, plain_trip=has_prefix)


def keyword_mentions(spark: SparkSession, source: Source) -> DataFrame:
    """Flag notes that contain the uppercase trip keyword."""
    return _select_per_shipment(
        spark, source, mentions_trip=F.col(NOTE_COLUMN).contains(TRIP_KEYWORD)
    )


def note_words(spark: SparkSession, source: Source) -> DataFrame:
    """Tokenize each note into one row per word, with its zero-based position."""
    words = F.posexplode(text.words(NOTE_COLUMN)).alias("position", "word")
    return open_tables(spark, source).shipments.select("processo_id", words)


def note_service_words(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the word preceding the trip keyword in each note."""
    return _select_per_shipment(spark, source, word=notes.service_word(NOTE_COLUMN))


def clean_leg_plates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each leg's raw plate and the normalized plate used for comparison."""
    legs_df = open_tables(spark, source).legs.drop("vr_total")
    return legs_df.withColumn("plate", identifiers.clean_plate("equipamento_tracao"))


def clean_tracker_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tracker ID with punctuation removed, along with its join key."""
    ids_df = open_tables(spark, source).tracker.select("linha", "id")
    return ids_df.withColumns(
        {
            "unpunctuated": identifiers.clean_number("id"),
            "trip_key": identifiers.trip_key("id"),
        }
    )


def numeric_tracker_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each tracker ID as a number; null for IDs that cannot match any trip."""
    ids_df = open_tables(spark, source).tracker.select("linha", "id")
    return ids_df.withColumn("number", identifiers.number_or_null("id"))


def _select_per_shipment(
    spark: SparkSession, source: Source, **columns: Column
) -> DataFrame:
    return (
        open_tables(spark, source)
        .shipments.withColumns(columns)
        .select("processo_id", *columns)
    )
