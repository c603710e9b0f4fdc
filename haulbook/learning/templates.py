"""Mine frequent note templates and propose regexes for trip numbers that extraction misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.notes import MARKER_PATTERN, trip_number
from haulbook.functions.text import ColumnOrName, normalize
from haulbook.operators.joins import lookup
from haulbook.operators.rows import first_per_key
from haulbook.session import materialize
from haulbook.sources.tables import Source, open_tables

# Captures a keyword, any punctuation after it, and the number that follows.
_KEYWORD_NUMBER_PATTERN = (
    r"(?U)(?<![\p{L}\p{M}])([\p{L}\p{M}]++)([^\p{L}\p{M}0-9]*+)([0-9]++)"
)

# A number is a plausible trip number if it shares a bucket of this size with an extracted one.
_TRIP_BUCKET_SIZE = 1000

# Minimum number of occurrences for a template or pattern to count as frequent.
_MIN_SUPPORT = 2


def learn_note_templates(
    spark: SparkSession,
    source: Source,
    least_share: float = 0.001,
    least_precision: float = 0.8,
) -> DataFrame:
    """Return one row per note template, with a proposed regex where trip numbers are missed.

    Each shipment is assigned to exactly one template; see :func:`assign_frequent_templates`.
    ``recoverable`` counts the shipments that would gain a trip number from ``proposed_pattern``, a
    Java regular expression from :func:`find_trip_number_candidates`.
    """
    notes = materialize(
        open_tables(spark, source).shipments.select(
            "processo_id",
            "dc_observacao",
            normalise_note("dc_observacao").alias("shape"),
            trip_number("dc_observacao").alias("viagem"),
        )
    )
    shapes = notes.groupBy("shape").agg(
        F.count("*").alias("shipments"),
        F.count("viagem").alias("with_trip"),
        F.min(F.struct("processo_id", "dc_observacao")).alias("first"),
    )
    min_support = max(_MIN_SUPPORT, least_share * notes.count())
    shapes = materialize(assign_frequent_templates(materialize(shapes), min_support))
    templates = shapes.groupBy("template").agg(
        F.sum("shipments").alias("shipments"),
        F.sum("with_trip").alias("with_trip"),
        F.min("first")["dc_observacao"].alias("example"),
    )
    proposals = (
        lookup(
            find_trip_number_candidates(notes, least_precision),
            shapes.select("shape", "template"),
            "shape",
        )
        .groupBy("template", "pattern", "precision")
        .agg(F.count_distinct("processo_id").alias("recoverable"))
        .groupBy("template")
        .agg(F.max(F.struct("recoverable", "precision", "pattern")).alias("best"))
    )
    return templates.join(proposals, "template", "left").select(
        *templates.columns,
        F.col("best.pattern").alias("proposed_pattern"),
        F.col("best.precision").alias("pattern_precision"),
        F.zeroifnull("best.recoverable").alias("recoverable"),
    )


def normalise_note(note: ColumnOrName) -> Column:
    """Normalise case and whitespace, and mask days as ``<DAY>`` and numbers as ``<N>``."""
    days_masked = F.regexp_replace(normalize(note), MARKER_PATTERN, "<DAY>")
    return F.regexp_replace(
        F.regexp_replace(days_masked, "[0-9]+", "<N>"), r"(?U)\s+", " "
    )


def assign_frequent_templates(shapes: DataFrame, min_support: float) -> DataFrame:
    """Assign each ``shape`` the most specific ``template`` with at least ``min_support`` shipments.

    Infrequent shapes are generalised in steps: ``<TEXT>`` replaces the trailing remarks, then the
    leading words, and finally the whole note.
    """
    suffix_masked = F.regexp_replace(
        "shape", r"\A((?>.*?<N>(?: ?<DAY>)?)).+", "$1 <TEXT>"
    )
    prefix_masked = F.regexp_replace(
        suffix_masked, r"\A[^<]+ (\p{L}++[^\p{L}<]*+<N>)", "<TEXT> $1"
    )
    template_levels = F.array("shape", suffix_masked, prefix_masked, F.lit("<TEXT>"))
    candidates = shapes.select(
        "*", F.posexplode(template_levels).alias("level", "template")
    )
    frequent_templates = (
        candidates.groupBy("level", "template")
        .agg(F.sum("shipments").alias("support"))
        .filter((F.col("support") >= min_support) | (F.col("template") == "<TEXT>"))
    )
    supported = lookup(
        candidates, frequent_templates, ["level", "template"], "left_semi"
    )
    return first_per_key(supported, ["shape"], "level").drop("level")


def find_trip_number_candidates(notes: DataFrame, least_precision: float) -> DataFrame:
    """Return likely trip numbers from notes with a null ``viagem``, each with its ``pattern``.

    A number is plausible if it falls in the same bucket as an extracted trip number. The pattern
    for a prefix such as ``VG:`` is kept if the fraction of its matches that are plausible is at
    least ``least_precision``, which filters out invoice numbers and weights.
    """
    trip_buckets = notes.select(
        F.floor(F.col("viagem") / _TRIP_BUCKET_SIZE).alias("range")
    ).distinct()
    numbers = _extract_keyword_numbers(notes.filter(F.isnull("viagem")))
    numbers = numbers.withColumn("range", F.floor(F.col("number") / _TRIP_BUCKET_SIZE))
    numbers = materialize(
        lookup(numbers, trip_buckets.withColumn("plausible", F.lit(True)), "range")
    )
    patterns = (
        numbers.groupBy("pattern")
        .agg(F.count("plausible").alias("support"), F.count("*").alias("numbers"))
        .withColumn("precision", F.col("support") / F.col("numbers"))
        .filter(
            (F.col("support") >= _MIN_SUPPORT) & (F.col("precision") >= least_precision)
        )
    )
    return lookup(numbers.filter("plausible"), patterns, "pattern", "inner")


def _extract_keyword_numbers(notes: DataFrame) -> DataFrame:
    capture_groups = [
        F.regexp_extract_all(
            "dc_observacao", F.lit(_KEYWORD_NUMBER_PATTERN), group
        ).alias(name)
        for group, name in enumerate(("word", "punctuation", "digits"), start=1)
    ]
    punctuation = F.regexp_replace("punctuation", r"(?U)\s+", "")
    punctuation_regex = F.regexp_replace(punctuation, "(?s).", r"\\$0\\s*")
    pattern = F.format_string(
        r"(?iU)%s\s*%s([0-9]+)", F.lower("word"), punctuation_regex
    )
    return notes.select(
        "processo_id", "shape", F.inline(F.arrays_zip(*capture_groups))
    ).select(
        "processo_id",
        "shape",
        pattern.alias("pattern"),
        F.col("digits").try_cast("bigint").alias("number"),
    )
