"""Predict a shipment's service type from its charges, to label notes that do not specify one."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import CHARGE_COLUMNS, PLAIN_TRIP_PREFIXES, PLAIN_TRIP_WORD
from haulbook.functions.notes import service_word
from haulbook.functions.text import normalize, starts_with_any
from haulbook.learning.training import (
    SCORING_START,
    repartition_deterministically,
    assemble_features,
)
from haulbook.operators.charges import charge_totals
from haulbook.session import materialize
from haulbook.sources.tables import Source, open_tables

# Class labels for the service classifier.
SERVICE_WORDS = (PLAIN_TRIP_WORD, "DIARIA", "DESCARGA", "PERNOITE", "ESTADIA")


def extract_service_word(note_col: str) -> Column:
    """Return the entry of :data:`SERVICE_WORDS` that the note specifies, or null if none."""
    is_plain_trip = starts_with_any(
        normalize(note_col), F.lit(list(PLAIN_TRIP_PREFIXES))
    )
    word = service_word(note_col)
    return F.when(is_plain_trip, PLAIN_TRIP_WORD).when(
        word.isin(*SERVICE_WORDS[1:]), word
    )


def charge_features() -> dict[str, Column]:
    """Return each charge total and a flag for multiples of ten, which suggest a flat daily rate."""
    amounts = {name: F.zeroifnull(name).cast("double") for name in CHARGE_COLUMNS}
    flat_rate_flags = {
        f"{name}_flat": (amount % 10 == 0).cast("double")
        for name, amount in amounts.items()
    }
    return amounts | flat_rate_flags


def learn_label_word(
    spark: SparkSession, source: Source, scoring_start: date = SCORING_START
) -> DataFrame:
    """Return the ``actual`` service in each recent shipment's note, if any, and a ``suggested`` one.

    A decision tree is trained on earlier shipments whose notes specify a service. Its features
    come from the charges only, never from the note.
    """
    tables = open_tables(spark, source)
    class_labels = F.lit(list(SERVICE_WORDS))
    features = charge_features()
    word = extract_service_word("dc_observacao")
    shipments = materialize(
        tables.shipments.dropna(subset="day")
        .join(charge_totals(tables.charges), "processo_id", "left")
        .withColumns(
            {
                **features,
                "label": F.nullif(F.array_position(class_labels, word), F.lit(0)) - 1,
            }
        )
        .select("processo_id", "day", "label", *features)
    )
    train_df = shipments.filter(F.col("day") < scoring_start).dropna(subset="label")
    scoring_df = assemble_features(
        shipments.filter(F.col("day") >= scoring_start), features
    )
    if train_count := train_df.count():
        train_df = assemble_features(
            repartition_deterministically(train_df, "processo_id", train_count),
            features,
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(SERVICE_WORDS)}
        }
        tree = DecisionTreeClassifier(maxDepth=6, seed=0)
        scoring_df = tree.fit(train_df.withMetadata("label", label_metadata)).transform(
            scoring_df
        )
    else:
        scoring_df = scoring_df.withColumn(
            "prediction", F.lit(SERVICE_WORDS.index(PLAIN_TRIP_WORD))
        )
    return scoring_df.select(
        "processo_id",
        F.get(class_labels, F.col("label").cast("int")).alias("actual"),
        F.get(class_labels, F.col("prediction").cast("int")).alias("suggested"),
    )
