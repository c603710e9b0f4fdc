"""Rank shipments by anomaly score to surface cases that no audit rule catches."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.identifiers import clean_plate, is_plate_present
from haulbook.functions.money import total
from haulbook.learning.training import deterministic_sum
from haulbook.operators.charges import reported
from haulbook.operators.joins import lookup
from haulbook.operators.ordered import with_row_number
from haulbook.operators.reconcile import get_tracker_trip_records
from haulbook.operators.rows import first_per_key
from haulbook.plans.lookups import with_trip_key
from haulbook.session import materialize
from haulbook.sources.tables import Source, Tables, open_tables


def build_shipment_features(tables: Tables) -> DataFrame:
    """Enrich billable shipments with charge, leg, tracker and customer price features."""
    charge_stats_df = (
        reported(tables.charges)
        .groupBy("processo_id")
        .agg(
            total("vl_comp").alias("charged"),
            F.count("*").alias("lines"),
            F.bit_or(F.expr("shiftleft(1L, comp_valor_id)")).alias("codes"),
        )
    )
    tracker_df = get_tracker_trip_records(tables.tracker).select(
        "trip_key", "linha", "tracker_plate", "dt_registro"
    )
    first_tracker_df = first_per_key(tracker_df, ["trip_key"], "linha")
    shipments_df = with_trip_key(tables.billable).drop("dc_observacao")
    shipments_df = materialize(
        lookup(shipments_df, first_tracker_df, "trip_key", spread_by="processo_id")
    )
    plate = F.when(is_plate_present("plate"), F.col("plate"))
    leg_stats_df = (
        lookup(tables.legs, shipments_df, "processo_id", "inner")
        .withColumn("plate", clean_plate("equipamento_tracao"))
        .groupBy("processo_id")
        .agg(
            total("vr_total").alias("carried"),
            F.count("*").alias("legs"),
            (F.min(plate) == F.max(plate)).alias("one_truck"),
            F.bool_or(plate == F.col("tracker_plate")).alias("truck_seen"),
        )
    )
    customer_geomean_df = (
        tables.billable.filter(F.col("vr_receber") > 0)
        .groupBy("pessoa_cliente_id")
        .agg(
            F.exp(deterministic_sum(F.log("vr_receber")) / F.count("*")).alias("usual")
        )
    )
    shipments_df = lookup(
        shipments_df, customer_geomean_df, "pessoa_cliente_id", spread_by="processo_id"
    )
    return shipments_df.join(charge_stats_df, "processo_id", "left").join(
        leg_stats_df, "processo_id", "left"
    )


def get_anomaly_signals() -> dict[str, Column]:
    """Return the binned feature expression for each signal. Missing values get their own bin."""
    receivable = F.col("vr_receber").cast("double")
    return {
        "amount_for_customer": _bucketize_ratio(F.try_divide(receivable, "usual")),
        "charges_to_receivable": _bucketize_ratio(F.try_divide("charged", receivable)),
        "legs_to_receivable": _bucketize_ratio(F.try_divide("carried", receivable)),
        "charge_codes": F.col("codes"),
        "repeated_charges": _bucketize_count(F.col("lines") - F.bit_count("codes")),
        "leg_count": _bucketize_count(F.col("legs")),
        "time_of_week": F.concat_ws(
            " ", F.weekday("day") >= 5, F.floor(F.hour("dt_processo") / 6)
        ),
        "tracker_delay": _bucketize_count(F.datediff("day", "dt_registro")),
        "tracker_plate": F.concat_ws(" ", "one_truck", "truck_seen"),
    }


def learn_billing_anomalies(
    spark: SparkSession, source: Source, reasons: int = 3
) -> DataFrame:
    """Return each billable shipment's anomaly ``score``, 1-based ``rank`` and top ``reasons``.

    The score sums, over the signals from :func:`get_anomaly_signals`, the rarity of the shipment's
    bin relative to that signal's most frequent bin (Goldstein and Dengel, "Histogram-based outlier
    score", 2012). Several mild anomalies can therefore outrank a single stronger one, and a typical
    shipment scores 0. The model consists only of these histograms, fitted in a single aggregation.
    """
    signals = {
        name: value.cast("string") for name, value in get_anomaly_signals().items()
    }
    features_df = build_shipment_features(open_tables(spark, source)).withColumns(
        signals
    )
    binned_df = materialize(features_df.select("processo_id", *signals).fillna(""))
    contributions = [
        F.struct(F.col(name).alias("rarity"), F.lit(name).alias("signal"))
        for name in signals
    ]
    top_contributions = F.slice(
        F.sort_array(F.array(*contributions), asc=False), 1, reasons
    )
    scored_df = binned_df.withColumns(
        _compute_rarity_scores(binned_df, list(signals))
    ).select(
        "processo_id",
        sum(map(F.col, signals)).alias("score"),
        F.filter(top_contributions, lambda x: x["rarity"] > 0)["signal"].alias(
            "reasons"
        ),
    )
    ranked_df = with_row_number(scored_df, [F.desc("score"), "processo_id"], "rank")
    return ranked_df.select("processo_id", "rank", "score", "reasons")


def _compute_rarity_scores(
    binned_df: DataFrame, signal_names: list[str]
) -> dict[str, Column]:
    """Return each signal's rarity expression, ``log(largest bin count / row's bin count)``.

    Bins are logarithmic or categorical, so each collected histogram has at most a few hundred.
    """
    histograms = {name: {"": 1} for name in signal_names}
    unpivoted_df = binned_df.unpivot([], signal_names, "signal", "class")
    for name, value, count in unpivoted_df.groupBy("signal", "class").count().collect():
        histograms[name][value] = count

    def build_rarity_column(name: str, counts: dict[str, int]) -> Column:
        rarity_by_bin = {
            value: math.log(max(counts.values()) / count)
            for value, count in counts.items()
        }
        return F.from_json(F.lit(json.dumps(rarity_by_bin)), "map<string,double>")[
            F.col(name)
        ]

    return {
        name: build_rarity_column(name, counts) for name, counts in histograms.items()
    }


def _bucketize_ratio(ratio: Column) -> Column:
    """Bin a ratio by its rounded base-2 logarithm; zero and negative ratios share one bin."""
    exponent = F.round(F.log2(ratio)).cast("int").cast("string")
    return F.when(ratio <= 0, "not positive").otherwise(exponent)


def _bucketize_count(count: Column) -> Column:
    """Bin a count as 0, 1, 2-3, 4-7 and so on, with symmetric bins for negative counts."""
    return (F.signum(count) * F.ceil(F.log2(F.abs(count) + 1))).cast("int")
