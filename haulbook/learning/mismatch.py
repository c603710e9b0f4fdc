"""Predict the risk that a shipment fails the plate check, before the tracker export arrives."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.learning.training import (
    SCORING_START,
    repartition_deterministically,
    smoothed_mean,
    assemble_features,
)
from haulbook.operators.joins import lookup
from haulbook.plans.plates import get_comparable_legs
from haulbook.session import materialize, small_tasks
from haulbook.sources.tables import Source, Tables, open_tables

CATEGORICAL_FEATURES = (
    "plate",
    "filial_id",
    "tipo_negocio_id",
    "pessoa_cliente_id",
    "hour",
)

_PRIOR_WEIGHT = 20.0
_NUM_FOLDS = 5

# Round coefficients to this precision, well above the floating-point noise from summation order.
_DECIMAL_PLACES = 5


def get_labelled_shipments(tables: Tables) -> DataFrame:
    """Return dated, plate-checked shipments with their features and the ``mismatched`` label."""
    return (
        get_comparable_legs(tables)
        .dropna(subset="day")
        .withColumn("hour", F.hour("dt_processo"))
        .groupBy("processo_id", "day", *CATEGORICAL_FEATURES[1:])
        .agg(
            F.max("mismatch").alias("mismatched"),
            F.min("plate").alias("plate"),
            (F.min("plate") != F.max("plate")).alias("several_plates"),
        )
    )


def learn_mismatch_risk(
    spark: SparkSession, source: Source, scoring_start: date = SCORING_START
) -> DataFrame:
    """Train on earlier shipments and return the mismatch ``risk`` and true label of recent ones.

    A trip has one tracker plate, so a shipment with several plates always mismatches. The rest are
    scored by a logistic regression on the target-encoded :data:`CATEGORICAL_FEATURES` and on plate
    novelty, since mistyped plates tend to be unseen.
    """
    tables = open_tables(spark, source)
    with small_tasks(tables.shipments):
        shipments = materialize(get_labelled_shipments(tables))
    is_recent = F.col("day") >= scoring_start
    is_train = ~is_recent & ~F.col("several_plates")
    train_count, mismatch_count = (
        shipments.filter(is_train).agg(F.count("*"), F.count_if("mismatched")).first()
    )
    base_rate = (mismatch_count + 0.5) / (train_count + 1)
    risk = F.lit(base_rate)
    if 0 < mismatch_count < train_count:
        shipments, feature_cols = _add_target_encodings(shipments, is_train, base_rate)
        train_df = repartition_deterministically(
            shipments.filter(is_train), "processo_id", train_count
        )
        risk = _fit_logistic_regression(train_df, feature_cols)
    risk = F.when(F.col("several_plates"), 1.0).otherwise(risk)
    return shipments.filter(is_recent).select(
        "processo_id", "mismatched", risk.alias("risk")
    )


def _add_target_encodings(
    shipments: DataFrame, is_train: Column, base_rate: float
) -> tuple[DataFrame, list[str]]:
    """Target-encode each feature as mismatch log-odds; return the result and the new column names.

    Training rows are encoded with out-of-fold rates to prevent target leakage.
    """
    fold = F.when(is_train, F.pmod(F.xxhash64("processo_id"), F.lit(_NUM_FOLDS)))
    values = F.array(
        *[
            F.coalesce(F.col(name).cast("string"), F.lit(""))
            for name in CATEGORICAL_FEATURES
        ]
    )
    passthrough_cols = ["processo_id", "day", "mismatched", "several_plates"]
    unpivoted = shipments.select(
        *passthrough_cols,
        fold.alias("fold"),
        F.posexplode(values).alias("trait", "value"),
    )

    def count_out_of_fold(condition: Column) -> Column:
        # The last element counts all folds and is used for rows outside the training set.
        counts = [
            F.count_if(condition & (F.col("fold") != index))
            for index in range(_NUM_FOLDS + 1)
        ]
        return F.array(*counts)

    category_stats = (
        unpivoted.dropna(subset="fold")
        .groupBy("trait", "value")
        .agg(
            count_out_of_fold(F.lit(True)).alias("seen"),
            count_out_of_fold(F.col("mismatched")).alias("failed"),
        )
    )
    fold_index = F.coalesce("fold", F.lit(_NUM_FOLDS)).cast("int")
    seen_count = F.zeroifnull(F.get("seen", fold_index))
    rate = smoothed_mean(
        F.get("failed", fold_index), seen_count, base_rate, _PRIOR_WEIGHT
    )
    features = {
        f"{name}_odds": (name, F.log(rate / (1 - rate)))
        for name in CATEGORICAL_FEATURES
    }
    features["plate_novelty"] = ("plate", 1 / (seen_count + 1))
    pivot_exprs = [
        F.max(
            F.when(F.col("trait") == CATEGORICAL_FEATURES.index(source_col), value)
        ).alias(name)
        for name, (source_col, value) in features.items()
    ]
    encoded = (
        lookup(unpivoted, category_stats, ["trait", "value"])
        .groupBy(*passthrough_cols)
        .agg(*pivot_exprs)
    )
    with small_tasks(shipments):
        return materialize(encoded), list(features)


def _fit_logistic_regression(train_df: DataFrame, feature_cols: list[str]) -> Column:
    label = F.col("mismatched").cast("int")
    labelled = assemble_features(train_df, feature_cols).withColumn("label", label)
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-5).fit(labelled)
    logit = F.lit(round(model.intercept, _DECIMAL_PLACES))
    for name, weight in zip(feature_cols, model.coefficients.toArray().tolist()):
        logit += F.col(name) * round(weight, _DECIMAL_PLACES)
    return 1 / (1 + F.exp(-logit))
