"""Estimate each shipment's expected freight charge for comparison with the billed amount."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import FREIGHT_CODE
from haulbook.functions.text import normalize
from haulbook.learning.training import SCORING_START, smoothed_mean, deterministic_sum
from haulbook.operators.charges import charge_totals
from haulbook.operators.joins import lookup
from haulbook.session import materialize
from haulbook.sources.tables import Source, open_tables

# Categorical pricing factors, in the order they are fitted.
FACTORS = ("service", "customer", "line", "branch")

_PRIOR_WEIGHT = 1.0


@dataclass(frozen=True)
class FreightModel:
    """Log-linear pricing model: a base price times one multiplier per factor, stored in log space.

    The multipliers are stored in DataFrames, so the model scales to any number of customers and
    its predictions can be audited. Unseen categories get a multiplier of 1.
    """

    base: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, shipments: DataFrame) -> FreightModel:
        """Fit the factors sequentially, each on the log ``freight`` residuals of the prior ones."""
        group_stats = materialize(
            shipments.groupBy(*FACTORS).agg(
                F.count("*").alias("size"),
                deterministic_sum(F.log("freight")).alias("log_sum"),
            )
        )
        base = group_stats.agg(deterministic_sum("log_sum") / F.sum("size")).first()[0]
        model = cls(base or 0.0, {})
        for factor in FACTORS:
            residual = deterministic_sum(
                F.col("log_sum") - F.col("size") * F.col("log_price")
            )
            effect = smoothed_mean(residual, F.sum("size"), 0.0, _PRIOR_WEIGHT).alias(
                "effect"
            )
            effects = materialize(
                model._with_log_price(group_stats).groupBy(factor).agg(effect)
            )
            model = cls(model.base, {**model.effects, factor: effects})
        return model

    def predict(self, shipments: DataFrame) -> DataFrame:
        """Add the predicted freight as ``expected``, which is always positive."""
        priced = self._with_log_price(shipments)
        return priced.withColumn("expected", F.exp("log_price")).drop("log_price")

    def _with_log_price(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("log_price", F.lit(self.base))
        for factor, effects in self.effects.items():
            adjusted = F.col("log_price") + F.zeroifnull("effect")
            df = (
                lookup(df, effects, factor)
                .withColumn("log_price", adjusted)
                .drop("effect")
            )
        return df


def add_factor_columns(shipments: DataFrame) -> DataFrame:
    """Add the :data:`FACTORS` columns.

    ``service`` is the note's first word, which distinguishes hauls, returns and extra charges.
    """
    id_cols = {
        "customer": "pessoa_cliente_id",
        "line": "tipo_negocio_id",
        "branch": "filial_id",
    }
    return shipments.withColumns(
        {
            "service": F.regexp_extract(normalize("dc_observacao"), r"\A\p{L}*+", 0),
            **{
                name: F.coalesce(F.col(key).cast("string"), F.lit(""))
                for name, key in id_cols.items()
            },
        }
    )


def learn_freight_estimate(
    spark: SparkSession, source: Source, scoring_start: date = SCORING_START
) -> DataFrame:
    """Train on earlier shipments and return billed ``freight`` and ``expected`` for recent ones."""
    tables = open_tables(spark, source)
    freight_totals = charge_totals(tables.charges, {FREIGHT_CODE: "freight"}).filter(
        F.col("freight") > 0
    )
    shipments = add_factor_columns(
        tables.dated_billable.join(freight_totals, "processo_id")
    )
    shipments = materialize(shipments.select("processo_id", "day", "freight", *FACTORS))
    model = FreightModel.fit(shipments.filter(F.col("day") < scoring_start))
    scored = model.predict(shipments.filter(F.col("day") >= scoring_start))
    return scored.select("processo_id", "freight", "expected")
