"""Cluster customers by charge mix to find segments that could share billing rules."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.conventions import CHARGE_COLUMNS
from haulbook.learning.training import repartition_deterministically, assemble_features
from haulbook.operators.charges import charge_totals
from haulbook.session import materialize
from haulbook.sources.tables import Source, Tables, open_tables

CUSTOMER_KEY = "pessoa_cliente_id"
SHARE_COLUMNS = {name.replace("vr_", "share_"): name for name in CHARGE_COLUMNS}


def compute_charge_shares(tables: Tables) -> DataFrame:
    """Return each charge code's share of each customer's positive, billable charges."""
    totals = charge_totals(tables.charges.filter(F.col("vl_comp") > 0))
    amounts = {
        share: F.sum(name).cast("double") for share, name in SHARE_COLUMNS.items()
    }
    total_amount = sum(amounts.values())
    return (
        tables.billable.dropna(subset=CUSTOMER_KEY)
        .join(totals, "processo_id")
        .groupBy(CUSTOMER_KEY)
        .agg(
            *[(amount / total_amount).alias(share) for share, amount in amounts.items()]
        )
    )


def learn_customer_segments(
    spark: SparkSession, source: Source, segments: int = 4
) -> DataFrame:
    """Return each customer's charge shares and k-means ``segment``.

    Segments are numbered in descending order of freight share.
    """
    shares = materialize(compute_charge_shares(open_tables(spark, source)))
    customer_count = shares.count()
    if customer_count < 2:
        return shares.withColumn("segment", F.lit(0))
    features_df = assemble_features(shares, SHARE_COLUMNS)
    model = KMeans(k=segments, seed=0, maxIter=50, tol=5e-4).fit(
        repartition_deterministically(features_df, CUSTOMER_KEY, customer_count)
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    segment = F.get(F.lit(segment_ids), F.col("prediction"))
    return model.transform(features_df).select(
        *shares.columns, segment.alias("segment")
    )
