"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    greatest,
    lit,
    log1p,
    unix_date,
)

from tillbook.operators.customers import build_buyer_profiles
from tillbook.session import checkpoint

RFM_COLUMNS = ("recency_days", "n_sales", "total_spent")

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_KMEANS_RUNS = 3


def segment_customers(
    sale_items: DataFrame, sale_headers: DataFrame, k: int
) -> DataFrame:
    """Return each buyer's RFM metrics and ``segment``, numbered from 1 (lowest spend) up to ``k``.

    The features are log-scaled and standardised so that neither high spenders nor any single
    feature dominate the distances.
    """
    profiles = checkpoint(build_buyer_profiles(sale_items, sale_headers))
    latest_sale_day = profiles.agg(F.max(unix_date("last_sale_date"))).first()[0]
    recency = lit(latest_sale_day) - unix_date("last_sale_date")
    buyers = profiles.withColumn("recency_days", recency).select(
        "customer_id", *RFM_COLUMNS
    )
    if latest_sale_day is None:
        return buyers.withColumn("segment", lit(1))

    log_features = array(*(log1p(greatest(name, lit(0))) for name in RFM_COLUMNS))
    unscaled_df = buyers.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        unscaled_df
    )
    scaled_df = scaler.transform(unscaled_df)
    # The row solver also handles having fewer distinct buyers than segments.
    k_means = KMeans(k=k, maxIter=50, tol=0.01, solver="row")
    models = (k_means.setSeed(seed).fit(scaled_df) for seed in range(NUM_KMEANS_RUNS))
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(scaled_df).select(*buyers.columns, segment.alias("segment"))
