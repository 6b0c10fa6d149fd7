"""Segment customers by clustering on recency, frequency and spend instead of fixed thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.loyalty import rfm_by_person
from tillhouse.schemas import CUSTOMER_UNIQUE_ID
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star

_FEATURES = ("recency_days", "frequency", "monetary")


def rfm_clusters(star: Star, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Return each customer's RFM features and k-means cluster, numbered from 1.

    The features are heavy-tailed and in different units, so they are log-transformed and
    standardized. If all features are constant, every customer is assigned to one cluster.
    """
    rfm_df = materialize(rfm_by_person(star).select(CUSTOMER_UNIQUE_ID, *_FEATURES))
    log_features = [f"log1p(greatest({name}, 0))" for name in _FEATURES]
    has_variance = rfm_df.selectExpr(
        *(f"min({expr}) < max({expr})" for expr in log_features)
    ).first()
    if not any(has_variance):
        return rfm_df.withColumn("cluster_no", F.lit(1))
    features_df = rfm_df.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.expr, log_features)))
    )
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        # The block solver fails when there are fewer distinct points than clusters.
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01, solver="row"),
    ]
    predictions = Pipeline(stages=stages).fit(features_df).transform(features_df)
    return predictions.selectExpr(*rfm_df.columns, "prediction + 1 AS cluster_no")
