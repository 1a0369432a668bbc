"""Customer segmentation on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from platewise.loyalty.customers import customer_activity
from platewise.sources.scratch import materialize

_RFM_FEATURES = ("visit_count", "spend", "idle_days")


def _log_transform(feature: str) -> Column:
    return log1p(greatest(F.col(feature), lit(0)))


def customer_segments(
    purchases: DataFrame, menu: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster customers with k-means on visit count, spend and days since their last visit.

    Features are log1p-transformed and standardised so that neither scale nor outliers dominate.
    Segments are numbered from 0 in ascending order of centroid spend.
    """
    activity = materialize(customer_activity(purchases, menu))
    last_day = activity.agg(F.max("last_visit")).scalar()
    customers = activity.select(
        "customer_id",
        "visit_count",
        F.col("spend").cast("double"),
        datediff(last_day, "last_visit").cast("bigint").alias("idle_days"),
    )
    log_features = [_log_transform(feature) for feature in _RFM_FEATURES]
    # MLlib needs k to be at least 2 and at most the number of distinct points.
    num_clusters = (
        customers.select(*log_features).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        return customers.withColumn("segment", lit(0).cast("bigint"))

    stats = customers.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled_features = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, tol=0.02).fit(features_df)

    centroid_spends = [
        centre[_RFM_FEATURES.index("spend")] for centre in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
