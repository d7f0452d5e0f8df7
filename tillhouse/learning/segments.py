"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.dates import TODAY
from tillhouse.marts.orders import build_order_revenues
from tillhouse.reports.clients import buyers
from tillhouse.staging.shop import load_shop
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

_RFM_FEATURE_EXPRS = [
    f"log1p(greatest({name}, 0))"
    for name in ("recency_days", "order_count", "net_revenue")
]


def segments(
    clients: DataFrame, num_segments: int, seed: int = 0, max_iter: int = 200
) -> DataFrame:
    """Cluster clients with k-means on standardized log RFM features. Segments are numbered by ascending spend."""
    feature_stats = clients.selectExpr(
        *[
            f"struct(avg({feature}), stddev_pop({feature}))"
            for feature in _RFM_FEATURE_EXPRS
        ]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return clients.withColumn("segment", F.lit(0))
    scaled_features = [
        (F.expr(feature) - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(_RFM_FEATURE_EXPRS, feature_stats)
    ]
    client_features = clients.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=max_iter, tol=1e-3).fit(
        client_features
    )
    if model.summary.numIter >= max_iter:
        log.warning("the segments had not settled after %d passes", max_iter)
    sort_keys = [tuple(centroid[::-1]) for centroid in model.clusterCenters()]
    segment_ids = F.array(*[F.lit(sorted(sort_keys).index(key)) for key in sort_keys])
    return model.transform(client_features).select(
        *clients.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def client_segments(
    spark: SparkSession, source_dir: str, today: date = TODAY, count: int = 5
) -> DataFrame:
    """Cluster buyers into ``count`` segments with similar recency, frequency and spending.

    Unlike the RFM scores, segment boundaries are learned from the data. Segment 0 has the lowest spend.
    """
    return segments(
        materialize(buyers(build_order_revenues(load_shop(spark, source_dir)), today)),
        count,
    )
