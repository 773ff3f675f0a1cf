"""Cluster connections by the distribution of their usage across time bands."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.components import BAND_COLUMNS
from gridtally.functions.money import sum_columns
from gridtally.functions.readings import has_negative_band
from gridtally.operators.records import current_usage
from gridtally.session import checkpoint, run_concurrently

SHARE_COLUMNS = tuple(band.replace("_kwh", "_share") for band in BAND_COLUMNS)

_KMEANS_RUNS = 3


def compute_band_shares(usage: DataFrame) -> DataFrame:
    """Compute each band's share of a connection's current usage, excluding rows with null or negative bands."""
    band_totals = (
        current_usage(usage)
        .dropna(subset=BAND_COLUMNS)
        .filter(~has_negative_band())
        .groupBy("icp_id")
        .agg(*[F.sum(band).cast("double").alias(band) for band in BAND_COLUMNS])
    )
    total_kwh = sum_columns(map(F.col, BAND_COLUMNS))
    shares = [
        (F.col(band) / total_kwh).alias(share)
        for band, share in zip(BAND_COLUMNS, SHARE_COLUMNS)
    ]
    return band_totals.filter(total_kwh > 0).select("icp_id", *shares)


def segment_load_profiles(usage: DataFrame, segments: int = 4) -> DataFrame:
    """Return :func:`compute_band_shares` with a k-means ``segment``, numbered by ascending peak share.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is used.
    """
    shares = checkpoint(compute_band_shares(usage))
    if shares.isEmpty():
        return shares.withColumn("segment", F.lit(0))

    features = shares.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    # The default solver fails when there are fewer distinct profiles than segments.
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=100, tol=1e-5, solver="row")
        for seed in range(_KMEANS_RUNS)
    ]
    fit_tasks = [partial(estimator.fit, features) for estimator in estimators]
    best_model = min(
        run_concurrently(usage.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )

    peak_shares = [
        centroid[SHARE_COLUMNS.index("peak_share")]
        for centroid in best_model.clusterCenters()
    ]
    sorted_cluster_ids = sorted(range(len(peak_shares)), key=peak_shares.__getitem__)
    segment = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")) - 1
    return best_model.transform(features).select(
        *shares.columns, segment.cast("int").alias("segment")
    )
