"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

RFM_FEATURES = ("recency_days", "frequency", "monetary")


@dataclass(frozen=True)
class SegmentModel:
    """The `RFM_FEATURES` scaling parameters and cluster centroids needed to assign a new customer to a segment."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def point(self) -> Column:
        """Return a customer's log-transformed, standardised features as an array column."""
        scaled_features = [
            (_log_transform(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(RFM_FEATURES, self.means, self.deviations)
        ]
        return array(*scaled_features)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest centroid."""
        distances = [
            struct(
                sum(
                    (col("point")[axis] - value) ** 2
                    for axis, value in enumerate(centroid)
                ).alias("distance"),
                lit(segment).alias("segment"),
            )
            for segment, centroid in enumerate(self.centres)
        ]
        nearest = array_min(array(*distances))["segment"].alias("segment")
        return customers.withColumn("point", self.point()).select(
            *customers.columns, nearest
        )


def fit_segments(
    customers: DataFrame, num_segments: int = 5, seed: int = 0
) -> SegmentModel:
    """Fit `num_segments` clusters, most recent buyers first. Too few distinct customers yield fewer clusters."""
    means = array(
        *(zeroifnull(F.mean(_log_transform(feature))) for feature in RFM_FEATURES)
    )
    stddevs = array(
        *(_safe_stddev(_log_transform(feature)) for feature in RFM_FEATURES)
    )
    scaling_params = customers.select(means, stddevs).first()
    single_segment_model = SegmentModel(
        *scaling_params, centres=[[0.0] * len(RFM_FEATURES)]
    )
    if not any(single_segment_model.deviations):
        return single_segment_model
    features_df = customers.select(
        array_to_vector(single_segment_model.point()).alias("features")
    )
    kmeans_model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(
        features_df
    )
    return SegmentModel(
        *scaling_params,
        centres=sorted(centroid.tolist() for centroid in kmeans_model.clusterCenters()),
    )


def _log_transform(feature: str) -> Column:
    return log1p(greatest(col(feature).cast("double"), lit(0.0)))


def _safe_stddev(value: Column) -> Column:
    """Return the population standard deviation, forced to 0 for a constant column to avoid floating-point noise."""
    return when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
