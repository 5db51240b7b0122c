"""K-means segmentation of people by activity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, avg, col, lit, struct

from stepledger.functions.columns import sum_of
from stepledger.models.linear import inverse_stddev, compute_moments
from stepledger.operators.days import get_latest_person_days
from stepledger.operators.records import drop_null_rows
from stepledger.schemas import MINUTES
from stepledger.storage.outputs import current_folder, publish_parquet
from stepledger.storage.scratch import materialize

FEATURES = ("total_steps", *MINUTES)

_PEOPLE_PER_TASK = 100_000


class SegmentationModel(NamedTuple):
    """Feature scaling parameters and segment centroids, ordered by ascending mean steps."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def standardised(self) -> list[Column]:
        """Return the features scaled to zero mean and unit variance; constant features become 0."""
        return [
            (col(name) - mean) * scale
            for name, mean, scale in zip(FEATURES, self.means, self.scales, strict=True)
        ]

    def segment(self) -> Column:
        """Return the one-based index of the centroid nearest to a ``build_person_features`` row."""
        features = self.standardised()
        candidates = (
            struct(
                sum_of(
                    (value - coord) ** 2
                    for value, coord in zip(features, centroid, strict=True)
                ),
                lit(segment_id).alias("segment"),
            )
            for segment_id, centroid in enumerate(self.centres, 1)
        )
        return array_min(array(*candidates))["segment"]

    def save(self, spark: SparkSession, output_path: str) -> None:
        """Overwrite ``output_path`` with the model so that new people can be assigned later."""
        publish_parquet(
            spark.createDataFrame(pa.Table.from_pylist([self._asdict()])), output_path
        )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> SegmentationModel:
        """Load a model written by ``save``."""
        return cls(*spark.read.parquet(current_folder(model_path)).first())


def build_person_features(records_df: DataFrame) -> DataFrame:
    """Compute mean steps and minutes per person, dropping people with any null feature."""
    means = (avg(name).alias(name) for name in FEATURES)
    return drop_null_rows(
        get_latest_person_days(records_df, *FEATURES).groupBy("id").agg(*means),
        *FEATURES,
    )


def segment_people(
    records_df: DataFrame, model_output: str, segments: int = 5
) -> DataFrame:
    """Cluster people with k-means, save the model, and return each person's segment."""
    people_df = materialize(build_person_features(records_df))
    model = _fit_kmeans(people_df, segments)
    model.save(records_df.sparkSession, model_output)
    return people_df.select(
        "id", col("total_steps").alias("mean_steps"), model.segment().alias("segment")
    )


def _fit_kmeans(people_df: DataFrame, segments: int) -> SegmentationModel:
    moments = compute_moments(people_df, FEATURES)
    if moments is None or not inverse_stddev(moments).any():
        origin = [0.0] * len(FEATURES)
        return SegmentationModel(origin, origin, [origin])
    scaler = SegmentationModel(
        moments.mean.tolist(), inverse_stddev(moments).tolist(), []
    )
    # Seeded initialisation samples by position, so fix partitioning and order for reproducibility.
    num_partitions = int(np.ceil(moments.count / _PEOPLE_PER_TASK))
    vectors_df = (
        people_df.repartition(num_partitions, "id")
        .sortWithinPartitions("id")
        .select(array_to_vector(array(*scaler.standardised())).alias("features"))
    )
    kmeans_model = KMeans(k=segments, seed=1, maxIter=100, tol=0.005).fit(vectors_df)
    model = scaler._replace(
        centres=[centroid.tolist() for centroid in kmeans_model.clusterCenters()]
    )
    segment_means = people_df.groupBy(model.segment()).agg(avg("total_steps")).collect()
    sorted_means = sorted(segment_means, key=lambda row: (row[1], row[0]))
    return model._replace(
        centres=[model.centres[segment_id - 1] for segment_id, _ in sorted_means]
    )
