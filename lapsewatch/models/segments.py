"""K-means segmentation of subscribers by listening behaviour."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.ratios import build_ratio_features
from lapsewatch.models.scaling import Scaling
from lapsewatch.sources.tables import create_small_dataframe

STYLE_INPUTS = ("log_days", "recent_share", "completion_rate", "uniqueness_rate")


def build_listening_style_features(usage: DataFrame) -> DataFrame:
    """Build the four clustering features for each subscriber with at least one active day and one song played."""
    ratios = build_ratio_features(usage.columns)
    return usage.filter(
        (F.col("active_days") > 0) & (F.col("total_songs_played") > 0)
    ).select(
        "msno",
        F.log("active_days").alias("log_days"),
        (F.col("active_days_second_half") / F.col("active_days")).alias("recent_share"),
        ratios["completion_rate"].alias("completion_rate"),
        ratios["uniqueness_rate"].alias("uniqueness_rate"),
    )


@dataclass(frozen=True)
class ListenerSegments:
    """A fitted k-means model with centroids in standardised feature space."""

    scaling: Scaling
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, num_segments: int = 6, seed: int = 42
    ) -> "ListenerSegments":
        """Fit k-means on the output of :func:`build_listening_style_features`.

        Spark may return fewer clusters than requested when there are many duplicate points. In that case, the point
        furthest from its nearest centroid is added as a centroid until there are enough or no distinct points remain.
        """
        scaling = Scaling.fit(features, STYLE_INPUTS)
        if not any(scaling.deviations.values()):
            return cls(scaling, [[0.0] * len(STYLE_INPUTS)])
        kmeans = KMeans(k=num_segments, seed=seed, maxIter=200, tol=5e-3)
        kmeans_model = kmeans.fit(
            features.select(scaling.vector(STYLE_INPUTS).alias("features"))
        )
        clusters = zip(kmeans_model.clusterCenters(), kmeans_model.summary.clusterSizes)
        model = cls(scaling, [centre.tolist() for centre, size in clusters if size])
        while len(model.centres) < num_segments:
            point = F.array(*map(scaling.standardised, STYLE_INPUTS))
            distance, furthest_point = features.agg(
                F.max(F.struct(F.array_min(model._distances()), point))
            ).first()[0]
            if distance < 1e-18:
                break
            model = cls(scaling, [*model.centres, furthest_point])
        return cls(scaling, sorted(model.centres))

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as ``segment``. Segments are numbered from least to most active."""
        distances = self._distances()
        return features.withColumn(
            "segment",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the centroids and scaling parameters as a DataFrame with one row per segment and feature."""
        rows = [
            (
                segment,
                name,
                value,
                self.scaling.means[name],
                self.scaling.deviations[name],
            )
            for segment, centre in enumerate(self.centres)
            for name, value in zip(STYLE_INPUTS, centre)
        ]
        return create_small_dataframe(
            spark,
            rows,
            "segment int, input string, centre double, mean double, deviation double",
        )

    def _distances(self) -> Column:
        point = [self.scaling.standardised(name) for name in STYLE_INPUTS]
        return F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
