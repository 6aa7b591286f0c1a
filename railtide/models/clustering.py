"""Cluster stations by their ridership profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    posexplode,
)

from railtide.functions.numbers import lookup_label, snap_to_zero
from railtide.models.kmeans import Clustering, fit_best_clusterings, fit_from_centres
from railtide.operators.profiles import (
    PROFILE_FEATURES,
    ProfileScaler,
    hourly_moments,
    incomplete_profiles,
    is_complete,
    profiles_from_moments,
)
from railtide.operators.statistics import round_float_columns
from railtide.schemas import get_existing_columns
from railtide.scratch import materialize
from railtide.session import create_literal_df

# Cluster labels indexed by cluster ID, and the station types declared in a network plan.
CLUSTER_LABELS = (
    "Business District",
    "Residential",
    "Interchange Hub",
    "Airport / Special",
)
STATION_TYPES = ("airport", "business", "interchange", "residential")

# Profile features displayed per station, mapped to the column names of their per-cluster means.
_DISPLAY_COLUMNS = {
    "mean_ridership": "avg_ridership",
    "morning_avg": "avg_morning",
    "evening_avg": "avg_evening",
    "peak_ratio": "avg_peak_ratio",
    "weekend_ratio": "avg_weekend_ratio",
}


def _cluster_name(alias: str = "cluster_name") -> Column:
    cluster_id = col("cluster")
    return coalesce(
        lookup_label(CLUSTER_LABELS, cluster_id),
        format_string("Cluster %d", cluster_id),
    ).alias(alias)


def _label_order(clustering: Clustering) -> list[int]:
    """Return the cluster IDs in an order that heuristically matches ``CLUSTER_LABELS``.

    With four clusters, the busiest is the hub, the remaining one with the lowest weekend ratio is business, and the
    larger of the last two is residential. Any other number of clusters is ordered by descending ridership.
    """
    ridership, weekend_ratio = (
        clustering.centres[:, PROFILE_FEATURES.index(name)]
        for name in ("mean_ridership", "weekend_ratio")
    )
    busiest_first = sorted(
        range(len(ridership)), key=lambda cluster: -ridership[cluster]
    )
    if len(busiest_first) != len(CLUSTER_LABELS):
        return busiest_first
    hub, *remaining = busiest_first
    business, *remaining = sorted(remaining, key=lambda cluster: weekend_ratio[cluster])
    residential, special = sorted(
        remaining, key=lambda cluster: -clustering.sizes[cluster]
    )
    return [business, residential, hub, special]


def _to_feature_vectors(profiles: DataFrame, scaler: ProfileScaler) -> DataFrame:
    return scaler.with_points(profiles).withColumn("id", col("station_id"))


class StationClusterer:
    """Builds station profiles, runs k-means on the standardized profiles, and summarizes the clusters."""

    def __init__(self, n_clusters: int = len(CLUSTER_LABELS)):
        self.n_clusters = n_clusters
        self.station_profiles: DataFrame | None = None
        self.scale: ProfileScaler | None = None
        self.clustering: Clustering | None = None
        self._moments: DataFrame | None = None

    def build_station_profiles(self, df: DataFrame) -> DataFrame:
        """Build station profiles from an hourly table and store them for ``fit_clusters``."""
        self._moments = materialize(hourly_moments(df), "station-moments")
        self.station_profiles = materialize(
            profiles_from_moments(self._moments), "station-profiles"
        )
        return self.station_profiles

    def fit_clusters(self, profiles: DataFrame | None = None) -> DataFrame:
        """Cluster the complete profiles and return them with a ``cluster`` column."""
        if profiles is not None:
            self.station_profiles = profiles
        scaler = ProfileScaler.fit(self._profiles())
        if not scaler.stations:
            raise ValueError("no station has a complete profile to cluster")
        clustering = fit_best_clusterings(
            _to_feature_vectors(self._profiles(), scaler), [self.n_clusters]
        )[self.n_clusters]
        self.scale, self.clustering = scaler, clustering.renumbered(
            _label_order(clustering)
        )
        return self.assign()

    def assign(self, profiles: DataFrame | None = None) -> DataFrame:
        """Assign each complete profile to its nearest ``cluster``. Defaults to the training profiles."""
        if self.clustering is None:
            raise ValueError("the clusters are not fitted; call fit_clusters first")
        points = self.scale.with_points(
            self._profiles() if profiles is None else profiles
        )
        return points.withColumn(
            "cluster", self.clustering.cluster_of(col("point"))
        ).drop("point")

    def assignments(self) -> DataFrame:
        """Return each station's cluster and main features, ordered by cluster. Also serves as scatter plot data."""
        assigned_df = self.assign()
        display_df = assigned_df.select(
            "station_id",
            *get_existing_columns(assigned_df, ["line"]),
            "cluster",
            _cluster_name(),
            *_DISPLAY_COLUMNS,
        )
        return display_df.orderBy("cluster", "station_id")

    def left_out(self) -> DataFrame:
        """Return the stations that cannot be clustered, along with their missing features."""
        return incomplete_profiles(self._profiles())

    def cluster_sizes(self) -> DataFrame:
        """Return the number of stations in each cluster, including empty clusters."""
        return self._counts([]).select("cluster", _cluster_name(), "num_stations")

    def characterize_clusters(self, decimals: int | None = 1) -> DataFrame:
        """Return the size and mean profile of each non-empty cluster. Pass ``decimals=None`` to skip rounding."""
        means = [avg(feature).alias(name) for feature, name in _DISPLAY_COLUMNS.items()]
        by_cluster = self.assign().groupBy("cluster", _cluster_name("label"))
        summary_df = by_cluster.agg(count("*").alias("num_stations"), *means)
        return (
            summary_df
            if decimals is None
            else round_float_columns(summary_df, decimals)
        )

    def centroids(self) -> DataFrame:
        """Return the standardized centroid of each non-empty cluster, with one row per feature."""
        by_cluster = self.assign().groupBy("cluster", _cluster_name())
        means = [
            snap_to_zero(avg(score)).alias(name)
            for name, score in self.scale.scores().items()
        ]
        centroids_df = by_cluster.agg(count("*").alias("num_stations"), *means)
        long_df = centroids_df.unpivot(
            ["cluster", "cluster_name", "num_stations"],
            PROFILE_FEATURES,
            "feature",
            "value",
        )
        return long_df.select(
            "cluster", "cluster_name", "feature", "num_stations", "value"
        )

    def hourly_curves(self, df: DataFrame | None = None) -> DataFrame:
        """Return each cluster's mean ridership by hour of day. ``df`` defaults to the profiled hourly table."""
        clusters_df = self.assign().select("station_id", "cluster")
        moments_df = self._moments if df is None else hourly_moments(df)
        if moments_df is None:
            raise ValueError(
                "pass the hourly table, or call build_station_profiles first"
            )
        return (
            moments_df.filter(col("n") > 0)
            .join(clusters_df, "station_id")
            .groupBy("cluster", _cluster_name(), "hour")
            .agg(
                F.sum("n").alias("n"),
                (F.sum("passengers") / F.sum("n")).alias("mean_ridership"),
            )
        )

    def type_agreement(self) -> DataFrame:
        """Return the distribution of each declared station type across the clusters."""
        counts_df = self._counts(
            [coalesce("station_type", lit("unknown")).alias("station_type")]
        )
        share = (col("num_stations") / col("stations")).alias("share")
        return counts_df.select(
            "station_type",
            "cluster",
            col("stations").alias("type_stations"),
            "num_stations",
            share,
        )

    def _profiles(self) -> DataFrame:
        if self.station_profiles is None:
            raise ValueError(
                "there are no station profiles; call build_station_profiles first"
            )
        return self.station_profiles

    def _counts(self, group_cols: Sequence[Column]) -> DataFrame:
        cluster_counts = array(
            *[
                count_if(col("cluster") == cluster_id)
                for cluster_id in range(self.n_clusters)
            ]
        )
        counts_df = (
            self.assign()
            .groupBy(*group_cols)
            .agg(count("*").alias("stations"), cluster_counts.alias("counts"))
        )
        return counts_df.select(
            "*", posexplode("counts").alias("cluster", "num_stations")
        )


def compare_cluster_counts(
    profiles: DataFrame, k_values: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Return the best fit's sums of squares and min/max cluster sizes for each k up to the number of stations."""
    scaler = ProfileScaler.fit(profiles)
    points = _to_feature_vectors(profiles, scaler)
    total_ss = points.agg(
        F.sum(aggregate("point", lit(0.0), lambda acc, x: acc + x * x))
    ).first()[0]
    rows = [
        {
            "k": k,
            "n_stations": scaler.stations,
            "total_ss": total_ss,
            "within_ss": clustering.within_ss,
            "smallest": int(clustering.sizes.min()),
            "largest": int(clustering.sizes.max()),
        }
        for k, clustering in fit_best_clusterings(
            points, [k for k in k_values if k <= scaler.stations]
        ).items()
    ]
    schema = "k int, n_stations bigint, total_ss double, within_ss double, smallest bigint, largest bigint"
    return create_literal_df(profiles.sparkSession, rows, schema)


def learn_station_types(profiles: DataFrame) -> DataFrame:
    """Initialize k-means with each declared type's mean profile and label each station with its cluster's type."""
    points = _to_feature_vectors(profiles, ProfileScaler.fit(profiles))
    mean_point = array(
        *[avg(col("point")[index]) for index in range(len(PROFILE_FEATURES))]
    )
    labelled_df = points.filter(col("station_type").isin(*STATION_TYPES))
    initial_centres = dict(
        sorted(labelled_df.groupBy("station_type").agg(mean_point).collect())
    )
    if not initial_centres:
        schema = "station_id string, station_type string, learned_type string, distance double"
        return create_literal_df(profiles.sparkSession, [], schema)
    clustering = fit_from_centres(points, list(initial_centres.values()))
    return points.withColumn("cluster", clustering.cluster_of(col("point"))).select(
        "station_id",
        "station_type",
        lookup_label(list(initial_centres), col("cluster")).alias("learned_type"),
        snap_to_zero(clustering.distance(col("point"), col("cluster"))).alias(
            "distance"
        ),
    )


def detect_cluster_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fit clusters on the ``before`` profiles and flag stations whose ``after`` profile is in a different cluster."""
    if before.filter(is_complete()).isEmpty():
        schema = "station_id string, mean_before double, mean_after double, cluster_before int, cluster_after int"
        return create_literal_df(before.sparkSession, [], f"{schema}, moved boolean")
    clusterer = StationClusterer()
    columns = ["station_id", "mean_ridership", "cluster"]
    before_clusters = (
        clusterer.fit_clusters(before)
        .select(*columns)
        .toDF("station_id", "mean_before", "cluster_before")
    )
    after_clusters = (
        clusterer.assign(after)
        .select(*columns)
        .toDF("station_id", "mean_after", "cluster_after")
    )
    moved = (col("cluster_before") != col("cluster_after")).alias("moved")
    return before_clusters.join(after_clusters, "station_id").select(
        "station_id",
        "mean_before",
        "mean_after",
        "cluster_before",
        "cluster_after",
        moved,
    )
