"""Station profiling and k-means clustering."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railtide.models import clustering
from railtide.models.clustering import StationClusterer
from railtide.operators import profiles
from railtide.plans import inputs
from railtide.plans.reports import write_statistics
from railtide.schemas import STATION_HOUR_KEYS, get_existing_columns, require_columns
from railtide.scratch import materialize, new_scratch_dir
from railtide.sources.loaders import read_source, build_station_series
from railtide.sources.tables import get_table_path, write_table

log = logging.getLogger(__name__)


def _fit_clusterer(
    series: DataFrame, n_clusters: int = len(clustering.CLUSTER_LABELS)
) -> StationClusterer:
    clusterer = StationClusterer(n_clusters)
    clusterer.build_station_profiles(series)
    clusterer.fit_clusters()
    return clusterer


def _materialize_profiles(series: DataFrame) -> DataFrame:
    return materialize(profiles.station_profiles(series), "station-profiles")


def run_clustering(
    spark: SparkSession,
    source: str,
    output: str,
    n_clusters: int = len(clustering.CLUSTER_LABELS),
    file_format: str | None = None,
) -> DataFrame:
    """Profile and cluster stations, writing the cluster ``assignments`` and the excluded stations (``left_out``)."""
    source_df = read_source(spark, source, "station data", file_format)
    require_columns(source_df, ["station_id"], "the data to cluster")
    counts = source_df.select(
        *get_existing_columns(
            source_df, ["reading_id", *STATION_HOUR_KEYS, "ridership"]
        )
    )
    clusterer = _fit_clusterer(build_station_series(counts), n_clusters)
    n_excluded = write_table(clusterer.left_out(), f"{output}/left_out").count()
    log.info(
        "Stations per cluster: %s; %d are listed in %s/left_out",
        clusterer.clustering.sizes,
        n_excluded,
        output,
    )
    assignments = clusterer.assignments()
    write_table(assignments, f"{output}/assignments")
    return assignments


def station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's ridership level, time-of-day pattern, weekend effect and variability."""
    return profiles.station_profiles(
        inputs.station_grid(spark, data_dir, carry=["station_type"])
    )


def standardized_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the nine clustering features for stations with a complete profile."""
    profiles_df = _materialize_profiles(inputs.station_grid(spark, data_dir))
    z_scores = [
        score.alias(name)
        for name, score in profiles.ProfileScaler.fit(profiles_df).scores().items()
    ]
    return profiles_df.filter(profiles.is_complete()).select("station_id", *z_scores)


def cluster_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station to one of four clusters."""
    return run_clustering(
        spark,
        get_table_path(data_dir, "station_hours"),
        new_scratch_dir(spark, "clusters"),
    )


def cluster_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the size and typical profile of each station cluster."""
    summary = _fit_clusterer(
        inputs.station_grid(spark, data_dir)
    ).characterize_clusters(decimals=None)
    return write_statistics(
        summary, output or new_scratch_dir(spark, "cluster-summary")
    )


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations in each cluster, including empty clusters."""
    return _fit_clusterer(inputs.station_grid(spark, data_dir)).cluster_sizes()


def unclustered_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations excluded from clustering and their missing features."""
    return profiles.incomplete_profiles(
        profiles.station_profiles(inputs.station_grid(spark, data_dir))
    )


def cluster_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station cluster's average ridership by hour of day."""
    return _fit_clusterer(inputs.station_grid(spark, data_dir)).hourly_curves()


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized feature values of each cluster centroid."""
    return _fit_clusterer(inputs.station_grid(spark, data_dir)).centroids()


def cluster_type_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between the fitted clusters and the declared station types."""
    return _fit_clusterer(
        inputs.station_grid(spark, data_dir, carry=["station_type"])
    ).type_agreement()


def refine_station_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each station's type using k-means initialized from the declared types."""
    series = inputs.station_grid(spark, data_dir, carry=["station_type"])
    return clustering.learn_station_types(_materialize_profiles(series))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fit for k = 2 to 8 to help choose the number of clusters."""
    return clustering.compare_cluster_counts(
        _materialize_profiles(inputs.station_grid(spark, data_dir))
    )


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stations that changed cluster in the last 30 days, using clusters fitted on the earlier data."""
    split_df = inputs.split_station_grid(spark, data_dir)
    profiles_df = materialize(
        profiles.station_profiles(split_df, by=["split"]), "station-profiles"
    )
    return clustering.detect_cluster_drift(
        profiles_df.filter(col("split") == "train"),
        profiles_df.filter(col("split") == "test"),
    )
