"""Jobs of the site clustering: features, z-scores, K-means labels, centres and map layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.operators import clustering as km
from evmarket.session import new_run_dir, path_join, stored
from evmarket.sources import tables as src

SWEEP = tuple(range(1, 15))


def standardize_features(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Clustering candidates with their z-scored latitude, longitude and power."""
    return km.standardize_features(km.complete_features(src.scan_stations(spark, root), code))


def _stored_features(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """The same, from a narrow copy of the candidates: a fit reads them several times, and all stations only once."""
    return km.standardize_features(stored(km.complete_features(src.scan_stations(spark, root), code), "candidates"))


def _labelled(spark: SparkSession, root: str, k: int, starts: int, sweep: Sequence[int], code: str = "BR"):
    z = _stored_features(spark, root, code)
    centres, inertia = km.fit_sites(z, k=k, sweep=sweep, starts=starts)
    return km.assign_clusters(z, centres), inertia


def kmeans_assign(spark: SparkSession, root: str, k: int = 10, starts: int = 10) -> DataFrame:
    """Each clustering candidate with its cluster (best of ``starts`` fits)."""
    labelled, _ = _labelled(spark, root, k, starts, ())
    return labelled.select("id", "latitude", "longitude", "power_kw", "cluster")


def kmeans_elbow(spark: SparkSession, root: str, sweep: Sequence[int] = SWEEP, starts: int = 10) -> DataFrame:
    """(k, inertia): the clustering cost for every number of clusters, to choose how many sites to propose."""
    z = _stored_features(spark, root)
    _, inertia = km.fit_sites(z, k=min(sweep), sweep=sweep, starts=starts)
    rows = [] if z.isEmpty() else sorted(inertia.items())
    return spark.createDataFrame(rows, "k int, inertia double")


def cluster_centers(spark: SparkSession, root: str, k: int = 10, starts: int = 10) -> DataFrame:
    """Cluster centres in original units with their member counts."""
    labelled, _ = _labelled(spark, root, k, starts, ())
    return km.cluster_centers(labelled)


def cluster_map_layer(spark: SparkSession, root: str, k: int = 10, starts: int = 10) -> DataFrame:
    """Labelled stations and centres as one WKT point table."""
    labelled, _ = _labelled(spark, root, k, starts, ())
    return km.cluster_map_layer(labelled, km.cluster_centers(labelled))


def site_clustering(
    spark: SparkSession,
    root: str,
    k: int = 10,
    sweep: Sequence[int] = SWEEP,
    starts: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """The clustering job: sweep inertia over ``sweep``, fit ``k``, write every output.

    Writes ``inertia`` (k, inertia), ``stations`` (labelled), ``centres`` and ``map_layer``
    under ``out_dir`` and returns the centres.
    """
    out_dir = out_dir or new_run_dir(spark, "site_clustering")
    labelled, inertia = _labelled(spark, root, k, starts, sweep)
    sweep_df = spark.createDataFrame(sorted(inertia.items()), "k int, inertia double")
    sweep_df.coalesce(1).write.mode("overwrite").parquet(path_join(out_dir, "inertia"))
    stations_path = path_join(out_dir, "stations")
    labelled.select("id", "latitude", "longitude", "power_kw", *km.Z_FEATURES, "cluster").write.mode(
        "overwrite"
    ).parquet(stations_path)
    stations = spark.read.parquet(stations_path)
    centres = km.cluster_centers(stations)
    centres_path = path_join(out_dir, "centres")
    centres.write.mode("overwrite").parquet(centres_path)
    km.cluster_map_layer(stations, spark.read.parquet(centres_path)).write.mode("overwrite").parquet(
        path_join(out_dir, "map_layer")
    )
    return spark.read.parquet(centres_path).orderBy(F.col("cluster"))
