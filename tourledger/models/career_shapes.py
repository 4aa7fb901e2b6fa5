"""Similarity search and clustering on feature vectors of each established player's first two years."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourledger.analytics.history import filter_dated_rows
from tourledger.functions.columns import sum_of
from tourledger.operators.joins import broadcast_if_small
from tourledger.operators.neighbours import nearest_neighbours
from tourledger.scratch import checkpoint, checkpoint_and_count
from tourledger.sources.documents import publish_parquet

PERIODS = 8
PERIOD_DAYS = 91
MIN_WEEKS = 26


def filter_singles_points(rankings: DataFrame) -> DataFrame:
    """Return singles rankings with a valid date, a player ID and non-negative points."""
    return filter_dated_rows(
        rankings.filter("ranking_type = 'singles' AND points >= 0"), ["player_id"]
    )


def build_career_vectors(rankings: DataFrame) -> DataFrame:
    """Build a vector of ln(1 + peak points) per period since debut for players with enough singles weeks."""
    debut = F.min("day").over(Window.partitionBy("player_id"))
    period = F.col("period")
    points = F.col("points")
    peaks = (
        F.log1p(F.max(F.when(period == index, points).otherwise(0)))
        for index in range(PERIODS)
    )
    return (
        filter_singles_points(rankings)
        .withColumn("period", F.floor(F.datediff("day", debut) / PERIOD_DAYS))
        .groupBy("player_id")
        .agg(F.count("*").alias("weeks"), F.array(*peaks).alias("career_vector"))
        .filter(F.col("weeks") >= MIN_WEEKS)
        .drop("weeks")
    )


def similar_careers(vectors: DataFrame, count: int = 5) -> DataFrame:
    """Find each player's `count` nearest neighbours by career vector, using exact search."""
    neighbours = nearest_neighbours(
        checkpoint(vectors.toDF("id", "vector")), PERIODS, count
    )
    return neighbours.toDF("player_id", "place", "neighbour_id", "vector_distance")


def cluster_careers(
    vectors: DataFrame, centroids_path: str, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster career vectors with k-means and compute each player's distance to their cluster centroid.

    Cluster centroids and sizes are written to `centroids_path`.
    """
    vectors, player_count = checkpoint_and_count(vectors)
    if player_count:
        features = vectors.withColumn("features", array_to_vector("career_vector"))
        predictions = (
            KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.02)
            .fit(features)
            .transform(features)
        )
    else:
        predictions = vectors.withColumn("prediction", F.lit(0))
    assigned = predictions.select(
        *vectors.columns, F.col("prediction").cast("bigint").alias("cluster_no")
    )

    vector = F.col("career_vector")
    centroid = F.col("centre")
    means = F.array(*(F.avg(vector[period]) for period in range(PERIODS)))
    centroids = assigned.groupBy("cluster_no").agg(
        means.alias("centre"), F.count("*").alias("player_count")
    )
    saved_centroids = broadcast_if_small(
        publish_parquet(centroids, centroids_path), num_clusters
    )
    distance = F.sqrt(
        sum_of((vector[period] - centroid[period]) ** 2 for period in range(PERIODS))
    )
    return assigned.join(saved_centroids, "cluster_no").select(
        *assigned.columns, distance.alias("centre_distance")
    )
