"""Segment municipalities using k-means on their share of establishments in each activity division."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.functions.establishments import division
from firmlake.models.common import MAX_ITERATIONS, warn_if_not_converged
from firmlake.operators.relate import count_by, lookup_join
from firmlake.plans.extract import Extract
from firmlake.session import run_concurrently
from firmlake.sources.scratch import materialize, materialize_with_metric

# K-means only finds a local optimum, so run it with this many seeds and keep the best model.
KMEANS_RUNS = 4


def build_activity_profiles(
    establishments: DataFrame, min_establishments: int
) -> DataFrame:
    """Return the establishment count and ``profile`` of each municipality with at least ``min_establishments``.

    A profile is an array of shares per division. Division codes have two characters, so the array stays small.
    """
    counts = count_by(establishments, ["cod_municipio", division()], "rows")
    with_totals = counts.withColumn(
        "establishments", F.sum("rows").over(Window.partitionBy("cod_municipio"))
    )
    eligible_counts = materialize(
        with_totals.filter(F.col("establishments") >= min_establishments)
    )
    shares = F.collect_list(
        F.struct("division", F.col("rows") / F.col("establishments"))
    )
    distributions = eligible_counts.groupBy("cod_municipio", "establishments").agg(
        F.map_from_entries(shares).alias("mix")
    )
    divisions = eligible_counts.agg(F.sort_array(F.collect_set("division"))).scalar()
    profile = F.transform(
        "divisions", lambda code: F.coalesce(F.try_element_at("mix", code), F.lit(0.0))
    )
    return distributions.withColumn("divisions", divisions).select(
        "cod_municipio", "establishments", profile.alias("profile")
    )


def segment_municipalities(
    establishments: DataFrame, segments: int, min_establishments: int
) -> DataFrame:
    """Return each eligible municipality with its ``segment`` and squared ``distance`` to the segment's centroid."""
    profiles = build_activity_profiles(establishments, min_establishments)
    profiles, distinct_profile_count = materialize_with_metric(
        profiles, F.count_distinct("profile")
    )
    segments = min(segments, distinct_profile_count)
    if segments <= 1:
        return profiles.selectExpr(
            "cod_municipio", "establishments", "0 AS segment", "0D AS distance"
        )

    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    assignments = _fit_best_kmeans(features_df, segments).transform(features_df)
    group_cols = ["cod_municipio", "establishments", "segment"]
    exploded = assignments.select(
        *group_cols, F.posexplode("profile").alias("place", "share")
    )
    centroids = exploded.groupBy("segment", "place").agg(F.avg("share").alias("mean"))
    squared_diff = (F.col("share") - F.col("mean")) ** 2
    return (
        lookup_join(exploded, centroids, ["segment", "place"])
        .groupBy(*group_cols)
        .agg(F.sum(squared_diff).alias("distance"))
    )


def _fit_best_kmeans(features_df: DataFrame, segments: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the most non-empty clusters, then the lowest cost."""

    def fit(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        # MLlib fails if initialization finds fewer than k distinct centroids; each step finds at least one more.
        kmeans = KMeans(
            k=segments,
            initSteps=segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            predictionCol="segment",
        )
        model = kmeans.fit(features_df)
        warn_if_not_converged("a start of k-means", model.summary.numIter)
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        return (-non_empty_count, model.summary.trainingCost), model

    runs = run_concurrently(
        features_df.sparkSession, [partial(fit, seed) for seed in range(KMEANS_RUNS)]
    )
    return min(runs, key=lambda run: run[0])[1]


def municipality_segments(
    spark: SparkSession,
    extract_dir: str,
    segments: int = 6,
    min_establishments: int = 10,
) -> DataFrame:
    """Cluster municipalities into economic segments by the activity distribution of their active establishments."""
    return segment_municipalities(
        Extract(spark, extract_dir).active_establishments(),
        segments,
        min_establishments,
    )
