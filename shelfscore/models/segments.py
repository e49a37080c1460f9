"""Cluster readers by their star rating distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.models.holdout import STARS, star_ratings
from shelfscore.operators.ratings import deduplicate_ratings
from shelfscore.plans.scratch import materialize, materialize_with_metrics

SHARE_COLUMNS = [f"share_{stars}" for stars in STARS]


def star_profiles(ratings: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Compute the star rating distribution of each reader with at least ``min_ratings`` deduplicated ratings."""
    by_user = deduplicate_ratings(star_ratings(ratings), "user_id", "rating").groupBy(
        "user_id"
    )
    shares = (
        (F.count_if(F.col("rating") == stars) / F.count("*")).alias(f"share_{stars}")
        for stars in STARS
    )
    return by_user.agg(F.count("*").alias("rating_count"), *shares).filter(
        F.col("rating_count") >= min_ratings
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a zero-based k-means cluster ID, ``segment``, to each row of :func:`star_profiles`.

    Small rating counts produce many duplicate profiles, so the model is fitted on the distinct profiles,
    weighted by reader count.
    """
    profiles = materialize(profiles, "profiles")
    weighted = (
        profiles.groupBy(*SHARE_COLUMNS).count().sortWithinPartitions(*SHARE_COLUMNS)
    )
    distinct_profiles, metrics = materialize_with_metrics(
        weighted, "distinct-profiles", profiles=F.count("*")
    )
    num_segments = min(num_segments, metrics["profiles"])
    if num_segments < 2:
        return profiles.withColumn("segment", F.lit(0))
    assemble_features = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
        seed=seed,
    )
    return (
        kmeans.fit(assemble_features(distinct_profiles))
        .transform(assemble_features(profiles))
        .drop("features")
    )


def segment_centres(assignments: DataFrame) -> DataFrame:
    """Return the reader count (``readers``) and centroid of each segment."""
    return assignments.groupBy("segment").agg(
        F.count("*").alias("readers"),
        *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
    )
