"""Cluster reps by volume, tracking and punctuality."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop

from lanewright.operators.reuse import checkpoint_eagerly, sized
from lanewright.operators.scoring import COUNTERS

# The cap on counted loads bounds the distinct scorecards (9 million for a cap of 300), so a fixed
# partition count is enough. It also makes the seeded initialization reproducible across clusters.
NUM_TRAINING_PARTITIONS = 8


def segment_reps(scores: DataFrame, num_segments: int = 4, seed: int = 0) -> DataFrame:
    """Assign each rep with counted loads to a k-means segment; segment 1 has the fewest loads.

    The features are the log of the load count and the tracked and on-time shares, each
    standardized. Reps with identical counters are fitted as one weighted point.
    """
    load_count = col("load_counter")
    active_reps = checkpoint_eagerly(
        scores.filter(load_count > 0).select("user_id", *COUNTERS)
    )
    shares = {
        "tracked_share": col("track_counter") / load_count,
        "ontime_share": col("ontime_counter") / load_count,
    }
    raw_features = [log(load_count), *shares.values()]
    moments = active_reps.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in raw_features)
    ).first()
    # Round off floating-point noise, which depends on task completion order.
    scaled_features = [
        (
            (feature - round(mean, 9)) / round(stddev, 9)
            if round(stddev or 0, 9)
            else lit(0.0)
        )
        for feature, (mean, stddev) in zip(raw_features, moments, strict=True)
    ]
    features = array_to_vector(array(*scaled_features))
    distinct_scores = (
        active_reps.groupBy(*COUNTERS)
        .count()
        .repartition(NUM_TRAINING_PARTITIONS, *COUNTERS)
    )
    points = sized(
        distinct_scores.sortWithinPartitions(*COUNTERS).withColumn("features", features)
    )

    segment = lit(1)
    if points.size > 1:
        kmeans = KMeans(
            k=min(num_segments, points.size), seed=seed, weightCol="count", tol=0.01
        )
        model = kmeans.fit(points.rows)
        centroids = [tuple(centroid) for centroid in model.clusterCenters()]
        active_reps = model.transform(active_reps.withColumn("features", features))
        segment_numbers = [
            sorted(centroids).index(centroid) + 1 for centroid in centroids
        ]
        segment = lit(segment_numbers)[col("prediction")]
    return active_reps.withColumns({**shares, "segment_no": segment}).select(
        "user_id", "load_counter", *shares, "segment_no"
    )
