"""Segment shops by weekly sales pattern, using k-means on the share of lines per weekday."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.lines import is_dated
from tillbook.plans.workspace import materialize, run_concurrently

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def build_weekly_profiles(sales: DataFrame, min_lines: int = 100) -> DataFrame:
    """Compute the fraction of lines on each weekday, for shops with at least `min_lines` dated `lines`."""
    weekday = F.weekday("sale_date")
    shares = [
        (F.count_if(weekday == day) / F.count("*")).alias(name)
        for day, name in enumerate(WEEKDAYS)
    ]
    profiles = (
        sales.filter(is_dated())
        .groupBy("shop_id")
        .agg(F.count("*").alias("lines"), *shares)
    )
    return profiles.filter(F.col("lines") >= min_lines)


def with_segments(
    profiles: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Add a zero-based `segment` label to each profile, ordered by the centroid's Monday share, ascending.

    K-means can converge to a poor local optimum, so it is run `num_restarts` times and the lowest-cost model is kept.
    """
    features = materialize(
        VectorAssembler(inputCols=WEEKDAYS, outputCol="features").transform(profiles)
    )
    # MLlib fails unless initialization finds k distinct points. Each initialization step finds at least one more.
    k = features.select(*WEEKDAYS).distinct().limit(num_segments).count()
    if k < 2:
        return features.select(*profiles.columns, F.lit(0).alias("segment"))
    fit_tasks = [
        partial(
            KMeans(k=k, initSteps=k, seed=seed, maxIter=200, tol=1e-7).fit, features
        )
        for seed in range(num_restarts)
    ]
    model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features).select(
        *profiles.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return the number of `shops` and the mean profile for each segment."""
    means = [F.avg(name).alias(name) for name in WEEKDAYS]
    return segmented.groupBy("segment").agg(F.count("*").alias("shops"), *means)
