"""Behavioural segments learned by k-means, as an alternative to the rule-based engagement tiers."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seekerlens import vocabulary as v
from seekerlens.functions.labels import is_event_type
from seekerlens.plans.concurrency import run_concurrently
from seekerlens.plans.lineage import materialize
from seekerlens.plans.rollup import event_count, aggregate_per_user

# The count features used for clustering, mapped to the event type that each one counts.
COUNTED_TYPES = {
    "sessions": v.SESSION_START,
    "job_searches": v.JOB_SEARCH,
    "job_views": v.JOB_VIEW,
    "job_applies": v.JOB_APPLY,
    "invites": v.INTERVIEW_INVITE,
}

Centres = list[list[float]]


def train_clusters(
    events: DataFrame, model_path: str, clusters: int = 3, attempts: int = 3
) -> DataFrame:
    """Cluster users on ln(1 + count), save the centres, and assign each user a `cluster_id`.

    Clusters are numbered from 1 in ascending order of activity.
    """
    users = materialize(_count_user_activity(events))
    centres = sorted(_fit_centres(users, clusters, attempts), key=sum)
    centres_df = events.sparkSession.range(1).select(
        F.posexplode(F.lit(centres)).alias("place", "centre")
    )
    centres_df.select((F.col("place") + 1).alias("cluster_id"), "centre").write.parquet(
        model_path
    )
    return _assign_clusters(users, centres)


def assign_clusters(events: DataFrame, model_path: str) -> DataFrame:
    """Assign each user in `events` the `cluster_id` of the nearest saved centre."""
    centre_rows = sorted(events.sparkSession.read.parquet(model_path).collect())
    return _assign_clusters(
        _count_user_activity(events), [row.centre for row in centre_rows]
    )


def _count_user_activity(events: DataFrame) -> DataFrame:
    counts = [
        event_count(name, is_event_type(kind)) for name, kind in COUNTED_TYPES.items()
    ]
    return aggregate_per_user(events, counts)


def _log_count_features() -> list[Column]:
    return [F.log1p(name) for name in COUNTED_TYPES]


def _fit_centres(users: DataFrame, clusters: int, attempts: int) -> Centres:
    """Return the lowest-cost k-means centres, fitted on distinct points weighted by user count."""
    features = array_to_vector(F.array(*_log_count_features())).alias("features")
    points = materialize(
        users.groupBy(*COUNTED_TYPES).count().select(features, "count")
    )
    first_points = [
        row.features.toArray().tolist() for row in points.take(clusters + 1)
    ]
    if len(first_points) <= clusters:
        return first_points or [[0.0] * len(COUNTED_TYPES)]

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default initialisation favours outliers and would give bots their own cluster.
        kmeans = KMeans(
            k=clusters, weightCol="count", initMode="random", maxIter=100, tol=1e-3
        )
        return kmeans.setSeed(seed).fit(points)

    models = run_concurrently(users.sparkSession, fit_kmeans, range(attempts)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _assign_clusters(users: DataFrame, centres: Centres) -> DataFrame:
    point = _log_count_features()
    distances = F.array(
        *(sum((x - c) ** 2 for x, c in zip(point, centre)) for centre in centres)
    )
    nearest = F.array_position(distances, F.array_min(distances))
    return users.withColumn("cluster_id", nearest.cast("int"))
