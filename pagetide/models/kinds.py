"""K-means clustering of creators by the volume and type of pages they create."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.workspace import materialize

log = logging.getLogger(__name__)

NUM_CLUSTERS = 5
CREATOR_FEATURES = {
    "volume": "log10(count(*))",
    "redirect_share": "count_if(page_is_redirect) / count(*)",
    "article_share": "count_if(page_namespace = 0) / count(*)",
    "minor_share": "count_if(rev_minor_edit) / count(*)",
}

_MAX_FIT_ATTEMPTS = 10
# Stop retrying once the clusters leave at most this fraction of the variance unexplained.
_GOOD_FIT_THRESHOLD = 0.4


def build_creator_features(events: DataFrame) -> DataFrame:
    """Compute ``CREATOR_FEATURES`` for each user id from deduplicated records."""
    columns = (
        "user_id",
        "record_id",
        "page_is_redirect",
        "page_namespace",
        "rev_minor_edit",
    )
    pages = filter_not_null(flatten_events(events, *columns), "user_id").distinct()
    return pages.groupBy("user_id").agg(*named_exprs(**CREATOR_FEATURES))


def cluster_creators(events: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each user's features and ``cluster_id``.

    Most users create only a few pages, so many have identical features. The model is fitted on
    the much smaller set of distinct feature vectors, weighted by user count. All ``num_clusters``
    clusters are used if there are enough distinct vectors.
    """
    users = materialize(build_creator_features(events))
    points = materialize(
        users.groupBy(*CREATOR_FEATURES).agg(*named_exprs(users="double(count(*))"))
    )
    sum_of_squares_sql = " + ".join(
        f"sum(users * {feature} * {feature}) - pow(sum(users * {feature}), 2) / sum(users)"
        for feature in CREATOR_FEATURES
    )
    k, total_cost = points.selectExpr(
        f"least(count(*), {num_clusters})", sum_of_squares_sql
    ).first()
    if k < 2:
        return users.withColumn("cluster_id", lit(0))
    model = _fit_kmeans(
        _with_features(points), k, good_cost=_GOOD_FIT_THRESHOLD * total_cost
    )
    return model.transform(_with_features(users)).drop("features")


def _fit_kmeans(points: DataFrame, k: int, good_cost: float) -> KMeansModel:
    """Return the best model from up to ``_MAX_FIT_ATTEMPTS`` fits.

    A single fit can leave a cluster empty or converge to a poor local optimum.
    """
    kmeans = KMeans(
        k=k, weightCol="users", predictionCol="cluster_id", maxIter=100, tol=5e-4
    )
    models: dict[tuple[int, float], KMeansModel] = {}
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = (
            kmeans.setSeed(seed)
            .setInitMode("random" if seed else "k-means||")
            .fit(points)
        )
        num_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        models[num_empty, cost] = model
        if not num_empty and cost <= good_cost:
            break
    num_empty, _ = best_key = min(models)
    if num_empty:
        log.warning(
            "%d of %d kinds have no creator after %d starts",
            num_empty,
            k,
            _MAX_FIT_ATTEMPTS,
        )
    return models[best_key]


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*CREATOR_FEATURES)))
