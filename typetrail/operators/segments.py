"""Segment players by clustering sessions on error rate, miss rate and typing speed."""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.functions.events import has_time_per_char, is_event_type
from typetrail.operators.dedup import first_arrivals
from typetrail.schemas import TYPED_CORRECT, TYPED_INCORRECT, WORD_MISSED
from typetrail.session import checkpoint, run_concurrently

SESSION_METRICS = ("error_rate", "miss_rate", "ms_per_char")
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
KMEANS_RESTARTS = 3


def compute_session_metrics(events: DataFrame) -> DataFrame:
    """Compute ``SESSION_METRICS`` for each session with at least one timed word."""
    deduplicated = first_arrivals(
        events,
        "session_id",
        "event_type",
        F.when(has_time_per_char(), F.col("metadata.time_to_type_ms")).alias("millis"),
        F.when(has_time_per_char(), F.length("metadata.word")).alias("chars"),
        where=is_event_type(TYPED_CORRECT, TYPED_INCORRECT, WORD_MISSED),
    )
    correct, incorrect, missed = (
        F.count_if(is_event_type(name))
        for name in (TYPED_CORRECT, TYPED_INCORRECT, WORD_MISSED)
    )
    metrics = deduplicated.groupBy("session_id").agg(
        F.try_divide(incorrect, correct + incorrect).alias("error_rate"),
        F.try_divide(missed, correct + missed).alias("miss_rate"),
        (F.sum("millis") / F.sum("chars")).alias("ms_per_char"),
    )
    return metrics.filter(F.isnotnull("ms_per_char"))


def player_segments(events: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return ``compute_session_metrics`` with a ``segment`` assigned by k-means on the standardized metrics.

    Segments are numbered from the strongest players to the weakest, so the labels are comparable
    across runs.
    """
    sessions = checkpoint(compute_session_metrics(events))
    session_count, means, stddevs = sessions.agg(
        F.count("*"),
        F.array(*map(F.avg, SESSION_METRICS)),
        F.array(*map(F.stddev_pop, SESSION_METRICS)),
    ).first()
    if not session_count:
        return sessions.withColumn("segment", F.lit(0))
    z_scores = (
        (F.col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(SESSION_METRICS, means, stddevs)
    )
    features = sessions.withColumn("features", array_to_vector(F.array(*z_scores)))
    fit_tasks = (
        partial(KMeans(k=num_segments, seed=seed, tol=0.01).fit, features)
        for seed in range(KMEANS_RESTARTS)
    )
    model = min(
        run_concurrently(events.sparkSession, *fit_tasks),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    cluster_ranks = np.argsort(np.argsort(np.sum(model.clusterCenters(), axis=1)))
    segment = F.get(F.lit(cluster_ranks.tolist()), "prediction")
    return model.transform(features).select(*sessions.columns, segment.alias("segment"))
