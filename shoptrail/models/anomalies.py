"""Anomaly detection for crawler and bot traffic that skews session statistics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    percentile_approx,
    struct,
    try_divide,
)

from shoptrail.functions.predicates import has, is_event
from shoptrail.functions.times import seconds_between, time_bucket
from shoptrail.workspace import materialize

FEATURES = ("events", "products", "duration_seconds", "events_per_minute")
TYPICAL, HIGH = 0.5, 0.99
ANOMALY_THRESHOLD = 2.0
# Floor the spread so that, for near-constant features, a score of 1 still needs twice the median.
MIN_SPREAD = math.log(2)


def compute_session_features(events: DataFrame) -> DataFrame:
    """Compute each session's event, product and purchase counts, duration and event rate.

    The event rate counts only minutes with at least one event.
    """
    active_minutes = count_distinct(time_bucket("event_time", 60))
    return (
        events.filter(has("user_session"))
        .groupBy(col("user_session").alias("session_id"))
        .agg(
            count("*").alias("events"),
            count_distinct("product_id").alias("products"),
            seconds_between(F.min("event_time"), F.max("event_time")).alias(
                "duration_seconds"
            ),
            try_divide(count("event_time"), active_minutes).alias("events_per_minute"),
            count_if(is_event("purchase")).alias("purchases"),
        )
        .fillna(0)
    )


def detect_session_anomalies(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each session's features, anomaly ``score``, ``reason`` and ``is_unusual`` flag.

    The baseline is each feature's median and 99th percentile, which are robust to outliers. On a
    log scale, a feature scores 0 at the median and 1 at the 99th percentile. A session's ``score``
    is its highest feature score, and ``reason`` names that feature.
    """
    sessions = materialize(compute_session_features(events), "session-traits")
    quantiles = (
        percentile_approx(log1p(feature), [TYPICAL, HIGH], 2000) for feature in FEATURES
    )
    baselines = sessions.agg(*quantiles).first()
    scores = []
    for feature, baseline in zip(FEATURES, baselines, strict=True):
        median, p99 = baseline or (0.0, 0.0)
        score = (log1p(feature) - median) / max(p99 - median, MIN_SPREAD)
        scores.append(struct(score.alias("score"), lit(feature).alias("reason")))
    scored = sessions.withColumn("worst", greatest(*scores)).select(
        *sessions.columns, "worst.*"
    )
    return scored.withColumn("is_unusual", col("score") >= threshold)
