"""Gap-based sessionization of user activity into visits, independent of the source session IDs.

Time is bucketed by the inactivity gap, so a user's rows in one bucket always belong to the same
visit. Each bucket is pre-aggregated to one *span*, which limits a user's window partition to 48
spans per day at the default gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, when

from shoptrail.functions.predicates import has
from shoptrail.functions.times import seconds_between, time_bucket
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.shaping import drop_null_timestamps
from shoptrail.workspace import materialize

INACTIVITY_GAP_SECONDS = 1800


def aggregate_activity_spans(
    df: DataFrame, time_col: str, gap_seconds: int, by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Compute start time, end time and ``aggs`` per user, time bucket (``stretch``) and ``by``."""
    return (
        drop_null_timestamps(df.filter(has("user_id")), time_col)
        .groupBy("user_id", time_bucket(time_col, gap_seconds).alias("stretch"), *by)
        .agg(
            F.min(time_col).alias("start_time"),
            F.max(time_col).alias("end_time"),
            *aggs,
        )
    )


def span_bounds() -> list[Column]:
    """Return aggregate expressions for the ``start_time`` and ``end_time`` of a group of spans."""
    return [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]


def assign_visit_numbers(
    user_spans: DataFrame, gap_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Add ``visit_no``, incremented when inactivity exceeds ``gap_seconds``. Spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = when(
        seconds_between(prev_max_end, "start_time") <= gap_seconds, 0
    ).otherwise(1)
    flagged_spans = user_spans.withColumn("_opens", is_new_visit)
    return flagged_spans.withColumn("visit_no", F.sum("_opens").over(user_window)).drop(
        "_opens"
    )


def sessionize_by_gap(
    events: DataFrame, gap_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Return one row per visit with its event count and number of distinct source session IDs."""
    bucket_keys = ["user_id", "stretch"]
    session_spans = aggregate_activity_spans(
        events, "event_time", gap_seconds, ("user_session",), count("*").alias("events")
    )
    session_spans = materialize(session_spans, "spans")
    numbered_spans = assign_visit_numbers(
        session_spans.groupBy(*bucket_keys).agg(*span_bounds()), gap_seconds
    )
    return (
        join_lookup(
            session_spans, numbered_spans.select(*bucket_keys, "visit_no"), bucket_keys
        )
        .groupBy("user_id", "visit_no")
        .agg(
            *span_bounds(),
            F.sum("events").alias("event_count"),
            count_distinct("user_session").alias("supplied_sessions"),
        )
    )
