"""Session duration, depth and activity metrics.

A session is the set of actions sharing a supplied ``session_id``; rows without one are excluded.
Sessions are aggregated in two phases, so the final task for a very large session receives a few
partial aggregates instead of all its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    lower,
)

from shoptrail import schemas
from shoptrail.functions.buckets import DURATION_BUCKETS, STEP_BUCKETS
from shoptrail.functions.numbers import bitset_bit, bitset_block
from shoptrail.functions.predicates import has
from shoptrail.functions.text import join_sorted
from shoptrail.functions.times import seconds_between
from shoptrail.operators import reports
from shoptrail.operators.cleaning import NO_CLICK_SENTINEL
from shoptrail.operators.combining import join_lookup, semi_join
from shoptrail.operators.shaping import rows_of

SEGMENT_COLUMNS = ("sex", "professional", "city")


def _single_action_partial_metrics() -> dict[str, Column]:
    return {
        "page_block": bitset_block("page_id"),
        "page_bits": bitset_bit(col("page_id")),
        "start_time": col("action_time"),
        "end_time": col("action_time"),
        "action_count": lit(1),
    }


def merge_partial_metrics(
    partial_metrics: DataFrame, by: Sequence[str] = (), bitset_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge partial metrics into one row per ``by`` group, session and block of 64 page ids.

    The columns in ``bitset_cols`` are merged with a bitwise OR, like the page bitset.
    """
    return partial_metrics.groupBy(*by, "session_id", "page_block").agg(
        bit_or("page_bits").alias("page_bits"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("action_count").alias("action_count"),
        *(bit_or(name).alias(name) for name in bitset_cols),
    )


def compute_partial_metrics(
    actions: DataFrame, by: Sequence[str] = (), bitset_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute fixed-size partial session metrics that can be merged in any order."""
    return merge_partial_metrics(
        actions.withColumns(_single_action_partial_metrics()), by, bitset_cols
    )


def finalize_session_metrics(
    partial_metrics: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate merged partial metrics into one row per session, including any ``extra_aggs``."""
    return (
        partial_metrics.filter(has("session_id"))
        .groupBy(*by, "session_id")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            seconds_between(F.min("start_time"), F.max("end_time")).alias(
                "visit_length"
            ),
            coalesce(F.sum(bit_count("page_bits")), lit(0)).alias("step_length"),
            F.sum("action_count").alias("action_count"),
            *extra_aggs,
        )
    )


def session_metrics(actions: DataFrame) -> DataFrame:
    """Compute session times, ``visit_length`` (seconds) and ``step_length`` (distinct pages)."""
    return finalize_session_metrics(compute_partial_metrics(actions))


def session_stats(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the session count and the 15 histogram counters; always one row if ``by`` is empty."""
    duration = col("visit_length")
    depth = col("step_length")
    return metrics.groupBy(*by).agg(
        count("*").alias("session_count"),
        *(
            count_if(bucket.holds(duration)).alias(bucket.counter)
            for bucket in DURATION_BUCKETS
        ),
        *(
            count_if(bucket.holds(depth)).alias(bucket.counter)
            for bucket in STEP_BUCKETS
        ),
    )


def duration_histogram(metrics: DataFrame) -> DataFrame:
    """Count sessions in each of the nine duration buckets, including empty buckets."""
    return reports.duration_report(session_stats(metrics))


def step_histogram(metrics: DataFrame) -> DataFrame:
    """Count sessions in each of the six depth buckets, including empty buckets."""
    return reports.step_report(session_stats(metrics))


def session_summary(
    actions: DataFrame, session_ids: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return session metrics with distinct keywords and clicked categories, comma-separated.

    Keywords and categories are deduplicated across tasks in the shuffle that merges the partial
    metrics, so a session's final task collects little more than its output row.
    """
    if session_ids is not None:
        actions = semi_join(actions, session_ids, "session_id")
    attributes = {
        "keyword": col("search_keyword"),
        "category": col("click_category_id"),
    }
    exploded_actions = actions.select(
        *by,
        "session_id",
        rows_of(_single_action_partial_metrics(), attributes),
    ).filter(has("action_count") | has("keyword") | has("category"))
    return finalize_session_metrics(
        merge_partial_metrics(exploded_actions, [*by, *attributes]),
        by,
        join_sorted(collect_set("keyword")).alias("search_keywords"),
        join_sorted(collect_set("category")).alias("click_category_ids"),
    )


def flatten_actions(actions: DataFrame, *leading_cols: str) -> DataFrame:
    """Format actions for export: ``leading_cols`` first, -1 for no click, arrays as strings."""
    return actions.select(
        *leading_cols,
        "user_id",
        "session_id",
        "page_id",
        "action_time",
        "search_keyword",
        coalesce("click_category_id", lit(str(NO_CLICK_SENTINEL))).alias(
            "click_category_id"
        ),
        coalesce("click_product_id", lit(NO_CLICK_SENTINEL)).alias("click_product_id"),
        *(array_join(name, ",").alias(name) for name in schemas.ID_LIST_COLUMNS),
    )


def session_detail(actions: DataFrame, session_ids: DataFrame) -> DataFrame:
    """Return all actions of the selected sessions, flattened for export.

    Additional columns of ``session_ids``, such as the task that selected a session, come first.
    """
    selected_actions = join_lookup(actions, session_ids.distinct(), ["session_id"])
    return flatten_actions(
        selected_actions,
        *(name for name in session_ids.columns if name != "session_id"),
    )


def segment_session_cube(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of session counts and mean duration and depth by sex, profession and city.

    A session belongs to the segment of every profile of each of its users, but is counted once per
    output row, so subtotals are not additive. ``level`` is a grouping bitmask: 4, 2 and 1 mark
    sex, profession and city as rolled up. Rolled-up dimensions are shown as ``*``.
    """
    dimensions = (
        coalesce(name, lit("unknown")).alias(name) for name in SEGMENT_COLUMNS
    )
    segments = (
        users.withColumn("sex", lower("sex")).select("user_id", *dimensions).distinct()
    )
    session_users = actions.filter(has("session_id", "user_id")).select(
        "session_id", "user_id"
    )
    session_segments = (
        join_lookup(session_users.distinct(), segments, ["user_id"])
        .drop("user_id")
        .distinct()
    )

    def build_grouping_set(level: int) -> dict[str, object]:
        column_bits = zip(SEGMENT_COLUMNS, (4, 2, 1), strict=True)
        return {"level": level} | {
            c: "*" if level & bit else col(c) for c, bit in column_bits
        }

    return (
        session_segments.join(session_metrics(actions), "session_id")
        .select(
            "session_id",
            "visit_length",
            "step_length",
            rows_of(*map(build_grouping_set, range(8))),
        )
        .distinct()
        .groupBy("level", *SEGMENT_COLUMNS)
        .agg(
            count("*").alias("sessions"),
            avg(coalesce("visit_length", lit(0))).alias("avg_visit_length"),
            avg("step_length").alias("avg_step_length"),
        )
    )
