"""Data quality checks for rows that the jobs would drop, miss or double-count."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from shoptrail.functions.predicates import has
from shoptrail.operators.cleaning import clean_actions, clean_events
from shoptrail.operators.shaping import (
    count_copies,
    get_shuffle_partitions,
    split_hot_keys,
    union_all,
)


def stage_counts(
    stages: Mapping[str, DataFrame], weight_col: str | None = None
) -> DataFrame:
    """Return the ``row_count`` of each named ``stage`` as a single lazy plan.

    For stages that contain ``weight_col``, the count is the sum of that column.
    """

    def count_rows(df: DataFrame) -> Column:
        return (
            coalesce(F.sum(weight_col), lit(0))
            if weight_col in df.columns
            else count("*")
        )

    return union_all(
        df.agg(lit(stage).alias("stage"), count_rows(df).alias("row_count"))
        for stage, df in stages.items()
    )


def _count_check_failures(
    group_counts: DataFrame, table_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Sum the failing rows per check over pre-aggregated groups of ``copies`` rows each."""
    counts = {**checks, "total_rows": col("copies")}
    return (
        group_counts.agg(
            *(coalesce(F.sum(n), lit(0)).alias(name) for name, n in counts.items())
        )
        .unpivot("total_rows", list(checks), "check_name", "bad_rows")
        .select(
            lit(table_name).alias("table_name"), "check_name", "bad_rows", "total_rows"
        )
    )


def _check_log_quality(
    table_name: str,
    raw_df: DataFrame,
    clean_fn: Callable[[DataFrame], DataFrame],
    session_col: str,
    time_col: str,
    known_users: DataFrame,
) -> DataFrame:
    copies = col("copies")
    deduplicated = union_all(map(count_copies, split_hot_keys(raw_df, "user_id")))
    user_counts = (
        clean_fn(deduplicated)
        .groupBy("user_id")
        .agg(
            F.sum(copies).alias("copies"),
            F.sum(when(~has(session_col), copies)).alias("no_session"),
            F.sum(when(~has(time_col), copies)).alias("bad_time"),
            F.sum(copies - 1).alias("repeated_row"),
        )
    )
    checks = {
        "no_user": when(~has("user_id"), copies),
        "no_session": col("no_session"),
        "bad_time": col("bad_time"),
        "unknown_user": when(has("user_id") & ~has("profiles"), copies),
        "repeated_row": col("repeated_row"),
    }
    return _count_check_failures(
        user_counts.join(known_users, "user_id", "left"), table_name, checks
    )


def input_quality_report(
    raw_events: DataFrame, raw_actions: DataFrame, raw_users: DataFrame
) -> DataFrame:
    """Return the number of failing rows for each input table and check.

    Duplicates are detected by comparing whole rows. Rows are partitioned by user, so a session's
    similar rows compress well in the shuffle and each user is aggregated in one task. Only rows
    with a hot user key are distributed across all tasks.
    """
    profile_counts = count_copies(raw_users.select("user_id"))
    # Each user shuffles only a few bytes, so the join partitions must not be coalesced by size.
    # Spark would optimize away a repartition to the profiles' existing partition count.
    num_partitions = 2 * get_shuffle_partitions(raw_users.sparkSession)
    known_users = profile_counts.withColumnRenamed("copies", "profiles").repartition(
        num_partitions, "user_id"
    )
    user_checks = {
        "no_user": when(~has("user_id"), col("copies")),
        "repeated_user": when(has("user_id"), col("copies") - 1),
    }
    log_specs = (
        ("shop_events", raw_events, clean_events, "user_session", "event_time"),
        ("visit_actions", raw_actions, clean_actions, "session_id", "action_time"),
    )
    log_reports = (_check_log_quality(*spec, known_users) for spec in log_specs)
    return union_all(
        [*log_reports, _count_check_failures(profile_counts, "user_info", user_checks)]
    )
