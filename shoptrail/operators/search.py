"""Attribution of clicks, orders and payments to search keywords."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    last,
    lit,
    lower,
    max_by,
    size,
    when,
)

from shoptrail.functions.predicates import any_of, has
from shoptrail.operators.ordering import get_time_bucket
from shoptrail.operators.shaping import drop_null_timestamps, union_all


def search_keyword_outcomes(actions: DataFrame) -> DataFrame:
    """Count searches, sessions and attributed actions per lowercased keyword.

    An action is attributed to the latest search in its session at or before the same second. Ties
    within a second go to the lexicographically greatest keyword. Attribution runs within each
    half-hour time bucket (``leg``), so only the totals preceding a bucket's first search need a
    lookback to the session's earlier buckets.
    """
    outcomes = {
        "click_count": has("click_category_id"),
        "order_count": size("order_category_ids") > 0,
        "pay_count": size("pay_category_ids") > 0,
    }
    outcome_sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in outcomes]
    valid_actions = drop_null_timestamps(
        actions.filter(has("session_id")), "action_time"
    )
    valid_actions = valid_actions.withColumn("keyword", lower("search_keyword"))
    counts_per_second = (
        valid_actions.filter(has("keyword") | any_of(outcomes.values()))
        .groupBy("session_id", get_time_bucket("action_time"), "action_time")
        .agg(
            F.max("keyword").alias("keyword"),
            *(count_if(condition).alias(name) for name, condition in outcomes.items()),
        )
    )
    bucket_window = Window.partitionBy("session_id", "leg").orderBy("action_time")
    bucket_outcomes = (
        counts_per_second.withColumn(
            "keyword", last("keyword", ignorenulls=True).over(bucket_window)
        )
        .groupBy("session_id", "leg", "keyword")
        .agg(F.max("action_time").alias("until"), *outcome_sums)
    )
    lookback_window = (
        Window.partitionBy("session_id")
        .orderBy("leg")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_bucket_outcomes = (
        bucket_outcomes.groupBy("session_id", "leg")
        .agg(
            max_by("keyword", "until").alias("last_keyword"),
            *(F.sum(when(~has("keyword"), col(name))).alias(name) for name in outcomes),
        )
        .withColumn(
            "keyword", last("last_keyword", ignorenulls=True).over(lookback_window)
        )
    )
    search_counts = (
        valid_actions.filter(has("keyword"))
        .groupBy("keyword")
        .agg(
            count("*").alias("searches"), count_distinct("session_id").alias("sessions")
        )
    )
    return (
        union_all([search_counts, bucket_outcomes, cross_bucket_outcomes])
        .filter(has("keyword"))
        .groupBy("keyword")
        .agg(
            F.sum("searches").alias("searches"),
            F.sum("sessions").alias("sessions"),
            *outcome_sums,
        )
    )
