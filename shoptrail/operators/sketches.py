"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling the full log."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from shoptrail.functions.predicates import has, is_event
from shoptrail.functions.times import utc_date
from shoptrail.operators.pairing import generate_tiled_pairs
from shoptrail.operators.shaping import rows_of, drop_null_timestamps
from shoptrail.workspace import materialize

# Base-2 logarithms of the sketch sizes. Their standard errors are about 1.1% and 0.8%.
REACH_PRECISION = 13
AUDIENCE_PRECISION = 14
AUDIENCES_PER_BAND = 64
PERCENTILES = (25, 50, 90, 99)
MERGE_SALT_BUCKETS = 256


def _merge_salt() -> Column:
    """Return a salt based on the input partition ID, so no single task merges all large sketches."""
    return (spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")


def daily_reach_sketches(
    events: DataFrame, precision: int = REACH_PRECISION
) -> DataFrame:
    """Build HyperLogLog sketches of ``users`` and ``sessions`` per category and UTC ``day``."""
    return (
        drop_null_timestamps(events, "event_time")
        .groupBy("category", utc_date("event_time").alias("day"))
        .agg(
            hll_sketch_agg("user_id", precision).alias("users"),
            hll_sketch_agg("user_session", precision).alias("sessions"),
        )
    )


def category_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and sessions per category by day, by month and overall (``all``)."""
    day = col("day").cast("string")
    period = explode(array(day, substring(day, 1, 7), lit("all")))
    estimates = (
        hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in ("users", "sessions")
    )
    return (
        daily_sketches.withColumn("period", period)
        .groupBy("category", "period")
        .agg(*estimates)
    )


def session_quantiles(
    metrics: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of session duration and depth per UTC start date.

    Each value comes from an actual session. Its rank differs from the exact rank by at most
    ``rank_error`` times that day's session count.
    """
    metric_names = ("visit_length", "step_length")
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    daily_quantiles = (
        metrics.filter(has("start_time"))
        .groupBy(utc_date("start_time").alias("day"))
        .agg(
            count("*").alias("sessions"),
            *(
                percentile_approx(name, fractions, accuracy).alias(name)
                for name in metric_names
            ),
        )
    )
    row_specs = (
        {
            "metric": name,
            "percentile": p,
            "sessions": col("sessions"),
            "value": col(name)[i],
        }
        for name in metric_names
        for i, p in enumerate(percentiles)
    )
    return daily_quantiles.select("day", rows_of(*row_specs))


def heavy_products(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: all products with at least ``min_share`` of views, none below half that.

    A single-pass frequent-items sketch tracking ``16 / min_share`` products has a count error below
    a quarter of the threshold, so the cutoff is set at three quarters of the threshold.
    """
    views = events.filter(is_event("view") & has("product_id"))
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    sketch = expr(f"approx_top_k_accumulate(product_id, {max_tracked})")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        views.select("product_id", _merge_salt())
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("views"))
        .groupBy(lit("all"))
        .agg(top_k.alias("leaders"), F.sum("views").alias("total_views"))
        .select(inline("leaders").alias("product_id", "views"), "total_views")
        .filter(col("views") >= col("total_views") * min_share * 0.75)
    )


def audience_overlap(
    events: DataFrame, precision: int = AUDIENCE_PRECISION
) -> DataFrame:
    """Estimate, for each pair of categories, how many users viewed both and how many viewed either.

    Events are aggregated to one theta sketch per category, so only the sketches are paired.
    """
    audiences = (
        events.filter(is_event("view") & has("user_id"))
        .select("category", "user_id", _merge_salt())
        .groupBy("category", "lane")
        .agg(theta_sketch_agg("user_id", precision).alias("sketch"))
        .groupBy("category")
        .agg(theta_union_agg("sketch", precision).alias("sketch"))
        .withColumn("users", theta_sketch_estimate("sketch"))
    )
    audiences = materialize(audiences, "audiences")
    num_bands = audiences.count() // AUDIENCES_PER_BAND + 1
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        generate_tiled_pairs(audiences, (), "category", lit(num_bands))
        .withColumn("shared_users", least(intersection_size, "users_a", "users_b"))
        .withColumn(
            "either_users", col("users_a") + col("users_b") - col("shared_users")
        )
        .select("category_a", "category_b", "shared_users", "either_users")
    )
