"""User value profiling: behavioural features, value tiers and RFM scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    size,
    trunc,
    unix_date,
    when,
)

from shoptrail import schemas
from shoptrail.functions.numbers import magnitude_bucket, rounded_mean, integer_divide
from shoptrail.functions.predicates import has, is_event
from shoptrail.functions.times import utc_date
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.ranking import compute_range_offsets
from shoptrail.operators.shaping import rows_of, drop_null_timestamps
from shoptrail.workspace import materialize

# Value tier thresholds.
VIP_MIN_PURCHASES = 5
VIP_SPEND_THRESHOLD = 100
HIGH_VALUE_MIN_PURCHASES = 2
REGULAR_MIN_VIEWS = 3

INACTIVE = "inactive"
RFM_GRADES = 5


def purchase_total() -> Column:
    """Return the exact sum of purchase prices over typed events, treating null prices as 0."""
    return coalesce(F.sum(when(is_event("purchase"), col("price"))), lit(0))


def sales_aggregates() -> list[Column]:
    """Return ``views``, ``carts``, ``purchases`` and ``revenue`` aggregates for typed events."""
    counts = (
        count_if(is_event(t)).alias(f"{t}s") for t in ("view", "cart", "purchase")
    )
    return [*counts, purchase_total().alias("revenue")]


def aggregate_user_totals(
    events: DataFrame, by: Sequence[Column | str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate additive totals per user. Spend stays decimal so totals can be merged exactly."""
    counts = (
        count_if(is_event(t)).alias(f"{t}_count") for t in ("view", "cart", "purchase")
    )
    spend = purchase_total().cast(schemas.MONEY).alias("total_spend")
    return (
        events.filter(has("user_id"))
        .groupBy("user_id", *by)
        .agg(*counts, spend, *extra_aggs)
    )


def build_user_features(events: DataFrame) -> DataFrame:
    """Return per-user totals with distinct counts of active UTC days and sessions."""
    return aggregate_user_totals(
        events,
        (),
        count_distinct(utc_date("event_time")).alias("active_days"),
        count_distinct("user_session").alias("session_count"),
    )


def user_features_from_actions(actions: DataFrame) -> DataFrame:
    """Count each user's distinct pages, orders and payments. Spend is 0: actions have no prices."""
    return (
        actions.filter(has("user_id"))
        .groupBy("user_id")
        .agg(
            count_distinct("page_id").alias("view_count"),
            count_if(size("order_product_ids") > 0).alias("cart_count"),
            count_if(size("pay_product_ids") > 0).alias("purchase_count"),
            lit(0).cast(schemas.MONEY).alias("total_spend"),
        )
    )


def assign_user_tiers(
    features: DataFrame, vip_spend: int | None = VIP_SPEND_THRESHOLD
) -> DataFrame:
    """Add each user's first matching tier as ``user_level`` and cast spend to double.

    ``vip_spend=None`` skips the spend check, for features without prices. The ``potential`` and
    ``regular`` tiers require zero purchases, so a user with exactly one purchase is ``silent``.
    """
    purchases = col("purchase_count")
    meets_vip_spend = (
        lit(True) if vip_spend is None else col("total_spend") >= vip_spend
    )
    tier = (
        when((purchases >= VIP_MIN_PURCHASES) & meets_vip_spend, "vip")
        .when(purchases >= HIGH_VALUE_MIN_PURCHASES, "high_value")
        .when((purchases == 0) & (col("cart_count") > 0), "potential")
        .when((purchases == 0) & (col("view_count") >= REGULAR_MIN_VIEWS), "regular")
        .otherwise("silent")
    )
    spend = col("total_spend").cast("double")
    return features.withColumns({"user_level": tier, "total_spend": spend})


def tier_summary(tiers: DataFrame) -> DataFrame:
    """Return the user count and mean spend, rounded to cents, for each non-empty tier."""
    spend = F.sum(col("total_spend").cast(schemas.MONEY))
    return tiers.groupBy("user_level").agg(
        count("*").alias("user_count"),
        rounded_mean(spend, count("*")).alias("avg_spend"),
    )


def tier_migration(events: DataFrame) -> DataFrame:
    """Count users per tier transition between consecutive months that both have events.

    Tiers are computed independently per month. A user with no events in a month is ``inactive``.
    """
    month = trunc(utc_date("event_time"), "month").alias("month")
    tiers = assign_user_tiers(
        aggregate_user_totals(drop_null_timestamps(events, "event_time"), [month])
    )
    tier = col("user_level")
    transition_rows = rows_of(
        {"month": col("month"), "to_level": tier},
        {"month": add_months("month", 1), "from_level": tier},
    )
    transitions = (
        tiers.select("user_id", transition_rows)
        .groupBy("user_id", "month")
        .agg(
            F.max("from_level").alias("from_level"), F.max("to_level").alias("to_level")
        )
        .groupBy("month", "from_level", "to_level")
        .agg(count("*").alias("user_count"))
    )
    month_window = Window.partitionBy("month")
    has_both_months = (
        least(
            count("from_level").over(month_window), count("to_level").over(month_window)
        )
        > 0
    )
    valid_transitions = (
        transitions.withColumn("comparable", has_both_months)
        .filter("comparable")
        .drop("comparable")
    )
    return valid_transitions.fillna(INACTIVE, ["from_level", "to_level"])


def tier_category_affinity(events: DataFrame) -> DataFrame:
    """Aggregate purchases per tier and category, with affinity (in-tier share / overall share)."""
    purchases = events.filter(is_event("purchase"))
    # A buyer's tier does not depend on views or carts, so only purchases need to be read.
    tiers = assign_user_tiers(aggregate_user_totals(purchases)).select(
        "user_id", "user_level"
    )
    tier_categories = (
        join_lookup(aggregate_user_totals(purchases, ["category"]), tiers, ["user_id"])
        .groupBy("user_level", "category")
        .agg(
            F.sum("purchase_count").alias("purchases"),
            count("*").alias("buyers"),
            F.sum("total_spend").cast("double").alias("revenue"),
        )
    )
    tier_categories = materialize(tier_categories, "tier-categories")
    tier_totals = tier_categories.groupBy("user_level").agg(
        F.sum("purchases").alias("tier_purchases")
    )
    tier_share = col("purchases") / col("tier_purchases")
    category_purchases = F.sum("purchases").over(Window.partitionBy("category"))
    overall_share = (
        category_purchases / tier_categories.agg(F.sum("purchases")).scalar()
    )
    return tier_categories.join(broadcast(tier_totals), "user_level").select(
        *tier_categories.columns, (tier_share / overall_share).alias("affinity")
    )


def _compute_score_thresholds(
    df: DataFrame, metrics: dict[str, Column], num_grades: int
) -> DataFrame:
    """Compute the exact lower bound (``lowest``) of each ``grade`` for each metric (``merit``).

    A value's grade is ``1 + floor(num_grades * share of rows with a lower value)``. Those rows are
    counted from a histogram of distinct values, partitioned by magnitude bucket.
    """
    values = (
        {"merit": name, "value": v.cast(schemas.MONEY)} for name, v in metrics.items()
    )
    histogram = (
        df.select(rows_of(*values))
        .groupBy("merit", "value")
        .agg(count("*").alias("rows"))
        .withColumn("range", magnitude_bucket(col("value")))
    )
    range_window = Window.partitionBy("merit", "range").orderBy("value")
    rows_below = col("rows_before") + F.sum("rows").over(range_window) - col("rows")
    return (
        histogram.join(
            compute_range_offsets(histogram, ["merit"], col("rows")), ["merit", "range"]
        )
        .withColumn(
            "grade", integer_divide(rows_below * num_grades, col("group_rows")) + 1
        )
        .groupBy("merit", "grade")
        .agg(F.min("value").alias("lowest"))
    )


def rfm_scores(events: DataFrame, num_grades: int = RFM_GRADES) -> DataFrame:
    """Score each buyer on recency, frequency and spend by the share of buyers ranked lower.

    Ties get equal scores. Only the score thresholds are collected to the driver.
    """
    buyers = materialize(
        drop_null_timestamps(
            events.filter(is_event("purchase") & has("user_id")), "event_time"
        )
        .groupBy("user_id")
        .agg(
            utc_date(F.max("event_time")).alias("last_day"),
            count("*").alias("frequency"),
            purchase_total().alias("monetary"),
        ),
        "buyers",
    )
    metrics = {
        "r_score": unix_date("last_day"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    scores = dict.fromkeys(metrics, lit(1))
    for metric, grade, threshold in _compute_score_thresholds(
        buyers, metrics, num_grades
    ).collect():
        scores[metric] = greatest(
            scores[metric], when(metrics[metric] >= threshold, grade)
        )
    return buyers.select(
        "user_id",
        datediff(buyers.agg(F.max("last_day")).scalar(), "last_day").alias(
            "recency_days"
        ),
        "frequency",
        col("monetary").cast("double"),
        *(score.alias(name) for name, score in scores.items()),
    )
