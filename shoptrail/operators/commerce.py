"""Traffic, funnel, cart abandonment and retention metrics computed from typed events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    trunc,
    try_divide,
    when,
)

from shoptrail.functions.predicates import has, is_event
from shoptrail.functions.times import (
    DAY_SECONDS,
    seconds_between,
    time_bucket,
    utc_date,
)
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.profiles import sales_aggregates
from shoptrail.operators.shaping import (
    computed_once,
    rows_of,
    drop_null_timestamps,
    union_all,
)

DAYS_PER_WEEK = 7


def daily_shop_metrics(events: DataFrame) -> DataFrame:
    """Compute traffic, revenue, and active, new and rolling 7-day users per UTC day.

    Each active day puts a user in the rolling window for seven days. Counting only the days not
    already covered by the user's previous activity turns the rolling distinct count into a sum.
    """
    events_with_day = drop_null_timestamps(events, "event_time").withColumn(
        "day", utc_date("event_time")
    )
    daily_sales = events_with_day.groupBy("day").agg(
        *sales_aggregates(), count_distinct("user_session").alias("sessions")
    )
    days_since_active = datediff(
        "day", lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    users_by_recency = (
        events_with_day.filter(has("user_id"))
        .select("user_id", "day")
        .distinct()
        .withColumn("days_away", days_since_active)
        .groupBy("day", "days_away")
        .agg(count("*").alias("users"))
    )
    day_offset = col("ahead")
    user_count = col("users")
    is_new = ~has("days_away")
    is_newly_covered = is_new | (col("days_away") + day_offset >= DAYS_PER_WEEK)
    user_metrics = (
        users_by_recency.withColumn("ahead", explode(lit(list(range(DAYS_PER_WEEK)))))
        .groupBy(date_add("day", day_offset).alias("day"))
        .agg(
            F.sum(when(day_offset == 0, user_count)).alias("users"),
            F.sum(when((day_offset == 0) & is_new, user_count)).alias("new_users"),
            F.sum(when(is_newly_covered, user_count)).alias("users_7d"),
        )
    )
    daily_metrics = daily_sales.join(user_metrics, "day", "left").fillna(
        0, ["users", "new_users", "users_7d"]
    )
    revenue = col("revenue").cast("double")
    return daily_metrics.select(
        "day",
        "views",
        "carts",
        "purchases",
        revenue,
        "users",
        "sessions",
        "new_users",
        "users_7d",
    )


def category_purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions at each stage of the view, cart, purchase funnel per category.

    A session converts if it has a cart event between its first view and its last purchase,
    inclusive. The first and last cart events are nearly always enough to determine this; the
    others are only looked up when those two fall on opposite sides of the interval.
    """
    keys = ["user_session", "category"]
    event_time = col("event_time")
    funnel_events = events.filter(is_event("view", "cart", "purchase"))
    funnel_events = computed_once(funnel_events, "user_session").filter(has(*keys))
    view_sessions = (
        funnel_events.groupBy(*keys)
        .agg(
            F.min(when(is_event("view"), event_time)).alias("first_view"),
            F.min(when(is_event("cart"), event_time)).alias("first_cart"),
            F.max(when(is_event("cart"), event_time)).alias("last_cart"),
            F.max(when(is_event("purchase"), event_time)).alias("last_purchase"),
        )
        .filter(has("first_view"))
    )
    first_view = col("first_view")
    last_purchase = col("last_purchase")
    first_cart = col("first_cart")
    last_cart = col("last_cart")
    stage_flags = view_sessions.select(
        "category",
        lit(True).alias("viewed"),
        (last_cart >= first_view).alias("carted"),
        (
            first_cart.between(first_view, last_purchase)
            | last_cart.between(first_view, last_purchase)
        ).alias("purchased"),
    )
    ambiguous_sessions = view_sessions.filter(
        (first_cart < first_view)
        & (first_view <= last_purchase)
        & (last_purchase < last_cart)
    )
    resolved_conversions = (
        join_lookup(
            funnel_events.filter(is_event("cart")).select(*keys, event_time),
            ambiguous_sessions,
            keys,
        )
        .filter(event_time.between(first_view, last_purchase))
        .select(*keys, lit(True).alias("purchased"))
        .distinct()
    )
    return (
        union_all([stage_flags, resolved_conversions])
        .groupBy("category")
        .agg(
            *(count_if(name).alias(name) for name in ("viewed", "carted", "purchased"))
        )
        .withColumn("cart_rate", try_divide("carted", "viewed"))
        .withColumn("purchase_rate", try_divide("purchased", "carted"))
    )


def abandoned_carts(events: DataFrame, timeout_seconds: int = DAY_SECONDS) -> DataFrame:
    """Return cart events whose user did not purchase the product within ``timeout_seconds``.

    Carts whose timeout has not elapsed by the latest event are excluded. Time is bucketed by the
    timeout, so each cart only needs checking against the last purchase in its bucket and the first
    in the next. This turns the range join into an equi-join with at most one match per cart.
    """
    event_time = col("event_time")
    join_keys = ["user_id", "product_id", "stretch"]
    valid_events = drop_null_timestamps(
        events.filter(has("user_id", "product_id")), "event_time"
    )
    bucket = time_bucket(event_time, timeout_seconds)
    bucket_rows = rows_of(
        {"stretch": bucket, "here": event_time},
        {"stretch": bucket - 1, "next": event_time},
    )
    purchases = (
        valid_events.filter(is_event("purchase"))
        .select("user_id", "product_id", bucket_rows)
        .groupBy(*join_keys)
        .agg(F.max("here").alias("last_here"), F.min("next").alias("first_next"))
    )
    carts = (
        valid_events.filter(is_event("cart"))
        .groupBy("user_id", "product_id", event_time.alias("cart_time"))
        .agg(F.max("price").alias("price"))
        .withColumn("stretch", time_bucket("cart_time", timeout_seconds))
    )
    timeout_elapsed = (
        seconds_between("cart_time", events.agg(F.max(event_time)).scalar())
        >= timeout_seconds
    )
    is_purchased = (col("last_here") >= col("cart_time")) | (
        seconds_between("cart_time", "first_next") <= timeout_seconds
    )
    return (
        join_lookup(carts.filter(timeout_elapsed), purchases, join_keys, "left")
        .filter(~is_purchased.eqNullSafe(True))
        .select("user_id", "product_id", "cart_time", "price")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts by first active week. Weeks start on Monday (UTC)."""
    week = trunc(utc_date("event_time"), "week").alias("week")
    week_no = (
        (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int").alias("week_no")
    )
    cohort_activity = (
        drop_null_timestamps(events.filter(has("user_id")), "event_time")
        .select("user_id", week)
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_no)
        .agg(count("*").alias("active_users"))
    )
    # Every user in a cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )
