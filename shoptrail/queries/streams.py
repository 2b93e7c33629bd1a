"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.queries.navigation import CHECKOUT_FLOW
from shoptrail.sources.tables import stream_table, read_clean_users
from shoptrail.streaming import actions, events
from shoptrail.workspace import new_scratch_path


def stream_prepare_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming raw events to the action log exactly once, and return the log."""
    job = events.PreparedActions(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "shop_events"))


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, dropping redelivered events."""
    job = events.DistinctEvents(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "shop_events"))


def stream_user_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running totals and value tier."""
    job = events.UserTiers(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "shop_events"))


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, carts, purchases and revenue per category over a one-hour sliding window."""
    job = events.CategoryWindows(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "shop_events"))


def stream_cart_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join purchases to their preceding cart events within a one-day window."""
    job = events.CartPurchases(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "shop_events"))


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories per day."""
    job = actions.DailyTopCategories(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "visit_actions"))


def stream_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known users' sessions by duration and depth."""
    job = actions.SessionStats(
        spark, new_scratch_path(spark, "stream"), read_clean_users(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "visit_actions"))


def stream_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step-to-step checkout conversion rates, corrected for late-arriving actions."""
    job = actions.PageConversion(
        spark, new_scratch_path(spark, "stream"), CHECKOUT_FLOW
    )
    return job.catch_up(stream_table(spark, data_dir, "visit_actions"))


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user actions on a 30-minute inactivity gap, with order and payment counts."""
    job = actions.GapSessions(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "visit_actions"))
