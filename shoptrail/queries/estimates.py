"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators import categories, prepare, sessions, sketches
from shoptrail.queries.preparation import TRIAL_SAMPLE_FRACTION, sample_events
from shoptrail.sources.tables import read_clean_actions, read_clean_events
from shoptrail.workspace import materialize


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct users and sessions per category via sketches."""
    daily_sketches = sketches.daily_reach_sketches(read_clean_events(spark, data_dir))
    return sketches.category_reach(materialize(daily_sketches, "daily-reach"))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily lower quartile, median and tail quantiles of session duration and depth."""
    return sketches.session_quantiles(
        sessions.session_metrics(read_clean_actions(spark, data_dir))
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 0.1% of all views."""
    return sketches.heavy_products(read_clean_events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of viewers shared by each pair of categories."""
    return sketches.audience_overlap(read_clean_events(spark, data_dir))


def sampled_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 10 categories from the 1% sample, with counts scaled to the full log."""
    counts = categories.category_counts(
        prepare.events_to_actions(sample_events(spark, data_dir))
    )
    scaled_cols = {
        name: col(name) * round(1 / TRIAL_SAMPLE_FRACTION) for name in categories.COUNTS
    }
    top_categories = categories.top_categories(counts.withColumns(scaled_cols))
    return top_categories.select("rank", "category_id", *categories.COUNTS)
