"""Machine learning queries. Predictions are evaluated on a holdout of the last 14 days."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    anomalies,
    next_page,
    propensity,
    recommendations,
    segments,
    similarity,
)
from shoptrail.sources.tables import read_clean_actions, read_clean_events


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments, alongside the five rule-based tiers."""
    return segments.user_segments(read_clean_events(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted purchase probability and actual outcome for the last 14 days."""
    return propensity.purchase_propensity(read_clean_events(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 products that each user had not interacted with before the last 14 days."""
    return recommendations.product_recommendations(read_clean_events(spark, data_dir))


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual final page and top 3 predictions for each session in the last 14 days."""
    return next_page.next_page_model(read_clean_actions(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's five nearest neighbours based on browsing behaviour."""
    return similarity.find_similar_products(read_clean_events(spark, data_dir))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each session and flag crawlers and scripts."""
    return anomalies.detect_session_anomalies(read_clean_events(spark, data_dir))
