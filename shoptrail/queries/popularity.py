"""Popularity queries for categories, products and search keywords."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import categories, search
from shoptrail.plans import analyses
from shoptrail.queries.preparation import REPORTING_PERIOD
from shoptrail.sources.tables import read_clean_actions


def category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per category."""
    return categories.count_category_clicks(read_clean_actions(spark, data_dir))


def category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per category."""
    return categories.count_category_orders(read_clean_actions(spark, data_dir))


def category_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per category."""
    return categories.count_category_payments(read_clean_actions(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category."""
    return categories.category_counts(read_clean_actions(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories over the full log."""
    return categories.top_categories(category_counts(spark, data_dir))


def category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories for the reporting period."""
    return analyses.category_job(read_clean_actions(spark, data_dir), *REPORTING_PERIOD)


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most active sessions in each of the top 10 categories."""
    return categories.top_sessions_per_category(read_clean_actions(spark, data_dir))


def city_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per city."""
    return categories.city_top_products(read_clean_actions(spark, data_dir))


def search_keyword_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches and subsequent clicks, orders and payments per keyword."""
    return search.search_keyword_outcomes(read_clean_actions(spark, data_dir))
