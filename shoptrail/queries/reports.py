"""Dashboard reports built from stored task results."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import reports
from shoptrail.queries import tasks


def duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session task's duration histogram with labels and percentages."""
    return reports.duration_share(tasks.session_stats_job(spark, data_dir))


def step_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session task's depth histogram with labels."""
    return reports.step_report(tasks.session_stats_job(spark, data_dir))


def category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's top categories as chart series of clicks, orders and payments."""
    return reports.category_series(tasks.top_categories_job(spark, data_dir))


def conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session task's conversion percentages, flagging the best and worst steps."""
    return reports.conversion_report(tasks.page_conversion_job(spark, data_dir))


def tier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile task's tiers by size, with their percentage of all users."""
    return reports.tier_share(tasks.user_profile_job(spark, data_dir))


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each association task's rules, numbered and with metrics rounded for display."""
    return reports.rule_report(tasks.association_job(spark, data_dir))
