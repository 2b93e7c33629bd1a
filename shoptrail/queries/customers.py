"""User queries: features, value tiers, RFM scores, retention and identity linking."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import commerce, linking, profiles
from shoptrail.plans import analyses
from shoptrail.sources.tables import read_clean_actions, read_clean_events


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's views, carts, purchases, spend, active days, sessions and value tier."""
    return profiles.assign_user_tiers(
        profiles.build_user_features(read_clean_events(spark, data_dir))
    )


def user_features_from_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's pages, orders, payments and value tier from the action log (no prices)."""
    features = profiles.user_features_from_actions(read_clean_actions(spark, data_dir))
    return profiles.assign_user_tiers(features, vip_spend=None)


def user_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's value tier with only the totals used to assign it."""
    return profiles.assign_user_tiers(
        profiles.aggregate_user_totals(read_clean_events(spark, data_dir))
    )


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and mean spend per value tier, largest tier first."""
    return analyses.profile_job(read_clean_events(spark, data_dir))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month user transitions between value tiers."""
    return profiles.tier_migration(read_clean_events(spark, data_dir))


def tier_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value tier's category affinity relative to all buyers."""
    return profiles.tier_category_affinity(read_clean_events(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return profiles.rfm_scores(read_clean_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort of new users in each subsequent week."""
    return commerce.weekly_retention(read_clean_events(spark, data_dir))


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of user IDs connected by shared sessions, such as households."""
    return linking.linked_users(read_clean_events(spark, data_dir))
