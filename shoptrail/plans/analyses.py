"""Notebook entry points for the six analyses. They need no task table and persist no results."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shoptrail.operators import baskets, filters, paths, profiles, sampling, sessions
from shoptrail.operators.categories import TOP_K, category_counts, top_categories
from shoptrail.workspace import materialize


def session_job(
    actions: DataFrame,
    users: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    keywords: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    **user_filters,
) -> DataFrame:
    """Count a cohort's sessions by duration and depth, passing ``user_filters`` to ``filter_users``."""
    cohort = filters.filter_users(users, **user_filters)
    cohort_actions = filters.filter_cohort_actions(
        filters.filter_dates(actions, start, end), cohort
    )
    session_actions = filters.filter_matching_sessions(
        cohort_actions, keywords, categories
    )
    return sessions.session_stats(sessions.session_metrics(session_actions))


def category_job(
    actions: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Return the top ``k`` categories by clicks, orders and payments in a date range."""
    return top_categories(category_counts(filters.filter_dates(actions, start, end)), k)


def conversion_job(
    actions: DataFrame,
    flow: paths.Flow,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Compute the session conversion rate from each page in ``flow`` directly to the next."""
    return paths.page_conversion(filters.filter_dates(actions, start, end), flow)


def extract_job(
    actions: DataFrame,
    n: int = 100,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Sample ``n`` sessions active in a date range; return their summaries and all their actions."""
    sampled_sessions = sampling.sample_sessions(
        filters.filter_dates(actions, start, end), n
    )
    sampled_sessions = materialize(sampled_sessions, "drawn-sessions")
    return sessions.session_summary(actions, sampled_sessions), sessions.session_detail(
        actions, sampled_sessions
    )


def profile_job(activity: DataFrame) -> DataFrame:
    """Summarise user tiers from typed events or actions, ordered by descending user count."""
    if "event_type" in activity.columns:
        tiers = profiles.assign_user_tiers(profiles.aggregate_user_totals(activity))
    else:
        tiers = profiles.assign_user_tiers(
            profiles.user_features_from_actions(activity), vip_spend=None
        )
    return profiles.tier_summary(tiers).orderBy(desc("user_count"), "user_level")


def association_job(
    events: DataFrame,
    min_support: float = baskets.MIN_SUPPORT,
    min_confidence: float = baskets.MIN_CONFIDENCE,
    k: int = baskets.TOP_RULES,
) -> DataFrame:
    """Return the top ``k`` association rules between categories purchased by the same users."""
    rules = baskets.association_rules(
        baskets.build_purchase_baskets(events), min_support, min_confidence
    )
    return baskets.top_rules(baskets.flatten_rules(rules), k)
