"""Session queries: filtering, metrics, summaries and sampling."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import filters, sampling, sessions, visits
from shoptrail.plans import analyses
from shoptrail.queries.preparation import WATCHED_CATEGORIES, WATCHED_KEYWORDS
from shoptrail.sources.tables import (
    read_clean_actions,
    read_clean_events,
    read_clean_users,
)

WORKING_AGE_WOMEN = {"min_age": 18, "max_age": 64, "sex": "female"}


def filter_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user profiles of working-age women."""
    return filters.filter_users(read_clean_users(spark, data_dir), **WORKING_AGE_WOMEN)


def cohort_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actions by working-age women."""
    return filters.filter_cohort_actions(
        read_clean_actions(spark, data_dir), filter_users(spark, data_dir)
    )


def matching_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actions in sessions that search a watched keyword or click a watched category."""
    actions = read_clean_actions(spark, data_dir)
    return filters.filter_matching_sessions(
        actions, WATCHED_KEYWORDS, WATCHED_CATEGORIES
    )


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute start time, end time, duration, depth and action count per session."""
    return sessions.session_metrics(read_clean_actions(spark, data_dir))


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of session counts by duration and depth, including unknown users' sessions."""
    return sessions.session_stats(session_metrics(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions in each of the nine duration buckets."""
    return sessions.duration_histogram(session_metrics(spark, data_dir))


def step_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions in each of the six depth buckets."""
    return sessions.step_histogram(session_metrics(spark, data_dir))


def session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session stats for working-age women, filtered by watched keywords or categories."""
    return analyses.session_job(
        read_clean_actions(spark, data_dir),
        read_clean_users(spark, data_dir),
        keywords=WATCHED_KEYWORDS,
        categories=WATCHED_CATEGORIES,
        **WORKING_AGE_WOMEN,
    )


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's time range, duration, depth, keywords and clicked categories."""
    return sessions.session_summary(read_clean_actions(spark, data_dir))


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 100 session IDs."""
    return sampling.sample_sessions(read_clean_actions(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summaries of 100 sampled sessions."""
    return analyses.extract_job(read_clean_actions(spark, data_dir))[0]


def session_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actions in 100 sampled sessions, flattened for export."""
    return analyses.extract_job(read_clean_actions(spark, data_dir))[1]


def stratified_session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 1,000 sessions, stratified by hour of day in proportion to traffic."""
    return sampling.stratified_session_sample(read_clean_actions(spark, data_dir))


def segment_session_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube session count, duration and depth by sex, profession and city, with subtotals."""
    actions = read_clean_actions(spark, data_dir)
    users = read_clean_users(spark, data_dir)
    return sessions.segment_session_cube(actions, users)


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events on a 30-minute inactivity gap, for comparison with source session IDs."""
    return visits.sessionize_by_gap(read_clean_events(spark, data_dir))
