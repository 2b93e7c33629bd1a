"""Site navigation queries: page transitions, funnels and paths."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import browsing, page_value, paths, sequences
from shoptrail.plans import analyses
from shoptrail.queries.preparation import REPORTING_PERIOD
from shoptrail.sources.tables import read_clean_actions, read_clean_events

CHECKOUT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session, time and page of each action with a non-null session and page."""
    return paths.extract_page_visits(read_clean_actions(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page visit with the previous page in the same session."""
    return paths.page_transitions(page_visits(spark, data_dir))


def flow_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitions that advance one step in the checkout flow."""
    return paths.flow_transitions(page_transitions(spark, data_dir), CHECKOUT_FLOW)


def page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per page."""
    return paths.page_reach(page_visits(spark, data_dir))


def transition_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per page transition."""
    return paths.transition_reach(page_transitions(spark, data_dir))


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step-to-step conversion rates of the checkout flow over the full log."""
    return paths.page_conversion(read_clean_actions(spark, data_dir), CHECKOUT_FLOW)


def conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step-to-step conversion rates of the checkout flow for the reporting period."""
    return analyses.conversion_job(
        read_clean_actions(spark, data_dir), CHECKOUT_FLOW, *REPORTING_PERIOD
    )


def page_hop_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate of every observed page-to-page transition."""
    return paths.page_hop_rates(page_visits(spark, data_dir))


def ordered_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session funnel for the checkout flow, allowing other pages between steps."""
    return sequences.ordered_page_funnel(page_visits(spark, data_dir), CHECKOUT_FLOW)


def entry_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach, entries, exits, bounces and mean dwell time per page."""
    return paths.entry_exit_pages(page_visits(spark, data_dir))


def top_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent three-page paths, as candidate flows to track."""
    return paths.top_page_paths(page_visits(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine page sequences that occur in at least 5% of sessions, allowing gaps."""
    return sequences.frequent_page_sequences(page_visits(spark, data_dir))


def page_payment_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visitor on each page eventually pays."""
    return page_value.page_payment_probability(read_clean_actions(spark, data_dir))


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product by its centrality in the browsing graph."""
    return browsing.product_browse_rank(read_clean_events(spark, data_dir))
