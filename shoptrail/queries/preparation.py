"""Input preparation queries: ingestion, type casting, validation, sampling and filtering."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.operators import (
    categories,
    cleaning,
    filters,
    prepare,
    quality,
    sampling,
)
from shoptrail.operators.shaping import union_all
from shoptrail.plans.inputs import StoredLog
from shoptrail.sources import deliveries
from shoptrail.sources.tables import (
    read_table,
    physical_row_id,
    read_clean_actions,
    read_clean_events,
    read_clean_users,
)
from shoptrail.workspace import new_scratch_path

TRIAL_SAMPLE_FRACTION = 0.01
WATCHED_KEYWORDS = ("spade", "HOSE", "Légère Spade", "Garden Kit")
WATCHED_CATEGORIES = ("1", "2", "3", "4", "5")
REPORTING_PERIOD = (dt.date(2024, 2, 1), dt.date(2024, 3, 31))
DELIVERIES = {
    "action_lines": deliveries.ACTION_FILES,
    "event_lines": deliveries.EVENT_FILES,
    "user_lines": deliveries.USER_FILES,
}


def _load_delivery_table(
    spark: SparkSession, data_dir: str, lines: str
) -> deliveries.DeliveryTable:
    table = deliveries.DeliveryTable(
        spark, new_scratch_path(spark, "deliveries"), DELIVERIES[lines]
    )
    table.load(read_table(spark, data_dir, lines))
    return table


def load_action_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered action files into a typed table, quarantining malformed lines."""
    return (
        _load_delivery_table(spark, data_dir, "action_lines")
        .rows()
        .drop("delivered_at")
    )


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered event files into a typed table, quarantining malformed lines."""
    return (
        _load_delivery_table(spark, data_dir, "event_lines").rows().drop("delivered_at")
    )


def load_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered user files into a typed table, quarantining malformed lines."""
    return (
        _load_delivery_table(spark, data_dir, "user_lines").rows().drop("delivered_at")
    )


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines from all three loads, unmodified, for correction upstream."""
    return union_all(
        _load_delivery_table(spark, data_dir, table_name)
        .quarantine()
        .select(lit(table_name).alias("table_name"), "*")
        for table_name in DELIVERIES
    )


def clean_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all action log rows with dates, timestamps, arrays and nulls parsed."""
    return read_clean_actions(spark, data_dir)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all event log rows with typed columns and a category for every event."""
    return read_clean_events(spark, data_dir)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user export rows with strings trimmed and blanks converted to null."""
    return read_clean_users(spark, data_dir)


def label_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the category label used by the analyses to otherwise unchanged raw events."""
    return cleaning.label_categories(read_table(spark, data_dir, "shop_events"))


def events_to_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the event log to an action log, mapping each product to its own page."""
    return prepare.events_to_actions(
        read_table(spark, data_dir, "shop_events"), n_products=None
    )


def prepare_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the actions and users derived from raw events, and return the stored actions."""
    stored_log = StoredLog(spark, new_scratch_path(spark, "log"))
    stored_log.add_actions_of(read_table(spark, data_dir, "shop_events"))
    return stored_log.actions.read()


def derive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive users from the event log, with deterministic placeholder demographics."""
    return prepare.derive_users(read_table(spark, data_dir, "shop_events"))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input that the jobs would drop, miss or double-count."""
    table_names = ("shop_events", "visit_actions", "user_info")
    return quality.input_quality_report(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def sample_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1% of raw event rows for trial runs; deterministic for the same input files."""
    raw_events = read_table(spark, data_dir, "shop_events")
    return sampling.sample_events(
        raw_events, TRIAL_SAMPLE_FRACTION, key=physical_row_id()
    )


def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions whose ``date`` falls within the reporting period."""
    return filters.filter_dates(read_clean_actions(spark, data_dir), *REPORTING_PERIOD)


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches for a watched keyword, ignoring case and surrounding whitespace."""
    actions = read_clean_actions(spark, data_dir)
    return filters.filter_in_list(actions, "search_keyword", WATCHED_KEYWORDS)


def filter_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that include a watched category."""
    actions = read_clean_actions(spark, data_dir)
    return filters.filter_list_overlap(
        actions, "order_category_ids", WATCHED_CATEGORIES
    )


def explode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the category and product IDs of orders and payments into one row per ID."""
    return categories.explode_ids(read_clean_actions(spark, data_dir))
