"""Derive an action log and a user table for shops that only have raw events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit, substring, trim, when

from shoptrail import schemas
from shoptrail.functions.numbers import map_id_to_range
from shoptrail.functions.predicates import has, is_event
from shoptrail.functions.text import clean_text, empty_list
from shoptrail.functions.times import parse_date, utc_date
from shoptrail.operators.cleaning import clean_events, parse_numeric_columns
from shoptrail.operators.shaping import computed_once

NUM_PRODUCT_PAGES = 200
NUM_CITY_IDS = 10

# Placeholder demographics of derived users: name prefixes, age range and label lists.
USERNAME_PREFIX = "kaggle_"
NAME_PREFIX = "user_"
AGES = range(18, 68)
PROFESSIONS = (
    "student",
    "office worker",
    "labourer",
    "freelancer",
    "teacher",
    "doctor",
    "merchant",
    "programmer",
    "designer",
    "operations",
)
CITIES = (
    "Beijing",
    "Shanghai",
    "Shenzhen",
    "Guangzhou",
    "Hangzhou",
    "Chengdu",
    "Wuhan",
    "Nanjing",
    "Chongqing",
    "Xi'an",
)
SEXES = ("male", "female")


def _with_date(raw: DataFrame) -> DataFrame:
    date = parse_date(substring(trim("event_time"), 1, 10))
    return raw.withColumns({"time_text": clean_text("event_time"), "date": date})


def dated_events(raw: DataFrame) -> DataFrame:
    """Return typed events with the timestamp string (``time_text``) and its parsed ``date``.

    The date may be valid even when the full timestamp is malformed.
    """
    return clean_events(_with_date(raw))


def with_day(events: DataFrame) -> DataFrame:
    """Add the UTC ``day`` column that partitions a stored log, unless it is already present."""
    return (
        events
        if "day" in events.columns
        else events.withColumn("day", utc_date("event_time"))
    )


def is_action() -> Column:
    """Check that a dated event has the user id and timestamp string required for an action."""
    return has("user_id", "time_text")


def dated_events_to_actions(
    events: DataFrame, n_products: int | None = NUM_PRODUCT_PAGES
) -> DataFrame:
    """Convert dated events to actions: views to clicks, carts to orders, purchases to payments."""
    page = (
        col("product_id")
        if n_products is None
        else map_id_to_range("product_id", n_products)
    )
    category = col("category")

    def build_id_array(event_type: str, id_col: Column) -> Column:
        should_include = is_event(event_type) & id_col.isNotNull()
        return when(should_include, array(id_col.cast("string"))).otherwise(
            empty_list()
        )

    schema_cols = {*schemas.STORED_EVENTS.names, *schemas.ACTIONS.names}
    return events.select(
        "date",
        "user_id",
        col("user_session").alias("session_id"),
        page.alias("page_id"),
        col("event_time").alias("action_time"),
        lit(None).cast("string").alias("search_keyword"),
        when(is_event("view"), category).alias("click_category_id"),
        when(is_event("view"), page).alias("click_product_id"),
        build_id_array("cart", category).alias("order_category_ids"),
        build_id_array("cart", page).alias("order_product_ids"),
        build_id_array("purchase", category).alias("pay_category_ids"),
        build_id_array("purchase", page).alias("pay_product_ids"),
        map_id_to_range("user_id", NUM_CITY_IDS).alias("city_id"),
        *(name for name in events.columns if name not in schema_cols),
    )


def events_to_actions(
    raw: DataFrame, n_products: int | None = NUM_PRODUCT_PAGES
) -> DataFrame:
    """Convert raw events to typed actions, parsing the date once regardless of downstream use.

    Events missing a user id or timestamp string are dropped, and unknown event types are kept as
    plain page visits. Products are mapped to ``n_products`` pages; if it is None, each product is
    its own page.
    """
    events = clean_events(computed_once(_with_date(raw), "date"))
    return dated_events_to_actions(events.filter(is_action()), n_products)


def derive_users(
    raw: DataFrame,
    professions: Sequence[str] = PROFESSIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Return one row per user in the event log, with placeholder attributes hashed from the id.

    The attributes are synthetic and deterministic per user. They exist so cohort filters can run.
    """
    user_id_str = col("user_id").cast("string")

    def prefix_user_id(prefix: str) -> Column:
        return concat(lit(prefix), user_id_str)

    def hash_to_index(salt: str, num_choices: int) -> Column:
        return F.abs(F.hash(prefix_user_id(salt)) % num_choices)

    def hash_to_label(salt: str, labels: Sequence[str]) -> Column:
        return lit(list(labels))[hash_to_index(salt, len(labels))]

    user_ids = (
        parse_numeric_columns(raw.select("user_id"), schemas.RAW_EVENTS)
        .filter(has("user_id"))
        .distinct()
    )
    return user_ids.select(
        "user_id",
        prefix_user_id(USERNAME_PREFIX).alias("username"),
        prefix_user_id(NAME_PREFIX).alias("name"),
        (hash_to_index("", len(AGES)) + AGES.start).alias("age"),
        hash_to_label("p", professions).alias("professional"),
        hash_to_label("c", cities).alias("city"),
        hash_to_label("s", SEXES).alias("sex"),
    )
