"""Parsing and cleaning of the three inputs. No row is dropped, and extra columns pass through."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, substring, trim
from pyspark.sql.types import DecimalType, IntegralType, StructType

from shoptrail import schemas
from shoptrail.functions.numbers import map_id_to_range
from shoptrail.functions.text import (
    clean_text,
    parse_decimal,
    parse_integer,
    split_list,
)
from shoptrail.functions.times import parse_date, parse_time
from shoptrail.operators.shaping import computed_once

# The category and product id that the action log uses for non-click rows.
NO_CLICK_SENTINEL = -1
NUM_FALLBACK_CATEGORIES = 50


def parse_numeric_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string columns that ``schema`` declares as numeric."""
    string_cols = {name for name, data_type in df.dtypes if data_type == "string"}
    parsed = {}
    for field in schema:
        if field.name in string_cols and isinstance(field.dataType, IntegralType):
            parsed[field.name] = parse_integer(field.name, field.dataType)
        elif field.name in string_cols and isinstance(field.dataType, DecimalType):
            parsed[field.name] = parse_decimal(field.name, field.dataType)
    return df.withColumns(parsed) if parsed else df


def clean_actions(raw: DataFrame, date_first: bool = False) -> DataFrame:
    """Parse the action log. Missing values become null, and missing id lists become empty arrays.

    Use ``date_first`` for queries that filter the date against several bounds. The date is then
    parsed once, and the other columns are parsed only for rows that pass the filter.
    """
    with_date = raw.withColumn("date", parse_date(trim("date")))
    with_date = computed_once(with_date, "date") if date_first else with_date
    return parse_numeric_columns(with_date, schemas.RAW_ACTIONS).withColumns(
        {
            "session_id": clean_text("session_id"),
            "action_time": parse_time(trim("action_time")),
            "search_keyword": clean_text("search_keyword"),
            "click_category_id": nullif(
                clean_text("click_category_id"), lit(str(NO_CLICK_SENTINEL))
            ),
            "click_product_id": nullif("click_product_id", lit(NO_CLICK_SENTINEL)),
            **{name: split_list(col(name)) for name in schemas.ID_LIST_COLUMNS},
        }
    )


def clean_users(raw: DataFrame) -> DataFrame:
    """Parse the user export, preserving letter case, duplicate users and implausible ages."""
    string_cols = ("username", "name", "professional", "city", "sex")
    return parse_numeric_columns(raw, schemas.USERS).withColumns(
        {c: clean_text(c) for c in string_cols}
    )


def label_categories(
    raw: DataFrame, n_categories: int = NUM_FALLBACK_CATEGORIES
) -> DataFrame:
    """Add ``category``: the event's category code, falling back to its bucketed category id."""
    fallback = map_id_to_range("category_id", n_categories).cast("string")
    return parse_numeric_columns(raw, schemas.RAW_EVENTS).withColumn(
        "category", coalesce(clean_text("category_code"), fallback)
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Parse the raw event log and add ``category``. Text after a timestamp's seconds is ignored."""
    string_cols = ("event_type", "category_code", "brand", "user_session")
    return label_categories(raw).withColumns(
        {
            "event_time": parse_time(substring(trim("event_time"), 1, 19)),
            **{name: clean_text(name) for name in string_cols},
        }
    )
