"""Row, user and session filters. A criterion that is None or an empty list is ignored."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    lit,
    lower,
    transform,
    trim,
)

from shoptrail.functions.predicates import in_cohort, in_period, matches_interests
from shoptrail.functions.text import clean_text
from shoptrail.operators.combining import semi_join


def filter_dates(
    df: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    date_col: Column | str = "date",
) -> DataFrame:
    """Return rows dated from ``start`` to ``end``, inclusive. Either bound may be omitted."""
    return df.filter(in_period(start, end, date_col))


def filter_users(
    users: DataFrame,
    min_age: int | None = None,
    max_age: int | None = None,
    sex: str | None = None,
    professions: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Return the typed user rows that match all the given criteria."""
    return users.filter(in_cohort(min_age, max_age, sex, professions, cities))


def _normalize_text(text: Column) -> Column:
    return lower(trim(text))


def _normalize_literals(values: Sequence[str]) -> list[Column]:
    return [lower(clean_text(lit(str(value)))) for value in values]


def filter_in_list(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    """Return rows where ``column`` equals any of ``values``, after trimming and lowercasing."""
    if not values:
        return df
    return df.filter(_normalize_text(col(column)).isin(*_normalize_literals(values)))


def filter_list_overlap(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    """Return rows whose array ``column`` overlaps ``values``, after trimming and lowercasing."""
    if not values:
        return df
    normalized_values = array(*_normalize_literals(values))
    return df.filter(
        arrays_overlap(transform(column, _normalize_text), normalized_values)
    )


def filter_cohort_actions(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return the actions of the given users. Duplicate user rows do not duplicate actions."""
    return semi_join(actions, users, "user_id")


def filter_matching_sessions(
    actions: DataFrame,
    keywords: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Return all actions of sessions with a matching keyword search or category click."""
    if not keywords and not categories:
        return actions
    return semi_join(
        actions, actions.filter(matches_interests(keywords, categories)), "session_id"
    )
