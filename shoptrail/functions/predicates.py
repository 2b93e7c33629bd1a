"""Filter predicates built from analysis parameters. An unset parameter applies no filter."""

import datetime as dt
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower

# Sentinel values for an unbounded age range.
OPEN_MIN_AGE = 0
OPEN_MAX_AGE = 999


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def has(*columns: str) -> Column:
    """Check that all the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def is_event(*event_types: str) -> Column:
    """Check whether a typed event's ``event_type`` exactly matches one of the given types."""
    return col("event_type").isin(*event_types)


def in_period(
    start: dt.date | None, end: dt.date | None, on: Column | str = "date"
) -> Column:
    """Check whether a date is within the optional inclusive bounds. A null date fails any bound."""
    date_column = col(on) if isinstance(on, str) else on
    conditions = []
    if start is not None:
        conditions.append(date_column >= lit(str(start)).cast("date"))
    if end is not None:
        conditions.append(date_column <= lit(str(end)).cast("date"))
    return all_of(conditions)


def in_cohort(
    min_age: int | None = None,
    max_age: int | None = None,
    sex: str | None = None,
    professions: Sequence[str] | None = None,
    cities: Sequence[str] | None = None,
) -> Column:
    """Check whether a typed user row matches every given filter. Only sex is case-insensitive."""
    conditions = []
    if min_age is not None and min_age > OPEN_MIN_AGE:
        conditions.append(col("age") >= min_age)
    if max_age is not None and max_age < OPEN_MAX_AGE:
        conditions.append(col("age") <= max_age)
    if sex:
        conditions.append(lower("sex") == lower(lit(sex)))
    if professions:
        conditions.append(col("professional").isin(*professions))
    if cities:
        conditions.append(col("city").isin(*cities))
    return all_of(conditions)


def matches_interests(
    keywords: Sequence[str] | None, categories: Sequence[str] | None
) -> Column:
    """Check whether a typed action matches any given search keyword or clicked category."""
    conditions = []
    if keywords:
        conditions.append(col("search_keyword").isin(*keywords))
    if categories:
        conditions.append(col("click_category_id").isin(*map(str, categories)))
    return any_of(conditions) if conditions else lit(True)
