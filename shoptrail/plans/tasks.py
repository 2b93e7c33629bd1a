"""Analysis tasks, each with a type and JSON parameters parsed into typed values with defaults."""

import datetime as dt
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import cache
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    from_json,
    get,
    json_object_keys,
    lit,
    lower,
    size,
    trim,
    upper,
    when,
)
from pyspark.sql.types import ArrayType

from shoptrail import schemas
from shoptrail.functions import predicates
from shoptrail.functions.text import clean_text, parse_double, parse_integer, split_list
from shoptrail.functions.times import parse_date
from shoptrail.operators.baskets import MIN_CONFIDENCE, MIN_SUPPORT

SESSION = "SESSION"
TOP10 = "TOP10"
RANDOM = "RANDOM"
PROFILE = "PROFILE"
ASSOCIATION = "ASSOCIATION"

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

# Supported keys in a task's JSON parameters. Unknown keys are ignored.
PARAMETER_KEYS = (
    "startDate",
    "endDate",
    "minAge",
    "maxAge",
    "sex",
    "professions",
    "cities",
    "keywords",
    "categoryIds",
    "targetPageFlow",
    "extractNumber",
    "minSupport",
    "minConfidence",
)
DEFAULT_EXTRACT_NUMBER = 100

# Maximum tasks per shared scan. Each uses one bit of a long and adds predicates to the query plan.
TASKS_PER_SCAN = 32

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

Period = tuple[dt.date | None, dt.date | None]


@dataclass(frozen=True)
class Task:
    """The resolved parameters of one task."""

    task_id: int
    task_type: str = SESSION
    valid: bool = True
    start_date: dt.date | None = None
    end_date: dt.date | None = None
    min_age: int = predicates.OPEN_MIN_AGE
    max_age: int = predicates.OPEN_MAX_AGE
    sex: str | None = None
    professions: list[str] | None = None
    cities: list[str] | None = None
    keywords: list[str] | None = None
    category_ids: list[str] | None = None
    target_page_flow: str | None = None
    extract_number: int = DEFAULT_EXTRACT_NUMBER
    min_support: float = MIN_SUPPORT
    min_confidence: float = MIN_CONFIDENCE

    @property
    def period(self) -> Period:
        """The task's inclusive start and end dates. None means unbounded."""
        return self.start_date, self.end_date

    @property
    def flow(self) -> list[int | None]:
        """The page IDs in the task's flow, with None for items that are not 64-bit integers."""
        items = self.target_page_flow.split(",") if self.target_page_flow else []
        matches = (re.fullmatch(r" *([+-]?)0*([0-9]{1,19}) *", item) for item in items)
        pages = (int(match[1] + match[2]) if match else None for match in matches)
        return [
            page if page is not None and -(2**63) <= page < 2**63 else None
            for page in pages
        ]

    def covers_date(self) -> Column:
        """Return a predicate for actions whose ``date`` is in the task's period."""
        return predicates.in_period(*self.period)

    def covers_user(self) -> Column:
        """Return a predicate for typed user rows in the task's cohort."""
        return predicates.in_cohort(
            self.min_age, self.max_age, self.sex, self.professions, self.cities
        )

    def selects_session(self) -> Column:
        """Return a predicate for typed actions that qualify their session for the task."""
        return predicates.matches_interests(self.keywords, self.category_ids)


def _parse_json_object(text: Column) -> Column:
    """Parse the supported keys as strings, or return null unless ``text`` is exactly one JSON object.

    Spark stops parsing after the first JSON value, so trailing content is only detected when the
    text is wrapped in another value. Both an array and an object wrapper are checked, because no
    trailing content can close both.
    """
    param_schema = schemas.schema(**dict.fromkeys(PARAMETER_KEYS, schemas.TEXT))
    parsed_array = from_json(
        format_string("[%s]", text), ArrayType(param_schema), _STRICT_JSON
    )
    wrapper_keys = json_object_keys(format_string('{"value": %s}', text))
    return when(
        (size(parsed_array) == 1) & wrapper_keys.isNotNull(), get(parsed_array, 0)
    )


def is_finished() -> Column:
    """Return a predicate for task rows whose status is FINISHED."""
    return trim("status").eqNullSafe(FINISHED)


def resolved_type() -> Column:
    """Return the trimmed, uppercased task type. Unknown types default to SESSION."""
    normalized_type = upper(trim("task_type"))
    return when(
        normalized_type.isin(TOP10, RANDOM, PROFILE, ASSOCIATION), normalized_type
    ).otherwise(SESSION)


def _parse_fraction_param(key: str) -> Column:
    number = parse_double(key)
    return when(number.between(0, 1), number)


def _parse_integer_param(key: str, default: int) -> Column:
    return coalesce(parse_integer(key, "int"), lit(default))


def _typed_parameters() -> dict[str, Column]:
    return {
        "start_date": parse_date(col("startDate")),
        "end_date": parse_date(col("endDate")),
        "min_age": _parse_integer_param("minAge", predicates.OPEN_MIN_AGE),
        "max_age": _parse_integer_param("maxAge", predicates.OPEN_MAX_AGE),
        "sex": lower("sex"),
        "professions": split_list(col("professions")),
        "cities": split_list(col("cities")),
        "keywords": split_list(col("keywords")),
        "category_ids": split_list(col("categoryIds")),
        "target_page_flow": col("targetPageFlow"),
        "extract_number": _parse_integer_param("extractNumber", DEFAULT_EXTRACT_NUMBER),
        "min_support": coalesce(_parse_fraction_param("minSupport"), lit(MIN_SUPPORT)),
        "min_confidence": coalesce(
            _parse_fraction_param("minConfidence"), lit(MIN_CONFIDENCE)
        ),
    }


def _is_valid() -> Column:
    invalid_sample_size = (col("task_type") == RANDOM) & (
        _parse_integer_param("extractNumber", 0) < 0
    )
    invalid_threshold = (col("task_type") == ASSOCIATION) & predicates.any_of(
        predicates.has(key) & _parse_fraction_param(key).isNull()
        for key in ("minSupport", "minConfidence")
    )
    return predicates.has("json") & ~invalid_sample_size & ~invalid_threshold


@cache
def _resolution_steps() -> tuple[dict[str, Column], ...]:
    """Build the projections that parse a task row's parameters. Cached, as every job uses them."""
    param_json = coalesce(clean_text("task_param"), lit("{}"))
    return (
        {"task_type": resolved_type(), "json": _parse_json_object(param_json)},
        {key: clean_text(f"json.{key}") for key in PARAMETER_KEYS},
        {"valid": _is_valid()},
        {
            name: when(col("valid"), value)
            for name, value in _typed_parameters().items()
        },
    )


def task_parameters(tasks_df: DataFrame) -> DataFrame:
    """Return one row per task with its type, ``valid`` flag and typed parameters.

    Missing or unparseable values fall back to their defaults. A task is invalid, and all its
    parameters are null, if its parameter text is not a JSON object, if it is a RANDOM task with a
    negative sample size, or if it is an ASSOCIATION task with a threshold that is not a number
    in [0, 1].
    """
    for projection in _resolution_steps():
        tasks_df = tasks_df.withColumns(projection)
    return tasks_df.select(*(field.name for field in fields(Task)))


def load_tasks(tasks_df: DataFrame) -> list[Task]:
    """Collect a task table into ``Task`` objects, sorted by ID.

    Each task is one analyst request, so this list does not grow with the logs. Task parameters
    become literals in the query plans, which allows partition pruning on the date bounds.
    """
    tasks = (Task(**row.asDict()) for row in task_parameters(tasks_df).collect())
    return sorted(tasks, key=lambda task: task.task_id)


def group_tasks(tasks: Iterable[Task]) -> list[list[Task]]:
    """Group valid tasks that can share computation.

    SESSION and TOP10 tasks share the category counts. ASSOCIATION tasks are grouped by minimum
    support, highest first, because a task with very low support would delay all the others.
    """

    def group_key(task: Task) -> tuple[str, float]:
        task_type = SESSION if task.task_type == TOP10 else task.task_type
        return task_type, -task.min_support if task_type == ASSOCIATION else 0

    valid_tasks = sorted((task for task in tasks if task.valid), key=group_key)
    return [list(group) for _, group in groupby(valid_tasks, group_key)]


def batch_tasks(tasks: Iterable[Task], *task_types: str) -> Iterator[tuple[Task, ...]]:
    """Yield valid tasks of the given types in batches that can share a scan."""
    for group in group_tasks(task for task in tasks if task.task_type in task_types):
        yield from batched(group, TASKS_PER_SCAN)


def task_ids(tasks: Iterable[Task]) -> list[int]:
    """Return the IDs of the given tasks."""
    return [task.task_id for task in tasks]
