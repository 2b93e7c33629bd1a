"""String parsing helpers. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    nullif,
    regexp_extract_all,
    sort_array,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType

_INTEGER = r"\A[+-]?[0-9]+\z"
_REAL_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Matches one item of a comma-separated list, excluding leading and trailing spaces.
_LIST_ITEM = r"[^, ](?:[^,]*[^, ])?"


def clean_text(text: Column | str) -> Column:
    """Trim spaces (but no other whitespace) and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    """Cast text only if it matches the pattern, since Spark's own casts are more permissive."""
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_integer(text: Column | str, data_type: DataType | str = "long") -> Column:
    """Parse optionally signed ASCII digits as an integer within the range of ``data_type``."""
    return cast_if_matches(trim(text), _INTEGER, data_type)


def parse_decimal(text: Column | str, data_type: DecimalType) -> Column:
    """Parse a plain decimal number that fits the type's precision and scale without rounding."""
    integer_digits = data_type.precision - data_type.scale
    pattern = (
        rf"\A[+-]?[0-9]{{1,{integer_digits}}}(?:\.[0-9]{{1,{data_type.scale}}})?\z"
    )
    return cast_if_matches(trim(text), pattern, data_type)


def parse_double(text: Column | str) -> Column:
    """Parse a double in plain or scientific notation."""
    return cast_if_matches(trim(text), _REAL_NUMBER, "double")


def empty_list() -> Column:
    """Return an empty string array."""
    return array().cast("array<string>")


def split_list(text: Column) -> Column:
    """Split comma-separated text into trimmed, non-blank items, in order. Never returns null."""
    items = regexp_extract_all(text, lit(_LIST_ITEM), 0)
    return when(text != "", items).otherwise(empty_list())


def join_sorted(items: Column | str) -> Column:
    """Sort array items by code point and join them with commas."""
    return array_join(sort_array(items), ",")
