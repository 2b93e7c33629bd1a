"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs stray quotes on a best-effort basis. Quarantining malformed lines
requires detecting them instead, so each line is matched against the RFC 4180 record grammar.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def strip_bom_and_cr(line: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    has_bom_or_cr = line.startswith("\N{BYTE ORDER MARK}") | line.endswith("\r")
    return when(has_bom_or_cr, regexp_replace(line, r"\A\x{FEFF}|\r\z", "")).otherwise(
        line
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    matched_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD}),"), 1
    )
    return when(line.contains('"'), matched_fields).otherwise(split(line, ","))


def is_valid_record(line: Column, fields: Column, num_fields: int) -> Column:
    """Check that ``fields`` has exactly ``num_fields`` items and covers the entire line."""
    return (size(fields) == num_fields) & (concat_ws(",", fields) == line)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
