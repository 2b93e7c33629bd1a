"""Line-level ingestion of delivered CSV files, with a quarantine for malformed records."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, get, trim, when
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.functions.records import (
    is_valid_record,
    split_fields,
    strip_bom_and_cr,
    unquote,
)
from shoptrail.operators.cleaning import clean_actions, clean_events, clean_users
from shoptrail.operators.combining import semi_join
from shoptrail.operators.prepare import dated_events
from shoptrail.operators.shaping import computed_once
from shoptrail.sources.stores import AppendTable

VALID = "good"
SKIPPED = "skipped"
QUARANTINED = "quarantined"

LINEAGE_COLUMNS = ("file_name", "line_no", "delivered_at")


class FileSpec(NamedTuple):
    """A file type's raw schema, typed schema and raw-to-typed cleaning function."""

    raw: StructType
    typed: StructType
    clean: Callable[[DataFrame], DataFrame]


ACTION_FILES = FileSpec(schemas.RAW_ACTIONS, schemas.ACTIONS, clean_actions)
EVENT_FILES = FileSpec(schemas.RAW_EVENTS, schemas.EVENTS, clean_events)
DATED_EVENT_FILES = FileSpec(schemas.RAW_EVENTS, schemas.DATED_EVENTS, dated_events)
USER_FILES = FileSpec(schemas.USERS, schemas.USERS, clean_users)


def parse_lines(lines: DataFrame, kind: FileSpec) -> DataFrame:
    """Assign each line an ``outcome`` and parse valid lines into typed columns.

    Blank lines and headers are skipped. A line that is not a complete record with the expected
    field count is quarantined with its raw text, so an unclosed quote cannot affect later lines.
    Invalid values become null and never cause a line to be rejected.
    """
    text = col("text")
    fields = col("fields")
    outcome = col("outcome")
    outcome_expr = (
        when((trim(text) == "") | (text == ",".join(kind.raw.names)), SKIPPED)
        .when(is_valid_record(text, fields, len(kind.raw)), VALID)
        .otherwise(QUARANTINED)
    )
    raw_cols = (
        unquote(get(fields, i)).alias(name) for i, name in enumerate(kind.raw.names)
    )
    return (
        lines.withColumn("text", strip_bom_and_cr(col("line")))
        .withColumn("fields", split_fields(text))
        .transform(computed_once, "fields")
        .withColumn("outcome", outcome_expr)
        .transform(computed_once, "outcome")
        .withColumn("fields", when(outcome == VALID, fields))
        .withColumn("line", when(outcome == QUARANTINED, col("line")))
        .select(*LINEAGE_COLUMNS, "outcome", "line", *raw_cols)
        .transform(kind.clean)
    )


def select_valid_rows(lines: DataFrame, kind: FileSpec) -> DataFrame:
    """Parse the lines and return the valid typed rows with their lineage columns."""
    parsed = parse_lines(lines, kind)
    return parsed.filter(col("outcome") == VALID).select(
        *LINEAGE_COLUMNS, *kind.typed.names
    )


class DeliveryTable:
    """Valid and quarantined records of all ingested files, committed together atomically."""

    def __init__(self, spark: SparkSession, path: str, kind: FileSpec):
        self._kind = kind
        schema = schemas.schema(schemas.LINES, kind.typed, outcome=schemas.TEXT)
        self._table = AppendTable(
            spark, path, schema, partition_by=["outcome"], rebalance=False
        )

    def load(self, lines: DataFrame) -> None:
        """Append lines that have not been ingested yet, keyed by file name and line number."""
        join_keys = schemas.LINE_KEY.names
        loaded = semi_join(self._table.read().select(*join_keys), lines, "file_name")
        self._table.append(
            parse_lines(lines.join(loaded, join_keys, "left_anti"), self._kind)
        )

    def rows(self) -> DataFrame:
        """Return the valid typed rows with their lineage columns."""
        return self._with_outcome(VALID).select(
            *LINEAGE_COLUMNS, *self._kind.typed.names
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines exactly as they were delivered."""
        return self._with_outcome(QUARANTINED).select(*schemas.LINES.names)

    def outcomes(self) -> DataFrame:
        """Count the valid, skipped and quarantined lines per file."""
        counts = (
            count_if(col("outcome") == o).alias(o)
            for o in (VALID, SKIPPED, QUARANTINED)
        )
        return self._table.read().groupBy("file_name").agg(*counts)

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self._table.read().filter(col("outcome") == outcome)
