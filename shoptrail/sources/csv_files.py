"""CSV readers for the three inputs: UTF-8, with a header row and quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.functions.times import to_utc_timestamp_ntz
from shoptrail.operators.cleaning import parse_numeric_columns
from shoptrail.operators.combining import join_lookup
from shoptrail.workspace import materialize

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read trusted CSV files with ``schema``. An unparseable number nulls only that field."""
    string_schema = schemas.schema(**dict.fromkeys(schema.names, schemas.TEXT))
    return parse_numeric_columns(
        spark.read.csv(path, string_schema, **CSV_OPTIONS), schema
    )


def read_actions(spark: SparkSession, path: str) -> DataFrame:
    """Read the 13-column action log as input for ``clean_actions``."""
    return read_csv(spark, path, schemas.RAW_ACTIONS)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read the 7-column user export as input for ``clean_users``."""
    return read_csv(spark, path, schemas.USERS)


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the 9-column event log as input for ``clean_events`` or ``prepare_job``."""
    return read_csv(spark, path, schemas.RAW_EVENTS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with 1-based line numbers per file, for line-level validation.

    Large files are read in parallel blocks. A line number is the position within its block plus
    the line count of preceding blocks, which avoids processing a whole file in a single task.
    """
    raw_lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
            "delivered_at"
        ),
        col("value").alias("line"),
    )
    lines = materialize(raw_lines, "lines")
    block_stats = lines.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets = block_stats.withColumn("shift", last_line_no - col("last_serial"))
    lines_with_offsets = join_lookup(lines, block_offsets, ["file_name", "block"])
    return lines_with_offsets.withColumn("line_no", col("serial") + col("shift")).to(
        schemas.LINES
    )
