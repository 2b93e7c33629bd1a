"""Readers for the Parquet input tables in a data directory, each with a fixed schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.operators.cleaning import clean_actions, clean_events, clean_users

INPUT_TABLES = {
    "shop_events": schemas.RAW_EVENTS,
    "visit_actions": schemas.RAW_ACTIONS,
    "user_info": schemas.USERS,
    "analysis_tasks": schemas.TASKS,
    "event_lines": schemas.LINES,
    "action_lines": schemas.LINES,
    "user_lines": schemas.LINES,
}

# By default Spark ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a directory."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream."""
    # The streaming file source rejects a path to a single file, but accepts a glob matching it.
    return stream_files(spark, f"{data_dir}/{{{name}.parquet}}", INPUT_TABLES[name])


def physical_row_id() -> Column:
    """Return a row ID based on the row's physical location in a Parquet file.

    The ID distinguishes duplicate rows and is stable regardless of how the input is split.
    """
    return struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def read_clean_actions(
    spark: SparkSession, data_dir: str, date_first: bool = False
) -> DataFrame:
    """Read and clean the action log in ``data_dir``."""
    return clean_actions(read_table(spark, data_dir, "visit_actions"), date_first)


def read_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the event log in ``data_dir``."""
    return clean_events(read_table(spark, data_dir, "shop_events"))


def read_clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the user export in ``data_dir``."""
    return clean_users(read_table(spark, data_dir, "user_info"))
