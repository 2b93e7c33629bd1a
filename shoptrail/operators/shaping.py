"""Helpers for creating, exploding, unioning and repartitioning DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from shoptrail.functions.predicates import has

ROWS_PER_CHUNK = 100_000
HOT_KEY_ROW_THRESHOLD = 1000
MAX_HOT_KEYS = 100_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from rows embedded in the plan, so no Python worker is started."""
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    parsed = from_json(lit(records_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def rows_of(*projections: Mapping[str, object]) -> Column:
    """Return a generator that expands each row into one per projection; omitted fields are null."""
    names = dict.fromkeys(name for projection in projections for name in projection)
    structs = (
        struct(*(lit(p.get(name)).alias(name) for name in names)) for p in projections
    )
    return inline(array(*structs))


def computed_once(rows: DataFrame, column: str) -> DataFrame:
    """Add an optimization barrier so that an expensive column is evaluated only once.

    Spark inlines a column's expression into the filters and lambdas that reference it, recomputing
    it for each use. It cannot inline across a generator.
    """
    return rows.withColumn(column, explode(array(column)))


def drop_null_timestamps(rows: DataFrame, time_col: str) -> DataFrame:
    """Drop rows with a null timestamp, parsing it only once regardless of downstream use."""
    return computed_once(rows, time_col).filter(has(time_col))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the Spark session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a compute-heavy step.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce these rows into
    a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def split_hot_keys(
    rows: DataFrame,
    key: str,
    key_rows: int = HOT_KEY_ROW_THRESHOLD,
    keys: int = MAX_HOT_KEYS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into regular keys and hot keys (over ``key_rows`` rows), keeping each key intact.

    This costs a counting pass plus one scan per output. At most the ``keys`` most frequent keys are
    treated as hot, so the broadcast of their hashes stays small at any scale. Any key excluded by
    this cap holds less than ``1 / keys`` of all rows.

    The regular rows are partitioned by key, so per-key operations need no further shuffle. Each
    task then runs two operators that both buffer its rows, so partitions are half the usual size.
    """
    key_hash = xxhash64(key)
    key_counts = (
        rows.groupBy(key_hash.alias("_digest")).count().filter(col("count") > key_rows)
    )
    hot_keys = broadcast(
        key_counts.orderBy(desc("count"), "_digest").limit(keys).select("_digest")
    )
    join_condition = key_hash == col("_digest")
    num_partitions = 2 * get_shuffle_partitions(rows.sparkSession)
    regular_rows = rows.join(hot_keys, join_condition, "left_anti").repartition(
        num_partitions, key
    )
    return regular_rows, rows.join(hot_keys, join_condition, "left_semi")


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each row's occurrence count as ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def repeat_rows(
    rows: DataFrame, num_copies: Column, chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 1 in ``copy_no``.

    Large counts are chunked and repartitioned first, so no single task writes all copies of a row.
    """
    chunk_starts = sequence(lit(1).cast("long"), num_copies, lit(chunk))
    start = col("_start")
    chunks = rows.filter(num_copies > 0).withColumn("_start", explode(chunk_starts))
    copy_numbers = explode(sequence(start, least(start + chunk - 1, num_copies)))
    return repartition_by_keys(chunks, *chunks.columns).select(
        *rows.columns, copy_numbers.alias("copy_no")
    )
