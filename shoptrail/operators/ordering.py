"""Skew-resistant time ordering within sessions of any size.

A window partitioned by session id would send a very large session, such as a crawler's, to a single
task. Instead, each session is split into 30-minute time buckets (the ``leg`` column). Buckets are
sorted independently, and only their boundary rows are windowed across buckets. Rows are
deduplicated within a bucket, so its size is bounded by its 1,800 seconds and the number of pages,
not by the size of the log.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lead,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from shoptrail.functions.predicates import any_of, has
from shoptrail.functions.times import time_bucket
from shoptrail.operators.combining import join_with_size_hint
from shoptrail.workspace import materialize

TIME_BUCKET_SECONDS = 1800
TARGET_BUCKET_ROWS = 100_000


def get_time_bucket(time_col: str) -> Column:
    """Return the bucket start in epoch seconds as ``leg``. Null timestamps share a null bucket."""
    return (time_bucket(time_col, TIME_BUCKET_SECONDS) * TIME_BUCKET_SECONDS).alias(
        "leg"
    )


def split_skewed_buckets(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    leg_rows: int = TARGET_BUCKET_ROWS,
) -> DataFrame:
    """Add a ``leg`` column that splits skewed buckets into ones of about ``leg_rows`` rows.

    This requires an extra pass to count rows. Use it when rows differ by a high-cardinality column
    such as the product, where a bucket's duration alone no longer bounds its size.
    """
    bucketed = df.withColumn("_half_hour", xxhash64(*keys, get_time_bucket(time_col)))
    bucket_seconds = ceil(TIME_BUCKET_SECONDS * leg_rows / count("*")).alias("_seconds")
    skewed_buckets = (
        bucketed.groupBy("_half_hour")
        .agg(bucket_seconds)
        .filter(col("_seconds") < TIME_BUCKET_SECONDS)
    )
    skewed_buckets = materialize(skewed_buckets, "crowded-legs")
    epoch_seconds = unix_seconds(time_col)
    bucket_offset = pmod(epoch_seconds, lit(TIME_BUCKET_SECONDS)) % coalesce(
        "_seconds", lit(TIME_BUCKET_SECONDS)
    )
    joined = join_with_size_hint(
        bucketed, skewed_buckets, skewed_buckets.count(), ["_half_hour"], "left"
    )
    return joined.select(*df.columns, (epoch_seconds - bucket_offset).alias("leg"))


def collect_time_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Collect the distinct rows of each key and time bucket into a sorted ``steps`` array.

    ``order`` must start with the timestamp column; nulls sort first, and the remaining columns
    break ties. If ``df`` already has a ``leg`` column, it is used as the bucket.
    """
    fields = dict.fromkeys(
        [*order, *(c for c in df.columns if c not in (*keys, "leg"))]
    )
    bucket = "leg" if "leg" in df.columns else get_time_bucket(order[0])
    steps = sort_array(collect_set(struct(*fields)))
    return df.groupBy(bucket, *keys).agg(steps.alias("steps"))


def with_lag_lead(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **shifts: tuple[str, int]
) -> DataFrame:
    """Deduplicate rows and add ``lag`` and ``lead`` columns, computed using time buckets.

    ``prev_page=("page_id", -1)`` adds the previous row's page; a positive offset gives a lead.
    The value is null when the offset falls outside the key's rows.
    """
    buckets = collect_time_buckets(df, keys, order)
    fields = buckets.schema["steps"].dataType.elementType.names

    def shift_values(column: str, offset: int) -> Column:
        values = col("steps")[column]
        if offset > 0:
            return F.slice(values, offset + 1, size(values))
        padding = array_repeat(lit(None).cast(df.schema[column].dataType), -offset)
        return concat(padding, values)

    zipped = arrays_zip(
        "steps", *(shift_values(*shift).alias(n) for n, shift in shifts.items())
    )
    exploded = (
        buckets.select(
            *keys, "leg", size("steps").alias("_size"), zipped.alias("_lined_up")
        )
        .select(
            *keys, "leg", "_size", posexplode_outer("_lined_up").alias("_place", "_row")
        )
        .filter(has("_row.steps"))
        .select(
            *keys,
            "leg",
            "_size",
            "_place",
            "_row.steps.*",
            *(f"_row.{n}" for n in shifts),
        )
    )

    def crosses_boundary(offset: int) -> Column:
        return ~(col("_place") + offset).between(0, col("_size") - 1)

    max_offset = max(abs(offset) for _, offset in shifts.values())
    needs_other_bucket = any_of(
        crosses_boundary(offset) for _, offset in shifts.values()
    )
    boundary_window = Window.partitionBy(*keys).orderBy("leg", "_place")
    boundary_rows = exploded.filter(
        crosses_boundary(-max_offset) | crosses_boundary(max_offset)
    ).withColumns(
        {
            name: when(
                crosses_boundary(offset), lead(column, offset).over(boundary_window)
            ).otherwise(col(name))
            for name, (column, offset) in shifts.items()
        }
    )
    result = exploded.filter(~needs_other_bucket).unionByName(
        boundary_rows.filter(needs_other_bucket)
    )
    return result.select(*keys, *fields, *shifts)
