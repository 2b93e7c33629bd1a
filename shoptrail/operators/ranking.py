"""Ranking operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from shoptrail.workspace import materialize


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark limits each partition to its local top ``k`` before the shuffle. For grouped data, this
    applies up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1,000). For a larger
    ``k``, use :func:`rank_by_ranges`.
    """
    if not by:
        rows = rows.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= k)


def compute_range_offsets(
    rows: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Compute the weighted offset ``rows_before`` and total ``group_rows`` per group and range."""
    group_window = Window.partitionBy(*by)
    range_sizes = rows.groupBy(*by, "range").agg(F.sum(weight).alias("size"))
    return range_sizes.select(
        *by,
        "range",
        (F.sum("size").over(group_window.orderBy("range")) - col("size")).alias(
            "rows_before"
        ),
        F.sum("size").over(group_window).alias("group_rows"),
    )


def rank_by_ranges(
    rows: DataFrame,
    by: Sequence[str],
    ranges: Column,
    order: Sequence[Column | str],
    limit: Column | None = None,
    name: str = "rank",
) -> DataFrame:
    """Rank each group's rows from 1, sorting each range independently.

    ``ranges`` is a coarse, non-null key that must be non-decreasing along ``order``. A row's rank
    is its row number within its range plus the sizes of all preceding ranges. ``limit`` may depend
    on the grouping columns; ranges entirely beyond it are pruned before sorting.
    """
    bucketed = rows.withColumn("range", ranges)
    offsets = compute_range_offsets(bucketed, by, lit(1))
    if limit is not None:
        offsets = offsets.filter(col("rows_before") < limit)
    local_rank = F.row_number().over(Window.partitionBy(*by, "range").orderBy(*order))
    ranked = bucketed.join(offsets, [*by, "range"]).select(
        *rows.columns, (col("rows_before") + local_rank).alias(name)
    )
    return ranked if limit is None else ranked.filter(col(name) <= limit)


def rank_all(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str = "rank",
) -> DataFrame:
    """Apply :func:`rank_by_ranges` with balanced ranges, even if a leading sort column is skewed.

    Spark picks range boundaries by sampling the full sort key, so the range assignments are
    materialized before use.
    """
    partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "range", spark_partition_id()
    )
    ranked = rank_by_ranges(
        materialize(partitioned, "ranges"), by, col("range"), order, name=name
    )
    return ranked.drop("range")
