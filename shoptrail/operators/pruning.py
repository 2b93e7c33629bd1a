"""Predicates that prune scans of a large table to the data a small batch can affect.

Each predicate is a few literal ranges, which Spark uses for partition pruning and Parquet data
skipping. The predicates may match more rows than needed and always match nulls.
"""

from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from shoptrail.functions.predicates import any_of

MAX_RANGES = 64


def build_range_predicate(
    column: str,
    intervals: Iterable[tuple[int, int]],
    gap_tolerance: int = 0,
    to_literal: Callable = lit,
) -> Column:
    """Match inclusive intervals, skipping only the widest gaps of over ``gap_tolerance`` values."""
    intervals = sorted(intervals)
    starts = [start for start, _ in intervals]
    ends = list(accumulate((end for _, end in intervals), max))
    gaps = [
        gap
        for gap in zip(ends, starts[1:], strict=False)
        if gap[1] - gap[0] > gap_tolerance + 1
    ]
    gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1])
    bounds = [
        to_literal(bound)
        for bound in (*starts[:1], *(b for gap in gaps for b in gap), *ends[-1:])
    ]
    ranges = map(col(column).between, bounds[::2], bounds[1::2])
    return any_of(ranges) | col(column).isNull()


def build_date_predicate(
    df: DataFrame, column: str, start_col: str = "", end_col: str = ""
) -> Column:
    """Build a predicate on a date ``column`` that covers the date ranges in ``df``.

    Ranges run from ``start_col`` to ``end_col``, both of which default to ``column``. One row per
    distinct start date is collected to the driver.
    """
    intervals = df.groupBy(unix_date(start_col or column)).agg(
        F.max(unix_date(end_col or column))
    )
    return build_range_predicate(
        column, intervals.dropna().collect(), 0, lambda n: date_from_unix_date(lit(n))
    )
