"""Arithmetic on ids, monetary amounts and integer bitsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    log1p,
    shiftright,
    signum,
    when,
)


def map_id_to_range(id_column: Column | str, size: int) -> Column:
    """Map an id to the range 1 to ``size`` as ``abs(id) % size + 1``, treating null as 0."""
    return F.abs(coalesce(id_column, lit(0)) % size) + 1


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, discarding the remainder."""
    return call_function("div", dividend, divisor)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return decimal ``total / count`` as a double, rounded half away from zero to 2 places."""
    cents = integer_divide(F.abs(total) * 200 + count, count * 2)
    return when(total < 0, -cents).otherwise(cents) / 100


def magnitude_bucket(value: Column) -> Column:
    """Return a monotonically non-decreasing log-scale bucket index, in steps of about 0.4%.

    The full decimal range maps to fewer than 50,000 buckets.
    """
    return floor(signum(value) * log1p(F.abs(value)) * 256)


def bitset_block(value: Column | str) -> Column:
    """Return the index of the block of 64 consecutive integers that contains the value.

    Grouping by block and OR-ing :func:`bitset_bit` counts distinct integers exactly, with
    8 bytes of state per group and without collecting a set.
    """
    return shiftright(value, 6)


def bitset_bit(value: Column) -> Column:
    """Return the bitmask for a value within its block."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
