"""Time-based holdout: the last days of a log are reserved for evaluation, never for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY_SECONDS, time_bucket
from shoptrail.operators.shaping import drop_null_timestamps

TEST_DAYS = 14


def with_test_day(
    df: DataFrame, time_col: str, test_days: int = TEST_DAYS
) -> DataFrame:
    """Add ``day``, the zero-based offset into the test period. Training rows have negative values.

    The test period is the ``test_days`` days ending on the date of the latest row. Rows with a
    null timestamp are dropped.
    """
    day = time_bucket(time_col, DAY_SECONDS)
    last_day = df.agg(F.max(day)).first()[0] or 0
    return drop_null_timestamps(df, time_col).withColumn(
        "day", day - (last_day - test_days + 1)
    )
