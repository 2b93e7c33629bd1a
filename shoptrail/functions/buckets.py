"""Fixed histogram buckets for session duration and depth."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


class Bucket(NamedTuple):
    """An inclusive integer range; ``high`` is None for the last, unbounded bucket."""

    counter: str
    label: str
    low: int
    high: int | None

    def holds(self, value: Column) -> Column:
        """Check whether a value falls in the bucket, treating null as 0."""
        value = coalesce(value, lit(0))
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


# Result column, chart label and range in seconds. Sessions with no duration go in the first bucket.
DURATION_BUCKETS = (
    Bucket("visit_length_1s_3s", "1-3s", 0, 3),
    Bucket("visit_length_4s_6s", "4-6s", 4, 6),
    Bucket("visit_length_7s_9s", "7-9s", 7, 9),
    Bucket("visit_length_10s_30s", "10-30s", 10, 30),
    Bucket("visit_length_30s_60s", "30-60s", 31, 60),
    Bucket("visit_length_1m_3m", "1-3m", 61, 180),
    Bucket("visit_length_3m_10m", "3-10m", 181, 600),
    Bucket("visit_length_10m_30m", "10-30m", 601, 1800),
    Bucket("visit_length_30m", ">30m", 1801, None),
)

# Result column, chart label and range in distinct pages. Sessions with no pages match no bucket.
STEP_BUCKETS = (
    Bucket("step_length_1_3", "1-3", 1, 3),
    Bucket("step_length_4_6", "4-6", 4, 6),
    Bucket("step_length_7_9", "7-9", 7, 9),
    Bucket("step_length_10_30", "10-30", 10, 30),
    Bucket("step_length_30_60", "30-60", 31, 60),
    Bucket("step_length_60", ">60", 61, None),
)

SESSION_COUNTERS = (
    "session_count",
    *(b.counter for b in DURATION_BUCKETS + STEP_BUCKETS),
)
