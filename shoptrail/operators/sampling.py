"""Reproducible sampling of rows and sessions.

Sessions are sampled in the order of a seeded hash of their id, so the sample is independent of
session size, row order, partitioning and task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    map_from_arrays,
    md5,
    pmod,
    substring,
    xxhash64,
)

from shoptrail.functions.numbers import integer_divide
from shoptrail.functions.predicates import has
from shoptrail.functions.times import utc_hour
from shoptrail.operators.ranking import rank_by_ranges, top_per_group

SEED = 42
# Up to this many rows per group, Spark applies a per-partition top-k before the shuffle.
SMALL_SAMPLE_THRESHOLD = 1000
_HASH_BUCKETS = 2**53


def sample_events(
    raw_df: DataFrame,
    fraction: float,
    seed: int = SEED,
    key: Column | str | None = None,
) -> DataFrame:
    """Sample rows with probability ``fraction``, or return all rows unless ``0 < fraction < 1``.

    If ``key`` is given, rows are selected by its hash: a row identifier gives the same sample on
    any cluster, and a session id keeps sessions intact. Otherwise the sample depends on the input
    partitioning.
    """
    if not 0 < fraction < 1:
        return raw_df
    if key is None:
        return raw_df.sample(withReplacement=False, fraction=fraction, seed=seed)
    hash_bucket = pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS))
    return raw_df.filter(hash_bucket < int(fraction * _HASH_BUCKETS))


def _sample_per_group(
    sessions: DataFrame, by: list[str], quota: Column, max_quota: int, seed: int
) -> DataFrame:
    hashed = sessions.withColumn("lot", md5(concat(lit(f"{seed}:"), "session_id")))
    order = ["lot", "session_id"]
    if max_quota <= SMALL_SAMPLE_THRESHOLD:
        sampled = top_per_group(hashed, by, order, max_quota, "draw_no").filter(
            col("draw_no") <= quota
        )
    else:
        sampled = rank_by_ranges(
            hashed, by, substring("lot", 1, 3), order, quota, "draw_no"
        )
    return sampled.select(*sessions.columns, col("draw_no").cast("int"))


def sample_sessions_by_quota(
    sessions: DataFrame, group_col: str, quotas: Mapping[int, int], seed: int = SEED
) -> DataFrame:
    """Sample each group's quota from its distinct sessions, numbered from 1 in ``draw_no``."""
    quota = map_from_arrays(lit(list(quotas)), lit(list(quotas.values())))
    quota = quota.cast("map<long, long>")[col(group_col)]
    return _sample_per_group(
        sessions, [group_col], quota, max(quotas.values(), default=0), seed
    )


def sample_sessions(actions: DataFrame, n: int = 100, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of ``n`` session ids, or all of them if there are fewer."""
    sessions = actions.select("session_id").filter(has("session_id")).distinct()
    return _sample_per_group(sessions, [], lit(n), n, seed).select("session_id")


def stratified_session_sample(
    actions: DataFrame, n: int = 1000, seed: int = SEED
) -> DataFrame:
    """Sample about ``n`` sessions, with proportional quotas per UTC start hour, rounded up."""
    sessions = (
        actions.filter(has("session_id"))
        .groupBy("session_id")
        .agg(utc_hour(F.min("action_time")).alias("start_hour"))
        .filter(has("start_hour"))
    )
    hourly_counts = sessions.groupBy("start_hour").agg(
        count("*").alias("hour_sessions")
    )
    # There are at most 24 rows, so the unpartitioned window and the broadcast are bounded in size.
    total = F.sum("hour_sessions").over(Window.partitionBy())
    quota = integer_divide(col("hour_sessions") * n + total - 1, total)
    candidates = sessions.join(
        broadcast(hourly_counts.withColumn("quota", quota)), "start_hour"
    )
    sampled = _sample_per_group(
        candidates, ["start_hour", "quota"], col("quota"), n, seed
    )
    return sampled.select("start_hour", "draw_no", "hour_sessions", "session_id")
