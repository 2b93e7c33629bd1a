"""Ordered funnels and sequential pattern mining over page visits, allowing gaps between steps."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    col,
    collect_list,
    concat,
    contains,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    lit,
    nullifzero,
    position,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)
from pyspark.sql.types import ArrayType

from shoptrail import schemas
from shoptrail.functions.times import DAY_SECONDS, time_bucket
from shoptrail.operators.combining import join_lookup, semi_join
from shoptrail.operators.ordering import collect_time_buckets
from shoptrail.operators.paths import SESSION, VISIT_ORDER, collapse_consecutive_visits
from shoptrail.operators.shaping import (
    computed_once,
    create_empty_df,
    rows_of,
    repartition_by_keys,
)
from shoptrail.workspace import materialize

LONG_SESSION_VISITS = 10_000
# PrefixSpan mines a prefix in a single task once its projected database is at most this size.
VISITS_PER_MINING_TASK = 4_000_000

_SEQUENCES_SCHEMA = schemas.schema(
    pages=ArrayType(schemas.LONG), sessions=schemas.LONG, support=schemas.DOUBLE
)


def _collect_pages_by_bucket(visits: DataFrame, *custom_bucket: Column) -> DataFrame:
    ordered = collect_time_buckets(
        visits.select(*SESSION, *VISIT_ORDER, *custom_bucket), SESSION, VISIT_ORDER
    )
    return ordered.select(*SESSION, "leg", col("steps.page_id").alias("pages"))


def _collect_in_bucket_order(column: str) -> Column:
    """Aggregate a column's values into an array ordered by time bucket (``leg``)."""
    return sort_array(collect_list(struct("leg", column)))[column]


def _encode_page_sequence() -> Column:
    """Encode a bucket's pages as a string, as substring search is much faster than array lambdas."""
    joined_pages = array_join(col("pages").cast("array<string>"), ",")
    return concat(lit(",,"), joined_pages, lit(",")).alias("trail")


def _encode_page(page: Column) -> Column:
    """Encode a page id as the comma-delimited token used in the ``trail`` column."""
    return concat(lit(","), page.cast("string"), lit(","))


def _count_steps_reached(encoded_buckets: DataFrame) -> DataFrame:
    """Count the steps of a ``flow`` that each session completes in order.

    Each time bucket independently builds a small transition table from every starting step to the
    step reached. Applying these tables in bucket order gives the result without collecting all of
    a session's visits.
    """
    flow = col("flow")

    def append_next_match(positions: Column, page: Column) -> Column:
        """Append the page's position after the last match. A null propagates to all later steps."""
        search_start = element_at(positions, -1) + 1
        return array_append(
            positions, nullifzero(position(_encode_page(page), "trail", search_start))
        )

    def get_step_reached(start_step: Column) -> Column:
        """Return the step reached from ``start_step``, searching from the leading sentinel comma."""
        remaining = F.slice(flow, start_step + 1, size(flow))
        positions = aggregate(remaining, lit([1]).cast("array<int>"), append_next_match)
        return start_step + size(array_compact(positions)) - 1

    transitions = transform(sequence(lit(0), size(flow)), get_step_reached)
    steps_reached = aggregate(
        _collect_in_bucket_order("progress"), lit(0), lambda step, table: table[step]
    )
    return (
        computed_once(encoded_buckets, "trail")
        .select(*SESSION, "flow", "leg", transitions.alias("progress"))
        .groupBy(*SESSION, "flow")
        .agg(steps_reached.alias("reached"))
    )


def ordered_page_funnel(visits: DataFrame, flow: Sequence[int]) -> DataFrame:
    """For each step of a flow, count the sessions that visited all pages up to it in order."""
    if not flow:
        raise ValueError("a funnel needs at least one page")
    page_buckets = _collect_pages_by_bucket(visits.filter(col("page_id").isin(*flow)))
    flow_literal = lit(list(flow)).cast("array<long>").alias("flow")
    progress = _count_steps_reached(
        page_buckets.select(*SESSION, "leg", _encode_page_sequence(), flow_literal)
    )
    counts = array(*(count_if(col("reached") > index) for index in range(len(flow))))
    session_counts = col("counts")
    steps = (
        {
            "step": index + 1,
            "page_id": lit(page).cast("long"),
            "sessions": session_counts[index],
            "step_rate": try_divide(
                session_counts[index], get(session_counts, index - 1)
            ),
            "overall_rate": try_divide(session_counts[index], session_counts[0]),
        }
        for index, page in enumerate(flow)
    )
    return progress.agg(counts.alias("counts")).select(rows_of(*steps))


def _mine_whole_sessions(
    page_buckets: DataFrame, num_sessions: int, min_count: int, max_length: int
) -> DataFrame:
    """Run PrefixSpan on sessions that each fit in one row."""
    pages = col("pages")
    collapsed_pages = F.filter(
        pages, lambda page, index: ~page.eqNullSafe(get(pages, index - 1))
    )
    sequences = (
        page_buckets.groupBy(*SESSION)
        .agg(flatten(_collect_in_bucket_order("pages")).alias("pages"))
        .select(transform(collapsed_pages, lambda page: array(page)).alias("sequence"))
    )
    # Subtract 0.5 so the threshold is exactly min_count after MLlib takes the ceiling.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / num_sessions,
        maxPatternLength=max_length,
        maxLocalProjDBSize=VISITS_PER_MINING_TASK,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    return patterns.select(
        flatten("sequence").alias("flow"), col("freq").alias("sessions")
    )


def _match_sessions_to_flows(visits: DataFrame, flows: DataFrame) -> DataFrame:
    """Return one row per session and flow it contains, matching in daily buckets."""
    flows_by_page = flows.select(
        "flow", explode(array_distinct("flow")).alias("page_id")
    )
    # Filtering to the flows' pages allows daily buckets, so far fewer buckets join to each flow.
    flow_visits = semi_join(
        collapse_consecutive_visits(visits), flows_by_page, "page_id"
    )
    daily_buckets = _collect_pages_by_bucket(
        flow_visits, time_bucket("action_time", DAY_SECONDS).alias("leg")
    )
    exploded_pages = explode(array_distinct("pages")).alias("page_id")
    encoded_buckets = repartition_by_keys(daily_buckets, "leg", *SESSION).select(
        "*", _encode_page_sequence()
    )
    buckets_by_page = encoded_buckets.select(*SESSION, "leg", "trail", exploded_pages)
    # A bucket joins to a flow on every shared page. Deduplicate by keeping the smallest page id.
    shared_pages = F.filter("flow", lambda page: contains("trail", _encode_page(page)))
    is_min_page = col("page_id") == array_min(shared_pages)
    progress = _count_steps_reached(
        join_lookup(buckets_by_page, flows_by_page, ["page_id"]).filter(is_min_page)
    )
    completed = progress.filter(col("reached") == size("flow"))
    return completed.select("flow", lit(1).alias("sessions"))


def frequent_page_sequences(
    visits: DataFrame,
    min_support: float = 0.05,
    min_sessions: int = 10,
    long_session_visits: int = LONG_SESSION_VISITS,
) -> DataFrame:
    """Find all frequent page sequences of any length. Consecutive visits to a page count as one.

    PrefixSpan needs each session in one row, so long sessions are excluded from mining. The
    support threshold is lowered by the number excluded, so no frequent sequence is missed. The
    long sessions are then matched against the candidate patterns to make every count exact.
    """
    page_buckets = materialize(_collect_pages_by_bucket(visits), "page-legs")
    lengths = page_buckets.groupBy(*SESSION).agg(F.sum(size("pages")).alias("visits"))
    num_sessions, num_visits, max_length = lengths.agg(
        count("*"), F.sum("visits"), F.max("visits")
    ).first()
    min_count = max(
        math.ceil(Fraction(str(min_support)) * num_sessions), min_sessions, 1
    )
    if num_sessions < min_count:
        return create_empty_df(visits.sparkSession, _SEQUENCES_SCHEMA)

    # Fewer than min_count / 2 sessions can exceed this, so the lowered threshold stays meaningful.
    length_limit = max(long_session_visits, math.ceil(2 * num_visits / min_count))
    if max_length <= length_limit:
        counts = _mine_whole_sessions(page_buckets, num_sessions, min_count, max_length)
    else:
        long_sessions = materialize(
            lengths.filter(col("visits") > length_limit), "long-sessions"
        )
        num_long = long_sessions.count()
        regular_buckets = join_lookup(page_buckets, long_sessions, SESSION, "left_anti")
        candidates = _mine_whole_sessions(
            regular_buckets, num_sessions - num_long, min_count - num_long, length_limit
        )
        candidates = materialize(candidates, "page-sequences")
        long_matches = _match_sessions_to_flows(
            semi_join(visits, long_sessions, *SESSION), candidates
        )
        partial_counts = candidates.unionByName(long_matches)
        counts = partial_counts.groupBy("flow").agg(F.sum("sessions").alias("sessions"))
    return counts.filter(col("sessions") >= min_count).select(
        col("flow").alias("pages"),
        "sessions",
        (col("sessions") / num_sessions).alias("support"),
    )
