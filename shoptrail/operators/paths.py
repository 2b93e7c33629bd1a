"""Page transition and navigation path analysis for sessions.

Visits within a session are ordered by time (nulls first), then by page. Sessions have no
inactivity timeout.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    explode_outer,
    get,
    inline_outer,
    lead,
    lit,
    rank,
    size,
    struct,
    try_divide,
    try_element_at,
)

from shoptrail import schemas
from shoptrail.functions.predicates import has
from shoptrail.functions.times import seconds_between
from shoptrail.operators.ordering import collect_time_buckets, with_lag_lead
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.shaping import (
    count_copies,
    create_literal_df,
    repeat_rows,
    rows_of,
    split_hot_keys,
    union_all,
)

SESSION = ("session_id",)
VISIT_ORDER = ("action_time", "page_id")
PREVIOUS_PAGE = ("page_id", -1)
NEXT_PAGE = ("page_id", 1)
HOPS_SCHEMA = schemas.schema(
    page_flow=schemas.TEXT,
    step=schemas.INT,
    from_page=schemas.LONG,
    to_page=schemas.LONG,
)

Flow = Sequence[int | None]


class Hop(NamedTuple):
    """Two adjacent pages in a flow; ``step`` is the 1-based position of the source page."""

    page_flow: str
    step: int
    from_page: int
    to_page: int


def get_flow_hops(flow: Flow) -> list[Hop]:
    """Return a flow's distinct hops. None marks an invalid page, which no hop includes or spans."""
    hops: dict[tuple[int, int], Hop] = {}
    for step, (source, target) in enumerate(pairwise(flow), start=1):
        if source is not None and target is not None:
            hops.setdefault(
                (source, target), Hop(f"{source}_{target}", step, source, target)
            )
    return list(hops.values())


def build_hop_table(spark: SparkSession, flow: Flow) -> DataFrame:
    """Build a DataFrame of a flow's hops, broadcast because the flow length bounds its size."""
    return broadcast(create_literal_df(spark, get_flow_hops(flow), HOPS_SCHEMA))


def extract_page_visits(actions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the session, time and page of actions with a non-null session and page."""
    return actions.filter(has("session_id", "page_id")).select(
        *SESSION, *VISIT_ORDER, *extra_cols
    )


def page_transitions(visits: DataFrame, tiebreak: str = "page_id") -> DataFrame:
    """Add ``prev_page`` to every visit. It is null for the first visit in a session."""
    visit_counts = count_copies(visits)
    distinct_visits = with_lag_lead(
        visit_counts, SESSION, ["action_time", tiebreak], prev_page=PREVIOUS_PAGE
    )
    duplicate_visits = repeat_rows(visit_counts, col("copies") - 1).withColumn(
        "prev_page", col("page_id")
    )
    columns = [*visits.columns, "prev_page"]
    return distinct_visits.select(*columns).unionByName(
        duplicate_visits.select(*columns)
    )


def collapse_consecutive_visits(visits: DataFrame) -> DataFrame:
    """Keep the first of each run of consecutive visits to a page, with its ``prev_page``."""
    transitions = with_lag_lead(visits, SESSION, VISIT_ORDER, prev_page=PREVIOUS_PAGE)
    return transitions.filter(~col("page_id").eqNullSafe(col("prev_page")))


def flow_transitions(transitions: DataFrame, flow: Flow) -> DataFrame:
    """Return the transitions that match a hop in the flow."""
    matches_hop = (col("prev_page") == col("from_page")) & (
        col("page_id") == col("to_page")
    )
    return transitions.join(
        build_hop_table(transitions.sparkSession, flow), matches_hop, "left_semi"
    )


def page_reach(visits: DataFrame) -> DataFrame:
    """Count the distinct ``sessions`` that visited each page."""
    return visits.groupBy("page_id").agg(count_distinct("session_id").alias("sessions"))


def transition_reach(transitions: DataFrame) -> DataFrame:
    """Count the distinct ``sessions`` that went directly from ``prev_page`` to ``page_id``."""
    grouped = transitions.filter(has("prev_page")).groupBy("prev_page", "page_id")
    return grouped.agg(count_distinct("session_id").alias("sessions"))


def with_convert_rate(counts: DataFrame) -> DataFrame:
    """Add ``convert_rate``, the fraction of sessions on a hop's source page that complete it."""
    return counts.withColumn(
        "convert_rate", try_divide("hop_sessions", "from_sessions")
    )


def mark_duplicate_visits(visits: DataFrame, hops: Sequence[Hop]) -> DataFrame:
    """Add marker rows so that duplicate visits to self-loop pages survive deduplication.

    Rows are deduplicated within a time bucket, which only affects hops from a page to itself. Only
    visits to those pages are counted, and each duplicated visit gets one extra row distinguished
    by its ``copies`` value.
    """
    self_loop_pages = [hop.from_page for hop in hops if hop.from_page == hop.to_page]
    if not self_loop_pages:
        return visits
    visit_counts = count_copies(visits.filter(col("page_id").isin(self_loop_pages)))
    return union_all([visits, visit_counts.filter(col("copies") > 1)])


def build_hop_summary_columns(pages: Column, hops: Sequence[Hop]) -> list[Column]:
    """Summarize a bucket's ordered pages for hop counting. The flow length bounds the size."""
    distinct_hops = {hop.page_flow: hop for hop in hops}.values()
    sources = lit([hop.from_page for hop in distinct_hops]).cast("array<long>")
    targets = lit([hop.to_page for hop in distinct_hops]).cast("array<long>")

    def zip_pages(from_pages: Column, to_pages: Column) -> Column:
        return arrays_zip(from_pages.alias("from_page"), to_pages.alias("to_page"))

    transitions = zip_pages(pages, F.slice(pages, 2, size(pages)))
    return [
        get(pages, 0).alias("opening"),
        try_element_at(pages, lit(-1)).alias("closing"),
        array_intersect(pages, sources).alias("seen"),
        array_intersect(transitions, zip_pages(sources, targets)).alias("made"),
    ]


def count_hop_sessions(
    bucket_summaries: DataFrame, hops: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the sessions that visited each hop's source page and those that completed the hop.

    ``bucket_summaries`` has one row per ``by`` group, session and time bucket. A hop occurs either
    within a bucket or from the last page of one bucket to the first page of the next.
    """
    session_window = Window.partitionBy(*SESSION, *by).orderBy("leg")
    source = col("from_page")
    target = col("to_page")
    is_boundary_hop = (col("closing") == source) & (col("next_opening") == target)
    group_cols = list(dict.fromkeys([*by, *hops.columns]))
    return (
        bucket_summaries.withColumn(
            "next_opening", lead("opening").over(session_window)
        )
        .withColumn("from_page", explode_outer("seen"))
        .join(hops, [name for name in (*by, "from_page") if name in hops.columns])
        .groupBy(*group_cols, *SESSION)
        .agg(
            bool_or(
                array_contains("made", struct(source, target)) | is_boundary_hop
            ).alias("hopped")
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("from_sessions"), count_if("hopped").alias("hop_sessions")
        )
    )


def page_conversion(actions: DataFrame, flow: Flow) -> DataFrame:
    """For each hop A to B, compute the fraction of sessions visiting A that go directly to B.

    Hops are evaluated independently, so this is not a funnel. The query plan does not depend on
    the length of the flow.
    """
    hops = get_flow_hops(flow)
    buckets = collect_time_buckets(
        mark_duplicate_visits(extract_page_visits(actions), hops), SESSION, VISIT_ORDER
    )
    bucket_summaries = buckets.select(
        *SESSION, "leg", *build_hop_summary_columns(col("steps.page_id"), hops)
    )
    counts = count_hop_sessions(
        bucket_summaries, build_hop_table(actions.sparkSession, flow)
    )
    return with_convert_rate(counts).select(*schemas.CONVERSION.names)


def _get_transitions_by_session(visits: DataFrame) -> DataFrame:
    """Compute transitions in one shuffle, for sessions small enough to sort in a single task."""
    session_window = Window.partitionBy(*SESSION).orderBy(*VISIT_ORDER)
    page_window = Window.partitionBy(*SESSION, "page_id").orderBy("next_page")
    row_number = F.row_number().over(page_window)
    first_occurrence_flags = {
        "first_visit": row_number == 1,
        "first_hop": row_number == rank().over(page_window),
    }
    transition_rows = rows_of(
        {"to_page": None, "hops": 1, "first": col("first_visit")},
        {
            "to_page": col("next_page"),
            "hops": has("next_page").cast("int"),
            "first": col("first_hop"),
        },
    )
    return (
        visits.withColumn("next_page", lead("page_id").over(session_window))
        .withColumns(first_occurrence_flags)
        .select(*SESSION, col("page_id").alias("from_page"), transition_rows)
        .filter(col("hops") > 0)
    )


def _get_transitions_by_bucket(visits: DataFrame) -> DataFrame:
    """Compute transitions for sessions of any size, using four shuffles to avoid task skew."""
    transitions = with_lag_lead(
        count_copies(visits), SESSION, VISIT_ORDER, next_page=NEXT_PAGE
    )
    transition_rows = rows_of(
        {"to_page": None, "hops": 1},
        {"to_page": col("next_page"), "hops": has("next_page").cast("int")},
        {"to_page": col("page_id"), "hops": col("copies") - 1},
    )
    return (
        transitions.select(*SESSION, col("page_id").alias("from_page"), transition_rows)
        .filter(col("hops") > 0)
        .groupBy(*SESSION, "from_page", "to_page")
        .agg(F.sum("hops").alias("hops"), lit(True).alias("first"))
    )


def page_hop_rates(visits: DataFrame) -> DataFrame:
    """Compute the single-hop conversion rate for every observed page transition.

    One occurrence of each transition per session is flagged as ``first``, so sessions can be
    counted without a distinct aggregation. Every visit also emits a transition to a null
    ``to_page``, so the same aggregation yields each page's reach.
    """
    regular_visits, skewed_visits = split_hot_keys(visits, "session_id")
    session_count = count_if(col("first") & has("session_id"))
    counts = (
        union_all(
            [
                _get_transitions_by_session(regular_visits),
                _get_transitions_by_bucket(skewed_visits),
            ]
        )
        .groupBy("from_page", "to_page")
        .agg(F.sum("hops").alias("hops"), session_count.alias("hop_sessions"))
    )
    reach = F.max("hop_sessions").over(Window.partitionBy("from_page"))
    return with_convert_rate(
        counts.withColumn("from_sessions", reach).filter(has("to_page"))
    )


def _dwell_seconds() -> Column:
    return seconds_between("action_time", "next_time")


def _compute_dwell_within_buckets(buckets: DataFrame) -> DataFrame:
    """Return each visit's page and the seconds until the next visit in the same time bucket."""
    times = col("steps.action_time")
    next_times = F.slice(times, 2, size(times)).alias("next_time")
    visits = buckets.select(
        inline_outer(arrays_zip("steps.page_id", times, next_times))
    )
    return visits.select("page_id", _dwell_seconds().alias("dwell_seconds"))


def _compute_bucket_boundary_stats(buckets: DataFrame) -> DataFrame:
    """Compute entry, bounce, exit and dwell values for each time bucket's first and last page."""
    session_window = Window.partitionBy(*SESSION)
    ordered_window = session_window.orderBy("leg")
    pages = col("steps.page_id")
    is_single_page = F.min(array_min(pages)).over(session_window) == F.max(
        array_max(pages)
    ).over(session_window)
    boundaries = buckets.select(
        pages[0].alias("opening"),
        element_at("steps", -1).alias("closing"),
        (F.row_number().over(ordered_window) == 1).alias("is_first"),
        lead(col("steps.action_time")[0]).over(ordered_window).alias("next_time"),
        is_single_page.alias("one_page"),
    ).select("*", "closing.*")
    is_first = col("is_first")
    is_last = ~has("next_time")
    first_page_stats = {
        "page_id": col("opening"),
        "entries": is_first,
        "bounces": is_first & col("one_page"),
    }
    last_page_stats = {
        "page_id": col("page_id"),
        "exits": is_last,
        "timed_exits": is_last & has("action_time"),
        "dwell_seconds": _dwell_seconds(),
    }
    return boundaries.select(rows_of(first_page_stats, last_page_stats))


def entry_exit_pages(visits: DataFrame) -> DataFrame:
    """Compute sessions, entries, exits, bounces and average dwell time per page.

    Every timestamped visit except a session's last has a dwell time, which is 0 for duplicates.
    The denominator therefore comes from simple counts, and only distinct visits need sorting.
    """
    buckets = collect_time_buckets(visits, SESSION, VISIT_ORDER)
    page_counts = visits.groupBy("page_id").agg(
        count_distinct("session_id").alias("sessions"),
        count("action_time").alias("timed"),
    )
    total_dwell_seconds = coalesce(F.sum("dwell_seconds"), lit(0))
    dwell_count = F.sum("timed") - count_if("timed_exits")
    return (
        union_all(
            [
                page_counts,
                _compute_dwell_within_buckets(buckets),
                _compute_bucket_boundary_stats(buckets),
            ]
        )
        .groupBy("page_id")
        .agg(
            F.sum("sessions").alias("sessions"),
            *(count_if(name).alias(name) for name in ("entries", "exits", "bounces")),
            try_divide(total_dwell_seconds, dwell_count).alias("avg_dwell_seconds"),
        )
    )


def top_page_paths(visits: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` three-page paths by session count, collapsing consecutive repeats."""
    page_cols = ("page_1", "page_2", "page_3")
    transitions = collapse_consecutive_visits(visits).filter(has("prev_page"))
    paths = (
        with_lag_lead(transitions, SESSION, VISIT_ORDER, page_3=NEXT_PAGE)
        .filter(has("page_3"))
        .withColumnsRenamed({"prev_page": "page_1", "page_id": "page_2"})
        .groupBy(*page_cols)
        .agg(
            count_distinct("session_id").alias("sessions"),
            count("*").alias("occurrences"),
        )
    )
    ranked = top_per_group(
        paths, (), [desc("sessions"), desc("occurrences"), *page_cols], k
    )
    return ranked.select(*page_cols, "rank", "sessions", "occurrences")
