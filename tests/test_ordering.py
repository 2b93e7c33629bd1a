"""Compare the skew-resistant ordering, ranking and pairing operators with naive implementations."""

import itertools
import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, floor, lead, lit, row_number, size

from shoptrail.models import recommendations
from shoptrail.operators import paths, ranking, sequences
from shoptrail.operators.ordering import (
    collect_time_buckets,
    split_skewed_buckets,
    with_lag_lead,
)
from shoptrail.operators.pairing import products_ordered_together, generate_tiled_pairs
from shoptrail.operators.ranking import rank_by_ranges
from shoptrail.operators.shaping import repeat_rows
from tests.support import make_actions_df, rows, make_visits_df

SHIFTS = {
    "back_3": ("page_id", -3),
    "back_1": ("page_id", -1),
    "on_2": ("action_time", 2),
}


def random_visits(seed: int, sessions: int = 40, pages: int = 4) -> list[tuple]:
    """Generate sessions (two long) with ties, duplicates and null times over many time buckets."""
    rng = random.Random(seed)
    times = [None, *range(0, 20_000, 450)]
    return [
        (f"s{session}", rng.choice(times), rng.randint(1, pages))
        for session in range(sessions)
        for _ in range(150 if session < 2 else rng.randint(1, 6))
    ]


def collapse_consecutive_pages(visits: list[tuple]) -> list[list[int]]:
    sorted_visits = sorted(
        visits, key=lambda v: (v[0], v[1] is not None, v[1] or 0, v[2])
    )
    return [
        [page for page, _ in itertools.groupby(visit[2] for visit in session)]
        for _, session in itertools.groupby(sorted_visits, key=lambda visit: visit[0])
    ]


def contains(pages: list[int], sequence: tuple[int, ...]) -> bool:
    remaining = iter(pages)
    return all(page in remaining for page in sequence)


def shift_with_reference_window(visits):
    window = Window.partitionBy("session_id").orderBy(*paths.VISIT_ORDER)
    return visits.distinct().withColumns(
        {n: lead(*s).over(window) for n, s in SHIFTS.items()}
    )


def test_with_lag_lead_matches_session_window(spark):
    visits = make_visits_df(spark, random_visits(1))
    result = with_lag_lead(visits, paths.SESSION, paths.VISIT_ORDER, **SHIFTS)
    assert rows(result) == rows(shift_with_reference_window(visits))


def test_split_skewed_buckets_bounds_size_and_preserves_order(spark):
    burst = [
        ("busy", second, page) for second in range(-900, 1800, 3) for page in (1, 2)
    ]
    visits = make_visits_df(spark, burst + random_visits(2))
    rebucketed = split_skewed_buckets(visits, paths.SESSION, "action_time", leg_rows=50)
    sizes = collect_time_buckets(rebucketed, paths.SESSION, paths.VISIT_ORDER).select(
        size("steps")
    )
    assert max(rows(sizes)) <= (100,)
    result = with_lag_lead(rebucketed, paths.SESSION, paths.VISIT_ORDER, **SHIFTS)
    assert rows(result) == rows(shift_with_reference_window(visits))


def test_transitions_can_break_ties_by_another_column(spark):
    visits = make_visits_df(spark, [("s", 0, 1), ("s", 0, 2)]).withColumn(
        "event_id", -col("page_id")
    )
    transitions = paths.page_transitions(visits, tiebreak="event_id")
    assert rows(transitions, "page_id", "prev_page") == [(1, 2), (2, None)]


@pytest.mark.parametrize("flow", [(1, 2, 1, 3, 4), (9, 1), (4,)])
def test_funnel_counts_sessions_that_contain_each_prefix(spark, flow):
    visits = random_visits(3)
    expected = [
        (
            step,
            sum(
                contains(pages, flow[:step])
                for pages in collapse_consecutive_pages(visits)
            ),
        )
        for step in range(1, len(flow) + 1)
    ]
    funnel = sequences.ordered_page_funnel(make_visits_df(spark, visits), flow)
    assert rows(funnel, "step", "sessions") == expected


@pytest.mark.parametrize(
    "long_session_visits", [10, 10_000], ids=["set aside", "mined whole"]
)
def test_frequent_sequences_match_exhaustive_search(spark, long_session_visits):
    visits = random_visits(4, sessions=300, pages=3)
    session_paths = collapse_consecutive_pages(visits)
    candidates = (
        s for n in range(1, 7) for s in itertools.product((1, 2, 3), repeat=n)
    )
    counts = {s: sum(contains(pages, s) for pages in session_paths) for s in candidates}
    result = sequences.frequent_page_sequences(
        make_visits_df(spark, visits),
        min_support=0.1,
        long_session_visits=long_session_visits,
    )
    assert rows(result) == sorted(
        (list(s), n, n / 300) for s, n in counts.items() if n >= 30
    )


def test_rank_by_ranges_matches_row_number(spark):
    numbers = spark.range(200).selectExpr("id % 2 AS group", "id * 37 % 101 AS n")
    ranked = rank_by_ranges(
        numbers, ["group"], floor(col("n") / 8), ["n"], col("group") + 20
    )
    window = Window.partitionBy("group").orderBy("n")
    reference = numbers.withColumn("rank", row_number().over(window))
    assert rows(ranked) == rows(reference.filter(col("rank") <= col("group") + 20))


def test_rows_are_repeated_across_chunks(spark):
    repeated = repeat_rows(spark.range(9), col("id"), chunk=4)
    assert rows(repeated) == [(n, copy) for n in range(9) for copy in range(1, n + 1)]


def test_tiling_generates_each_pair_once(spark):
    pairs = generate_tiled_pairs(spark.range(30), (), "id", bands=lit(4))
    assert rows(pairs) == list(itertools.combinations(range(30), 2))


@pytest.mark.parametrize("short_order_items", [0, 4, 100])
def test_pruning_large_orders_preserves_pairs_and_counts(spark, short_order_items):
    rng = random.Random(5)
    products = [str(number) for number in range(60)]
    orders = [
        rng.choices(products, k=rng.choice((1, 2, 3, 8, 8, 25))) for _ in range(40)
    ]
    orders += orders[:6]
    pairs = (itertools.combinations(sorted(set(order)), 2) for order in orders)
    pair_counts = Counter(itertools.chain.from_iterable(pairs))
    actions = make_actions_df(spark, ({"order_product_ids": order} for order in orders))
    result = products_ordered_together(actions, short_order_items)
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert rows(result, "product_a", "product_b", "pair_orders") == expected


def test_single_bulk_order_is_not_expanded_into_all_pairs(spark):
    orders = [[str(number) for number in range(50_000)], ["1", "2"]]
    actions = make_actions_df(spark, ({"order_product_ids": order} for order in orders))
    result = products_ordered_together(actions)
    assert rows(result) == [("1", "2", 2, 2, 2, 1.0)]


def test_tied_products_are_ranked_across_multiple_ranges(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(
        ranking, "rank_by_ranges", rank_spy := mock.Mock(wraps=rank_by_ranges)
    )
    interactions = spark.range(4000).selectExpr(
        "id AS user_id", "id * id AS product_id", "'c' AS category"
    )
    ranked = rows(
        recommendations._rank_products_by_category(interactions),
        "shelf",
        "place",
        "product_id",
    )
    assert ranked == [
        (category, n + 1, n * n) for category in ("", "c") for n in range(4000)
    ]
    range_sizes = rank_spy.call_args.args[0].groupBy("shelf", "range").count()
    assert max(rows(range_sizes, "count")) < (1500,)
