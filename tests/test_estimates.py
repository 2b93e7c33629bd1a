"""Tests comparing sample and sketch estimates with exact counts."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from shoptrail.operators import sampling, sketches
from shoptrail.queries import estimates, preparation
from shoptrail.sources.tables import read_table, read_clean_actions
from tests.support import rows, sql_rows, write_tables

parametrize_data_dirs = pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])


def test_sample_is_one_percent_per_type_regardless_of_partitioning(
    spark, sample_dir, configure
):
    all_events = rows(read_table(spark, sample_dir, "shop_events"))
    sample = rows(preparation.sample_events(spark, sample_dir))
    assert Counter(sample) <= Counter(all_events)
    sample_counts = Counter(row[1] for row in sample)
    for event_type, count in Counter(row[1] for row in all_events).items():
        assert (
            abs(sample_counts[event_type] - count / 100) <= 0.6 * math.sqrt(count) + 6
        )
    configure({"spark.sql.files.maxPartitionBytes": 50_000})
    assert rows(preparation.sample_events(spark, sample_dir)) == sample


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    data_dir = write_tables(tmp_path, shop_events=[{"user_id": 1}] * 40_000)
    assert 300 < preparation.sample_events(spark, data_dir).count() < 500


@pytest.mark.parametrize("fraction", [-1, 0, 1, 5, math.nan])
def test_fraction_outside_open_unit_interval_keeps_all_rows(small_actions, fraction):
    assert sampling.sample_events(small_actions, fraction).count() == 12


def test_sampling_by_session_keeps_complete_sessions(spark, sample_dir):
    raw_events = read_table(spark, sample_dir, "shop_events")
    sample = sampling.sample_events(raw_events, 0.1, key="user_session")
    session_sizes = set(rows(sample.groupBy("user_session").count()))
    assert session_sizes and session_sizes < set(
        rows(raw_events.groupBy("user_session").count())
    )


def test_larger_sample_contains_smaller_sample_regardless_of_row_order(
    spark, sample_dir
):
    actions = read_clean_actions(spark, sample_dir)
    small_sample = rows(sampling.sample_sessions(actions, 50))
    large_sample = rows(
        sampling.sample_sessions(actions.union(actions).repartition(5), 1500)
    )
    hash_order_sql = (
        "SELECT session_id FROM {{session_metrics}} ORDER BY md5('42:' || session_id)"
    )
    assert small_sample == sorted(sql_rows(sample_dir, hash_order_sql)[:50])
    assert large_sample == sorted(sql_rows(sample_dir, hash_order_sql)[:1500])


def test_sampled_ranking_is_close_to_exact_counts(spark, sample_dir):
    exact_sql = """
        WITH scoped AS (SELECT 1 AS scope, * FROM {{prepare_actions_job}})
        FROM {{ranked_categories}}
    """
    exact_counts = {
        category: counts for _, category, _, *counts in sql_rows(sample_dir, exact_sql)
    }
    sampled_ranking = rows(estimates.sampled_category_counts(spark, sample_dir))
    assert [row[0] for row in sampled_ranking] == list(range(1, 11))
    for _, category, *counts in sampled_ranking:
        for estimate, count in zip(counts, exact_counts[category], strict=True):
            assert abs(estimate - count) <= 60 * math.sqrt(count) + 600


@parametrize_data_dirs
def test_reach_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT category, period, count(DISTINCT user_id), count(DISTINCT user_session)
        FROM (
            SELECT *, event_time::VARCHAR AS text, unnest([text[:10], text[:7], 'all']) AS period
            FROM {{clean_events}} WHERE event_time IS NOT NULL
        )
        GROUP BY ALL
    """
    assert rows(estimates.approx_category_reach(spark, data_dir)) == [
        (
            category,
            period,
            *(pytest.approx(n, rel=0.05, abs=2 if n else 0) for n in counts),
        )
        for category, period, *counts in sorted(sql_rows(data_dir, exact_sql))
    ]


@parametrize_data_dirs
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT start_time::DATE, list_sort(list(visit_length)), list_sort(list(step_length))
        FROM {{session_metrics}} WHERE start_time IS NOT NULL GROUP BY ALL
    """
    daily_values = {
        day: {"visit_length": a, "step_length": b}
        for day, a, b in sql_rows(data_dir, exact_sql)
    }
    result = rows(estimates.approx_session_quantiles(spark, data_dir))
    assert len(result) == 8 * len(daily_values)
    for day, metric, percentile, session_count, value in result:
        values = daily_values[day][metric]
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        tolerance = 0.005 * session_count + 1
        assert session_count == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= session_count * percentile / 100
            <= max_rank + tolerance
        )


def make_views_df(spark, num_rows: int, **columns):
    return spark.range(num_rows).withColumns({"event_type": lit("view"), **columns})


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    frequent_id = (
        when(bucket < 3000, -1).when(bucket < 3010, -2).when(bucket < 3014, -3)
    )
    product_id = frequent_id.otherwise(col("id"))
    heavy_hitters = sketches.heavy_products(
        make_views_df(spark, 1_000_000, product_id=product_id)
    )
    assert rows(heavy_hitters) == [
        (-2, pytest.approx(1000, abs=500), 1_000_000),
        (-1, pytest.approx(300_000, abs=500), 1_000_000),
    ]


@parametrize_data_dirs
def test_heavy_hitters_are_complete_and_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        SELECT product_id, count(product_id) FROM {{clean_events}}
        WHERE event_type = 'view' GROUP BY product_id
    """
    exact_counts = dict(sql_rows(data_dir, exact_sql))
    total = sum(exact_counts.values())
    heavy_hitters = rows(estimates.approx_heavy_products(spark, data_dir))
    assert {p for p, n in exact_counts.items() if n >= total / 1000} <= {
        row[0] for row in heavy_hitters
    }
    for product, estimate, reported_total in heavy_hitters:
        assert reported_total == total
        assert (
            abs(estimate - exact_counts[product])
            <= total / 2000
            <= exact_counts[product]
        )


@parametrize_data_dirs
def test_overlap_of_small_audiences_is_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_sql = """
        WITH audiences AS (
            SELECT category, list(DISTINCT user_id) AS users FROM {{clean_events}}
            WHERE event_type = 'view' AND user_id IS NOT NULL GROUP BY category
        )
        SELECT
            a.category, b.category,
            len(list_intersect(a.users, b.users)), list_unique(a.users || b.users)
        FROM audiences AS a JOIN audiences AS b ON a.category < b.category
    """
    estimated = rows(estimates.approx_audience_overlap(spark, data_dir))
    assert estimated == sorted(sql_rows(data_dir, exact_sql))


def test_overlap_is_within_tolerance_when_audiences_exceed_sketch_capacity(spark):
    views_a = make_views_df(spark, 300_000, category=lit("a"), user_id=col("id"))
    views_b = make_views_df(
        spark, 300_000, category=lit("b"), user_id=col("id") + 200_000
    )
    assert rows(sketches.audience_overlap(views_a.union(views_b))) == [
        ("a", "b", pytest.approx(100_000, abs=10_000), pytest.approx(500_000, rel=0.05))
    ]
