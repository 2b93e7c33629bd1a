"""Tests for the core analyses on small inputs with hand-computed expected results."""

import datetime as dt
from decimal import Decimal

import pytest

from shoptrail import schemas
from shoptrail.operators import baskets, categories, filters, paths, profiles, sessions
from shoptrail.plans import analyses
from tests.support import make_df, rows

MARCH_1 = dt.date(2019, 3, 1)
MARCH_2 = dt.date(2019, 3, 2)


def session_ids(df) -> set[str]:
    return {session_id for (session_id,) in rows(df, "session_id")}


def test_session_metrics_count_distinct_pages_and_exclude_unknown_users(
    small_actions, small_users
):
    metrics_df = sessions.session_metrics(
        filters.filter_cohort_actions(small_actions, small_users)
    )
    assert rows(
        metrics_df, "session_id", "visit_length", "step_length", "action_count"
    ) == [
        ("s1", 30, 2, 4),
        ("s2", 31, 4, 4),
        ("s3", 5, 2, 2),
        ("s4", 0, 0, 1),
    ]


def test_session_without_pages_is_counted_but_has_no_depth_bucket(
    small_actions, small_users
):
    stats = analyses.session_job(small_actions, small_users).first().asDict()
    assert {name: count for name, count in stats.items() if count} == {
        "session_count": 4,
        "visit_length_1s_3s": 1,
        "visit_length_4s_6s": 1,
        "visit_length_10s_30s": 1,
        "visit_length_30s_60s": 1,
        "step_length_1_3": 2,
        "step_length_4_6": 1,
    }


def test_histogram_bucket_boundaries(spark):
    schema = "visit_length long, step_length long"
    seconds = (
        None,
        0,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
    )
    metrics_df = make_df(
        spark, ({"visit_length": length} for length in seconds), schema
    )
    durations_df = sessions.duration_histogram(metrics_df)
    assert [count for _, count in rows(durations_df, "position", "sessions")] == [
        3,
        *[2] * 7,
        1,
    ]
    page_counts = (0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61)
    depths_df = sessions.step_histogram(
        make_df(spark, ({"step_length": p} for p in page_counts), schema)
    )
    assert [count for _, count in rows(depths_df, "position", "sessions")] == [
        *[2] * 5,
        1,
    ]


@pytest.mark.parametrize(
    ("tests", "expected"),
    [
        ({"sex": "MALE"}, {"s1", "s3"}),
        ({"min_age": 61, "max_age": 61}, {"s2", "s4"}),
        ({"cities": ["上海"], "professions": []}, {"s2", "s4"}),
        ({"professions": ["Teacher"]}, set()),
        ({"sex": "' OR ''='"}, set()),
    ],
)
def test_cohort_filters(small_actions, small_users, tests, expected):
    cohort_df = filters.filter_users(small_users, **tests)
    assert (
        session_ids(filters.filter_cohort_actions(small_actions, cohort_df)) == expected
    )


def test_sessions_match_by_search_or_click_but_not_by_order(small_actions):
    matched_df = filters.filter_matching_sessions(
        small_actions, keywords=["tea"], categories=["8"]
    )
    assert session_ids(matched_df) == {"s2", "s3"}
    assert matched_df.count() == 6


def test_empty_filter_list_keeps_all_rows(small_actions):
    assert filters.filter_in_list(small_actions, "search_keyword", []).count() == 12
    assert (
        filters.filter_list_overlap(small_actions, "order_category_ids", []).count()
        == 12
    )
    assert (
        filters.filter_in_list(small_actions, "search_keyword", [" TEA", ""]).count()
        == 1
    )
    assert (
        filters.filter_list_overlap(small_actions, "order_category_ids", [7, 8]).count()
        == 2
    )


def test_categories_rank_by_clicks_then_orders_and_ignore_missing_click_ids(
    small_actions,
):
    ranking_df = analyses.category_job(small_actions)
    assert rows(ranking_df, "rank", "category_id", *categories.COUNTS) == [
        (1, "8", 2, 2, 1),
        (2, "7", 2, 1, 0),
        (3, "5", 2, 0, 0),
        (4, "9", 0, 0, 1),
    ]


def test_start_date_filter_applies_without_end_date(small_actions):
    assert rows(analyses.category_job(small_actions, start=MARCH_2), "category_id") == [
        ("5",)
    ]


def test_conversion_counts_direct_transitions_once_per_session(small_actions):
    rates_df = analyses.conversion_job(small_actions, [1, 2, 3, 6, 1])
    assert rows(rates_df) == [
        ("1_2", 1, 3, 1, 1 / 3),
        ("2_3", 2, 3, 1, 1 / 3),
        ("3_6", 3, 2, 0, 0.0),
    ]
    assert rows(analyses.conversion_job(small_actions, [1])) == []


def test_null_page_breaks_flow_and_duplicate_transition_keeps_first_step():
    hops = paths.get_flow_hops([1, 2, None, 3, 1, 2])
    assert [(hop.page_flow, hop.step) for hop in hops] == [("1_2", 1), ("3_1", 4)]


def test_date_filter_selects_sample_without_truncating_sessions(small_actions):
    summaries_df, details_df = analyses.extract_job(small_actions, n=10, end=MARCH_1)
    assert session_ids(summaries_df) == session_ids(details_df) == {"s1", "s2", "s3"}
    columns = ("session_id", "end_time", "search_keywords", "click_category_ids")
    overnight_session = rows(summaries_df, *columns)[-1]
    assert overnight_session == ("s3", dt.datetime(2019, 3, 2, 0, 0, 3), "tea", "5")


def make_user_totals_df(spark, *users):
    records = (
        dict(
            zip(
                schemas.USER_TOTALS.names,
                (user_id, *counts, Decimal(spend)),
                strict=True,
            )
        )
        for user_id, (*counts, spend) in enumerate(users)
    )
    return make_df(spark, records, schemas.USER_TOTALS)


def test_assigns_first_matching_tier(spark):
    cases = {
        (0, 0, 5, "100.00"): "vip",
        (0, 0, 5, "99.99"): "high_value",
        (0, 0, 2, "1.00"): "high_value",
        (9, 3, 1, "500.00"): "silent",
        (9, 1, 0, "0"): "potential",
        (3, 0, 0, "0"): "regular",
        (2, 0, 0, "0"): "silent",
    }
    tiers_df = profiles.assign_user_tiers(make_user_totals_df(spark, *cases))
    assert rows(tiers_df, "user_id", "user_level") == list(enumerate(cases.values()))


def test_mean_spend_rounds_half_away_from_zero(spark):
    users_df = make_user_totals_df(
        spark, (0, 0, 2, "1.00"), (0, 0, 2, "1.01"), (0, 0, 1, "-0.01"), (0, 0, 1, "0")
    )
    summary_df = profiles.tier_summary(profiles.assign_user_tiers(users_df))
    assert rows(summary_df) == [("high_value", 2, 1.01), ("silent", 2, -0.01)]


def make_purchases_df(spark, user_baskets: list[str]):
    records = (
        {"user_id": user_id, "event_type": "purchase", "category": category}
        for user_id, basket in enumerate(user_baskets)
        for category in basket
    )
    return make_df(spark, records, schemas.EVENTS)


BASKETS = [*["aab"] * 5, *["abc"] * 2, *["ac"] * 2, "bc", *["a"] * 3]


def test_returns_no_rules_below_minimum_basket_count(spark):
    assert (
        rows(analyses.association_job(make_purchases_df(spark, BASKETS[1:]), 0.25, 0.6))
        == []
    )


def test_rule_text_is_truncated_only_when_max_chars_is_set(spark):
    rule = {"antecedent": ["long", "item"], "consequent": "x" * 600}
    rules_df = make_df(spark, [rule], "antecedent array<string>, consequent string")
    assert rows(baskets.flatten_rules(rules_df)) == [("item,long", "x" * 600)]
    assert rows(baskets.flatten_rules(rules_df, max_chars=6)) == [("item,l", "x" * 6)]
