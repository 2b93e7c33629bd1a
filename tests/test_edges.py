"""Edge-case tests with hand-computed expected results. All users are synthetic."""

import datetime as dt
from decimal import Decimal

from pytest import approx, mark

from shoptrail import schemas
from shoptrail.operators import (
    baskets,
    catalogue,
    categories,
    commerce,
    paths,
    profiles,
    quality,
    sampling,
    search,
    sessions,
    visits,
)
from shoptrail.operators.shaping import HOT_KEY_ROW_THRESHOLD
from shoptrail.plans.tasks import Task
from tests.support import make_actions_df, timestamp_at, make_df, rows, make_visits_df

DAY = 86_400


def make_event(
    event_type: str, user_id: int | None, second: int | None, price=None, **overrides
) -> dict:
    base = {
        "event_type": event_type,
        "user_id": user_id,
        "event_time": timestamp_at(second),
        "product_id": 1,
    }
    return (
        base
        | {"category": "c", "price": None if price is None else Decimal(price)}
        | overrides
    )


def events(spark, *records: dict):
    return make_df(spark, records, schemas.EVENTS)


def make_action(session_id: str | None, second: int | None = 0, **overrides) -> dict:
    return {"session_id": session_id, "action_time": timestamp_at(second), **overrides}


def january_date(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def test_cart_is_abandoned_unless_purchased_within_24_hours_inclusive(spark):
    events_df = events(
        spark,
        *(
            make_event("cart", user, 10, price)
            for user in range(1, 6)
            for price in (5, 7, None)
        ),
        make_event("purchase", 1, 10),
        make_event("purchase", 2, 10 + DAY),
        make_event("purchase", 3, 11 + DAY),
        make_event("purchase", 4, 9),
        make_event("purchase", 5, 20, product_id=2),
        make_event("cart", 6, 2 * DAY),
        make_event("cart", 7, 2 * DAY + 1),
        make_event("view", None, 3 * DAY),
    )
    abandoned = [(user, 1, timestamp_at(10), 7) for user in (3, 4, 5)]
    assert rows(commerce.abandoned_carts(events_df)) == [
        *abandoned,
        (6, 1, timestamp_at(2 * DAY), None),
    ]


def test_funnel_allows_tied_timestamps_but_not_out_of_order_steps(spark):
    steps = {
        "at once": [("view", 5), ("cart", 5), ("purchase", 5)],
        "cart first": [("cart", 1), ("view", 2), ("purchase", 3)],
        "carts around": [("cart", 1), ("view", 2), ("purchase", 3), ("cart", 4)],
        "cart between": [
            ("cart", 1),
            ("view", 2),
            ("cart", 3),
            ("purchase", 3),
            ("cart", 9),
        ],
    }
    event_log = [
        make_event(event_type, 1, t, user_session=s)
        for s in steps
        for event_type, t in steps[s]
    ]
    event_log = events(
        spark,
        *event_log,
        make_event("view", 1, 0, category="d", user_session="at once"),
    )
    expected = [("c", 4, 3, 2, 3 / 4, 2 / 3), ("d", 1, 0, 0, 0.0, None)]
    assert rows(commerce.category_purchase_funnel(event_log)) == expected


def test_rolling_window_spans_seven_calendar_days(spark):
    events_df = events(
        spark,
        *[make_event("purchase", 1, DAY - 1, "0.10", user_session="s")] * 3,
        make_event("cart", None, 6 * DAY),
        make_event("view", 2, 7 * DAY),
    )
    assert rows(commerce.daily_shop_metrics(events_df)) == [
        (january_date(1), 0, 0, 3, 0.3, 1, 1, 1, 1),
        (january_date(7), 0, 1, 0, 0.0, 0, 0, 0, 1),
        (january_date(8), 1, 0, 0, 0.0, 1, 0, 1, 1),
    ]


def test_retention_week_ends_on_last_second_of_sunday(spark):
    views = [(1, 7 * DAY - 1), (1, 7 * DAY), (2, 0), (2, 21 * DAY), (3, 7 * DAY)]
    events_df = events(
        spark, *(make_event("view", user, second) for user, second in views)
    )
    assert rows(commerce.weekly_retention(events_df)) == [
        (january_date(1), 0, 2, 2, 1.0),
        (january_date(1), 1, 2, 1, 0.5),
        (january_date(1), 3, 2, 1, 0.5),
        (january_date(8), 0, 1, 1, 1.0),
    ]


def test_tiers_are_not_compared_across_an_empty_month(spark):
    february, april = 31 * DAY, 95 * DAY
    events_df = events(
        spark,
        make_event("cart", 1, february - 1),
        *[make_event("purchase", 1, february)] * 2,
        make_event("view", 2, 0),
        make_event("cart", 3, february),
        make_event("cart", 3, april),
    )
    migrations = [
        ("inactive", "potential"),
        ("potential", "high_value"),
        ("silent", "inactive"),
    ]
    assert rows(profiles.tier_migration(events_df)) == [
        (dt.date(2024, 2, 1), *m, 1) for m in migrations
    ]


def test_affinity_compares_tier_with_all_known_buyers(spark):
    purchases = [(1, "a", 2), (1, "a", None), (1, "A", 3), (2, "a", 4), (None, "A", 9)]
    events_df = events(
        spark,
        *(make_event("purchase", u, None, p, category=c) for u, c, p in purchases),
    )
    assert rows(profiles.tier_category_affinity(events_df)) == [
        ("high_value", "A", 1, 1, 3.0, approx(4 / 3)),
        ("high_value", "a", 2, 1, 2.0, approx(8 / 9)),
        ("silent", "a", 1, 1, 4.0, approx(4 / 3)),
    ]


def test_tied_buyers_get_equal_rfm_scores(spark):
    purchases = [
        (1, DAY - 1, 5),
        (2, DAY, 5),
        (3, DAY, None),
        (4, 0, 5),
        (4, 2 * DAY, 5),
    ]
    events_df = events(
        spark,
        *(make_event("purchase", *p) for p in purchases),
        make_event("view", 1, 9 * DAY),
    )
    assert rows(profiles.rfm_scores(events_df)) == [
        (1, 2, 1, 5.0, 1, 1, 2),
        (2, 1, 1, 5.0, 2, 1, 2),
        (3, 1, 1, 0.0, 2, 1, 1),
        (4, 0, 2, 10.0, 4, 4, 4),
    ]


def test_rule_recommendations_require_full_antecedent_and_keep_top_three(spark):
    rule_specs = [
        ("a", "b", 0.4),
        ("ab", "z", 0.9),
        ("a", "z", 0.5),
        ("a", "y", 0.5),
        ("ax", "w", 1.0),
    ]
    rule_specs += [("a", "q", 0.3), ("a", "r", 0.3 + 1e-12)]
    rules = (
        {"antecedent": list(a), "consequent": c, "confidence": p}
        for a, c, p in rule_specs
    )
    rules = make_df(
        spark, rules, "antecedent array<string>, consequent string, confidence double"
    )
    user_baskets = (
        {"user_id": user, "items": list(items)}
        for user, items in enumerate(["a", "ab", "b"])
    )
    user_baskets = make_df(spark, user_baskets, "user_id long, items array<string>")
    assert rows(
        baskets.recommend_from_rules(user_baskets, rules), "user_id", "rank", "category"
    ) == [
        *[(0, 1, "y"), (0, 2, "z"), (0, 3, "b")],
        *[(1, 1, "z"), (1, 2, "y"), (1, 3, "q")],
    ]


def test_search_attribution_breaks_ties_by_greatest_keyword(spark):
    records = [
        make_action("s", 0, click_category_id="before any search"),
        make_action("s", 5, search_keyword="Tea"),
        make_action("s", 5, search_keyword="cup"),
        make_action("s", 5, click_category_id="1"),
        make_action("s", 3 * DAY, order_category_ids=["1", "2"]),
        make_action("s", None, pay_category_ids=["1"]),
        make_action("t", 9, search_keyword="TEA"),
        *[make_action("t", 10, pay_category_ids=["1"])] * 2,
    ]
    outcomes = search.search_keyword_outcomes(make_actions_df(spark, records))
    assert rows(outcomes) == [("cup", 1, 1, 0, 0, 0), ("tea", 2, 2, 1, 1, 2)]


def test_shared_session_counts_once_per_subtotal(spark):
    action_records = [
        make_action("shared", 0, user_id=1, page_id=1),
        make_action("shared", 10, user_id=2, page_id=2),
        make_action("timeless", None, user_id=1, page_id=1),
        make_action("stranger", 0, user_id=9, page_id=1),
    ]
    user_records = [
        {"user_id": 1, "sex": "Male", "city": "X"},
        {"user_id": 2, "sex": "male"},
    ] * 2
    users = make_df(spark, user_records, schemas.USERS)
    cube = sessions.segment_session_cube(make_actions_df(spark, action_records), users)
    assert cube.count() == 12
    assert rows(cube.filter("level IN (2, 3, 7)")) == [
        (2, "male", "*", "X", 2, 5.0, 1.5),
        (2, "male", "*", "unknown", 1, 10.0, 2.0),
        (3, "male", "*", "*", 2, 5.0, 1.5),
        (7, "*", "*", "*", 2, 5.0, 1.5),
    ]


def test_gap_of_exactly_1800_seconds_does_not_end_visit(spark):
    views = [(DAY - 900, "a"), (DAY + 900, "b"), (DAY + 900, "b"), (DAY + 2701, None)]
    events_df = events(
        spark, *(make_event("view", 1, second, user_session=s) for second, s in views)
    )
    assert rows(visits.sessionize_by_gap(events_df)) == [
        (1, 1, timestamp_at(DAY - 900), timestamp_at(DAY + 900), 3, 2),
        (1, 2, timestamp_at(DAY + 2701), timestamp_at(DAY + 2701), 1, 0),
    ]


def test_hourly_sample_quota_is_rounded_up(spark):
    records = [
        make_action(f"early{n}", second) for n in range(7) for second in (3599, 9000)
    ]
    records += [make_action("late", DAY + 3600), make_action("timeless", None)]
    sample = rows(
        sampling.stratified_session_sample(make_actions_df(spark, records), n=3)
    )
    assert [row[:3] for row in sample] == [(0, 1, 7), (0, 2, 7), (0, 3, 7), (1, 1, 1)]
    assert len({row[3] for row in sample}) == 4 and sample[-1][3] == "late"


def test_null_timestamps_sort_first_and_duplicates_have_zero_dwell_time(spark):
    records = [
        ("s", None, 3),
        ("s", 0, 1),
        ("s", 0, 1),
        ("s", 5000, 2),
        ("b", 0, 2),
        ("b", 4, 2),
    ]
    assert rows(paths.entry_exit_pages(make_visits_df(spark, records))) == [
        (1, 1, 0, 0, 0, 2500.0),
        (2, 2, 1, 2, 1, 4.0),
        (3, 1, 1, 0, 0, None),
    ]


def make_visits_from_paths(spark, **page_paths: str):
    records = (
        (s, 1000 * n, int(page))
        for s in page_paths
        for n, page in enumerate(page_paths[s])
    )
    return make_visits_df(spark, records)


def test_paths_overlap_and_collapse_consecutive_duplicate_pages(spark):
    top_paths = paths.top_page_paths(
        make_visits_from_paths(spark, s="1122121", t="212", u="12")
    )
    assert rows(top_paths) == [(1, 2, 1, 2, 1, 2), (2, 1, 2, 1, 2, 2)]


def test_hop_rate_denominator_includes_exit_pages(spark):
    assert rows(
        paths.page_hop_rates(make_visits_from_paths(spark, s="11212", t="1"))
    ) == [
        (1, 1, 1, 1, 2, 0.5),
        (1, 2, 2, 1, 2, 0.5),
        (2, 1, 1, 1, 1, 1.0),
    ]


@mark.parametrize("copies", [2, HOT_KEY_ROW_THRESHOLD + 1])
def test_hop_rates_with_duplicates_ties_and_nulls(spark, copies):
    tied = [("s", None, 2), *[("s", 0, 1)] * copies, ("s", 0, 3)]
    null_session = [*[(None, 0, 1)] * copies, (None, 1, 2)]
    null_page = [("t", 0, 1), ("t", 1, None), ("t", 2, 2)]
    assert rows(
        paths.page_hop_rates(make_visits_df(spark, tied + null_session + null_page))
    ) == [
        (None, 2, 1, 1, 1, 1.0),
        (1, 1, 2 * (copies - 1), 1, 2, 0.5),
        (1, 2, 1, 0, 2, 0.0),
        (1, 3, 1, 1, 2, 0.5),
        (2, 1, 1, 1, 2, 0.5),
    ]


def test_hop_rates_combine_hot_key_and_regular_sessions(spark):
    visits_df = make_visits_from_paths(
        spark, crawler="12" * HOT_KEY_ROW_THRESHOLD, s="1212", t="1", u="13"
    )
    assert rows(paths.page_hop_rates(visits_df)) == [
        (1, 2, HOT_KEY_ROW_THRESHOLD + 2, 2, 4, 0.5),
        (1, 3, 1, 1, 4, 0.25),
        (2, 1, HOT_KEY_ROW_THRESHOLD, 2, 2, 1.0),
    ]


def test_null_sessions_count_toward_category_rank_but_are_not_returned(spark):
    clicks = [(None, "9")] * 4 + [
        ("b", "10"),
        ("a", "10"),
        ("B", "10"),
        *[("a", "2")] * 3,
    ]
    actions_df = make_actions_df(
        spark, (make_action(s, click_category_id=c) for s, c in clicks)
    )
    top_sessions = categories.top_sessions_per_category(
        actions_df, categories=2, sessions=2
    )
    assert rows(top_sessions) == [("10", 2, "B", 1, 1), ("10", 2, "a", 2, 1)]


def test_products_rank_by_clicks_then_orders_then_payments_then_id_string(spark):
    records = [
        *({"city_id": 1, "click_product_id": product} for product in (9, 10, 11)),
        {"city_id": 1, "order_product_ids": ["09", "09"], "pay_product_ids": ["11"]},
        {"click_product_id": 9},
    ]
    assert rows(categories.city_top_products(make_actions_df(spark, records))) == [
        (1, "09", 4, 0, 2, 0),
        (1, "10", 2, 1, 0, 0),
        (1, "11", 1, 1, 0, 1),
        (1, "9", 3, 1, 0, 0),
    ]


def test_duplicates_are_detected_before_trimming(spark):
    valid = {"user_id": 1, "user_session": "s", "event_time": "2024-02-29 00:00:00 UTC"}
    invalid = {"user_id": 2, "user_session": " ", "event_time": "2023-02-29 00:00:00"}
    report = quality.input_quality_report(
        make_df(
            spark,
            [valid, valid, valid | {"user_session": "s "}, invalid],
            schemas.RAW_EVENTS,
        ),
        make_df(spark, [{}, {}], schemas.RAW_ACTIONS),
        make_df(
            spark, [{"user_id": 1}, {"user_id": 1, "age": 3}, {}, {}], schemas.USERS
        ),
    )
    checks = ("bad_time", "no_session", "no_user", "repeated_row", "unknown_user")
    assert rows(report) == [
        *(
            ("shop_events", name, n, 4)
            for name, n in zip(checks, (1, 1, 0, 1, 1), strict=True)
        ),
        ("user_info", "no_user", 2, 4),
        ("user_info", "repeated_user", 1, 4),
        *(
            ("visit_actions", name, n, 2)
            for name, n in zip(checks, (2, 2, 2, 1, 0), strict=True)
        ),
    ]


@mark.parametrize(
    "crowded", [1, 2, None], ids=["known user", "unknown user", "no user"]
)
def test_quality_report_counts_hot_key_duplicates_like_other_rows(spark, crowded):
    valid = {"user_session": "s", "event_time": "2024-02-29 00:00:00 UTC"}
    variants = [valid, valid, valid | {"brand": ""}, valid | {"category_code": ""}, {}]
    records = [row | {"user_id": user} for user in (1, 2, None) for row in variants]
    records += [{"user_id": crowded}] * HOT_KEY_ROW_THRESHOLD
    report = quality.input_quality_report(
        make_df(spark, records, schemas.RAW_EVENTS),
        make_df(spark, [], schemas.RAW_ACTIONS),
        make_df(spark, [{"user_id": 1}, {"user_id": 1}, {}], schemas.USERS),
    )
    events_report = report.filter("table_name = 'shop_events'")
    assert dict(rows(events_report, "check_name", "bad_rows")) == {
        "no_user": 5 + HOT_KEY_ROW_THRESHOLD * (crowded is None),
        "unknown_user": 5 + HOT_KEY_ROW_THRESHOLD * (crowded == 2),
        **dict.fromkeys(
            ["no_session", "bad_time", "repeated_row"], 3 + HOT_KEY_ROW_THRESHOLD
        ),
    }
    assert rows(events_report, "total_rows") == [(len(records),)] * 5


def test_price_period_spans_gaps_and_reverted_price_starts_new_period(spark):
    events_df = events(
        spark,
        make_event("view", 1, 0, 5),
        make_event("cart", None, 0, 4),
        make_event("view", 1, 3 * DAY, 5),
        make_event("view", 1, 3 * DAY + 1, 0),
        make_event("wishlist", 1, 3 * DAY + 2, 3),
        *[make_event("purchase", 1, 3 * DAY + 3, 5)] * 2,
    )
    assert rows(catalogue.product_price_history(events_df)) == [
        (1, timestamp_at(0), timestamp_at(3 * DAY + 2), 5, None, 2, 1, 0),
        (1, timestamp_at(3 * DAY + 2), timestamp_at(3 * DAY + 3), 3, 5, 0, 0, 0),
        (1, timestamp_at(3 * DAY + 3), None, 5, 3, 0, 0, 2),
    ]


def test_revenue_share_is_null_when_parent_category_has_zero_revenue(spark):
    sales = [
        ("a.b", 1, 3, "y"),
        ("a.b", 1, 3, "x"),
        ("a", None, -6, None),
        (".c", 2, 2, None),
    ]
    events_df = events(
        spark,
        *(make_event("purchase", u, 0, p, category=c, brand=b) for c, u, p, b in sales),
    )
    assert rows(catalogue.category_tree_sales(events_df)) == [
        ("", 1, 1, 1, 2.0, 1.0, None),
        (".c", 2, 1, 1, 2.0, 1.0, None),
        ("a", 1, 3, 1, 0.0, 0.0, "x"),
        ("a.b", 2, 2, 1, 6.0, None, "x"),
    ]
