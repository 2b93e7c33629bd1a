"""Tests for casting inputs and deriving actions and users. Malformed values are synthetic."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.functions import isnull, lit

from shoptrail import schemas
from shoptrail.operators.cleaning import clean_actions, clean_events, clean_users
from shoptrail.operators.prepare import dated_events, derive_users, events_to_actions
from shoptrail.operators.quality import stage_counts
from shoptrail.plans.inputs import Inputs, StoredLog, prepare_job
from tests.support import make_df, rows

EVENT_COLUMNS = (*schemas.RAW_EVENTS.names[:5], "user_id")
RAW_EVENTS = [
    dict(zip(EVENT_COLUMNS, row, strict=True))
    for row in [
        ("2019-10-01 00:00:00 UTC", "view", 405, 77, "home.lamp", 1),
        ("2019-10-01 00:00:05 UTC", "cart", -7, 77, None, 1),
        ("2019-10-01 00:00:09 UTC", "purchase", None, None, None, 1),
        ("2019-10-01T00:00:12 UTC", "VIEW", 200, 77, None, 1),
        ("2019-10-01 00:00:15 UTC", "view", 405, 77, None, None),
        (" ", "view", 405, 77, None, 2),
    ]
]


def clean_column_values(spark, clean_fn, schema, column, values) -> dict:
    """Clean an all-string table and map each raw value of ``column`` to its cleaned value."""
    string_schema = schemas.schema(
        **dict.fromkeys([*schema.names, "given"], schemas.TEXT)
    )
    raw_df = make_df(
        spark, ({column: value, "given": value} for value in values), string_schema
    )
    return dict(rows(clean_fn(raw_df), "given", column))


def test_parses_only_valid_timestamps_in_exact_format(spark):
    expected = {
        " 2024-02-29 23:59:59 ": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        "2023-02-29 10:00:00": None,
        "2024-01-01 23:59:60": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:00:00\n": None,
        "2024-01-01 10:00:00 UTC": None,
        "2024-01-01 1:00:00": None,
        "2024-01-01": None,
        "now": None,
    }
    assert (
        clean_column_values(
            spark, clean_actions, schemas.RAW_ACTIONS, "action_time", expected
        )
        == expected
    )


def test_list_parsing_trims_and_drops_blanks_but_keeps_order_and_duplicates(spark):
    expected = {
        None: [],
        "": [],
        " , ,": [],
        "b, a ,,b": ["b", "a", "b"],
        "x y,\t": ["x y", "\t"],
    }
    actual = clean_column_values(
        spark, clean_actions, schemas.RAW_ACTIONS, "pay_product_ids", expected
    )
    assert actual == expected


def test_malformed_or_out_of_range_integers_become_null(spark):
    expected = {" +7 ": 7, "-0": 0} | dict.fromkeys(
        ["12.0", "n/a", "2147483648", "٣", "1\t"]
    )
    assert (
        clean_column_values(spark, clean_users, schemas.USERS, "age", expected)
        == expected
    )


def test_prices_are_never_rounded(spark):
    expected = {
        "-1.5": Decimal("-1.50"),
        "1.005": None,
        "123456789": None,
        ".5": None,
        "1e2": None,
    }
    assert (
        clean_column_values(spark, clean_events, schemas.RAW_EVENTS, "price", expected)
        == expected
    )


def test_events_map_to_clicks_orders_payments_and_page_visits(spark):
    actions = events_to_actions(make_df(spark, RAW_EVENTS, schemas.RAW_EVENTS))
    columns = ("page_id", "click_category_id", "order_category_ids", "pay_category_ids")
    assert rows(actions, *columns) == [
        (1, None, [], []),
        (1, None, [], ["1"]),
        (6, "home.lamp", [], []),
        (8, None, ["28"], []),
    ]
    assert rows(actions.filter(isnull("action_time")), "date") == [
        (dt.date(2019, 10, 1),)
    ]


def test_extra_columns_pass_through_and_id_bucketing_can_be_disabled(spark):
    raw_events = make_df(spark, RAW_EVENTS[:1], schemas.RAW_EVENTS).withColumn(
        "event_id", lit(9)
    )
    assert rows(
        events_to_actions(raw_events, n_products=None), "page_id", "event_id"
    ) == [(405, 9)]


def test_user_attributes_are_derived_deterministically_from_id(spark):
    users = derive_users(make_df(spark, RAW_EVENTS[:5], schemas.RAW_EVENTS))
    assert rows(users) == [
        (1, "kaggle_1", "user_1", 62, "programmer", "Shenzhen", "female")
    ]


def test_storing_prepared_inputs_reports_counts_and_is_idempotent(spark, tmp_path):
    prepared = prepare_job(make_df(spark, RAW_EVENTS, schemas.RAW_EVENTS))
    stored_log = StoredLog(spark, str(tmp_path))
    for _ in range(2):
        assert stored_log.add(prepared) == {"raw": 6, "valid": 4, "users": 2}
    assert rows(stored_log.inputs().actions) == rows(prepared.actions)


def test_second_batch_appends_only_new_actions_and_users(spark, tmp_path):
    stored_log = StoredLog(spark, str(tmp_path))
    first, second = (make_df(spark, RAW_EVENTS[:n], schemas.RAW_EVENTS) for n in (1, 6))
    assert stored_log.add_actions_of(first) == {"raw": 1, "valid": 1, "users": 1}
    assert stored_log.add_actions_of(second) == {"raw": 6, "valid": 4, "users": 2}


def test_log_with_supplied_actions_does_not_derive_actions_from_events(
    spark, tmp_path, small_actions, small_users
):
    stored_log = StoredLog(spark, str(tmp_path))
    first, second = (
        dated_events(make_df(spark, RAW_EVENTS[:n], schemas.RAW_EVENTS)) for n in (1, 6)
    )
    assert stored_log.add(Inputs(small_actions, small_users, first))["raw"] == 1
    assert stored_log.add_events(second) == {"raw": 6, "valid": 12, "users": 3}


def test_stage_counts_include_empty_stages(small_actions):
    stages = {"all": small_actions, "none": small_actions.limit(0)}
    assert rows(stage_counts(stages)) == [("all", 12), ("none", 0)]
