"""Tests for ingesting and merging delivered files. Users and malformed lines are synthetic."""

import pytest
from pyspark.sql.functions import col

from shoptrail import schemas
from shoptrail.operators.profiles import assign_user_tiers, aggregate_user_totals
from shoptrail.plans import incremental
from shoptrail.plans.inputs import StoredLog, prepare_job
from shoptrail.sources import deliveries
from shoptrail.sources.csv_files import read_lines, read_raw_events
from shoptrail.sources.tables import (
    read_table,
    read_clean_actions,
    read_clean_events,
    read_clean_users,
)
from tests.stops import SimulatedCrash, stopping_after
from tests.support import assert_matches_sql, rows, sql_rows

HEADER = ",".join(schemas.USERS.names)
USER_FILE = [
    f"\N{BOM}{HEADER}\r",
    '1,ann,"Doe, ""A""", 30 ,,北京,female\r',
    '"2,open quote,x,1,,,',
    "",
    '"3","bob","","12.0","","",""',
    '4,stray"quote,x,1,,,',
    '5, "padded quote",x,1,,,',
    "6,too,few",
    HEADER,
    f'7,"{"long," * 50_000}",x,1,,,',
]


def test_load_is_idempotent_and_accepts_skips_or_quarantines_every_line(
    spark, tmp_path
):
    (tmp_path / "users.csv").write_bytes("\n".join(USER_FILE).encode())
    table = deliveries.DeliveryTable(
        spark, str(tmp_path / "table"), deliveries.USER_FILES
    )
    lines = read_lines(spark, str(tmp_path / "users.csv"))
    table.load(lines.filter("line_no <= 3"))
    table.load(lines)
    table.load(lines)
    assert rows(table.rows(), "line_no", "user_id", "name", "age", "city", "sex") == [
        (2, 1, 'Doe, "A"', 30, "北京", "female"),
        (5, 3, None, None, None, None),
        (10, 7, "x", 1, None, None),
    ]
    malformed_lines = [(line_no, USER_FILE[line_no - 1]) for line_no in (3, 6, 7, 8)]
    assert rows(table.quarantine(), "line_no", "line") == malformed_lines
    assert rows(table.outcomes().drop("file_name")) == [(3, 3, 4)]


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path, configure):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 2001))
        )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    numbered_lines = rows(read_lines(spark, str(tmp_path)), "line_no", "line")
    assert numbered_lines == [
        (line_no, str(line_no)) for line_no in range(1, 2001) for _ in "ab"
    ]


def test_malformed_number_in_trusted_file_nulls_only_that_field(spark, tmp_path):
    line = '2024-01-01 00:00:00 UTC,view,n/a,9223372036854775807,,"A, ""B""",1.5x,7,s'
    (tmp_path / "events.csv").write_text(
        f"{','.join(schemas.RAW_EVENTS.names)}\n{line}\n"
    )
    assert rows(read_raw_events(spark, str(tmp_path))) == [
        (
            "2024-01-01 00:00:00 UTC",
            "view",
            None,
            2**63 - 1,
            None,
            'A, "B"',
            None,
            7,
            "s",
        )
    ]


@pytest.fixture
def delivered(spark, awkward_dir):
    def read_valid_rows(table_name: str, file_spec: deliveries.FileSpec, *parts: int):
        lines = read_table(spark, awkward_dir, table_name)
        file_filter = col("file_name").isin(
            [f"part-{part}.csv" for part in parts or range(3)]
        )
        return deliveries.select_valid_rows(lines.filter(file_filter), file_spec)

    return read_valid_rows


def test_merge_handles_crash_and_out_of_order_files(
    spark, tmp_path, awkward_dir, delivered
):
    action_log = StoredLog(spark, str(tmp_path)).actions
    action_log.append(read_clean_actions(spark, awkward_dir))

    def merge(*parts: int):
        late_actions = delivered("action_lines", deliveries.ACTION_FILES, *parts)
        return incremental.merge_late_actions(action_log, late_actions)

    with stopping_after(0), pytest.raises(SimulatedCrash):
        merge()
    merge(2)
    merge(1, 0)
    expected_sql = (
        "SELECT date, 0 AS added_rows, total_rows FROM {{merge_late_actions}}"
    )
    assert_matches_sql(
        merge().select("date", "added_rows", "total_rows"), awkward_dir, expected_sql
    )


def test_session_upsert_is_idempotent_after_crash(
    spark, tmp_path, awkward_dir, delivered
):
    actions = read_clean_actions(spark, awkward_dir)
    late_actions = delivered("action_lines", deliveries.ACTION_FILES)
    table = incremental.SessionTable(spark, str(tmp_path))
    with stopping_after(1), pytest.raises(SimulatedCrash):
        table.initialize(actions)
        table.apply(actions, late_actions)
    for _ in range(2):
        table.initialize(actions)
        table.apply(actions, late_actions)
    assert_matches_sql(table.read(), awkward_dir, "FROM {{upsert_session_summaries}}")


@pytest.mark.parametrize("order", [(2, 0, 1, 1), (0, 1, 2, 0)])
def test_older_user_file_does_not_overwrite_newer(
    spark, tmp_path, awkward_dir, delivered, order
):
    table = incremental.UserTable(spark, str(tmp_path))
    table.initialize(read_clean_users(spark, awkward_dir))
    for part in order:
        table.apply(delivered("user_lines", deliveries.USER_FILES, part))
    current_users = table.read().select(*schemas.USERS.names, "change")
    assert_matches_sql(current_users, awkward_dir, "FROM {{upsert_users}}")
    assert ("inserted",) in rows(current_users, "change")


@pytest.mark.parametrize("commits", [0, 1, 2])
def test_new_events_are_stored_exactly_once(
    spark, tmp_path, awkward_dir, delivered, commits
):
    stored_log = StoredLog(spark, str(tmp_path))
    initial_counts = stored_log.add(
        prepare_job(read_table(spark, awkward_dir, "shop_events"))
    )
    with stopping_after(commits), pytest.raises(SimulatedCrash):
        stored_log.add_events(delivered("event_lines", deliveries.DATED_EVENT_FILES, 2))
    counts = (
        "SELECT row_key, value FROM {{event_store_job}} WHERE result_table = 'store'"
    )
    counts = dict(sql_rows(awkward_dir, counts))
    expected = {
        "raw": counts["events"],
        "valid": counts["actions"],
        "users": counts["users"],
    }
    for _ in range(2):
        assert (
            stored_log.add_events(
                delivered("event_lines", deliveries.DATED_EVENT_FILES)
            )
            == expected
        )
    assert expected["valid"] > initial_counts["valid"]


@pytest.mark.parametrize(
    "commits", [0, 1], ids=["before recording", "before folding in"]
)
def test_late_events_are_counted_exactly_once(
    spark, tmp_path, awkward_dir, delivered, commits
):
    events = read_clean_events(spark, awkward_dir)
    late_events = delivered("event_lines", deliveries.EVENT_FILES)
    table = incremental.UserTotalsTable(spark, str(tmp_path))
    table.initialize(events)
    with stopping_after(commits), pytest.raises(SimulatedCrash):
        table.apply(events, late_events)
    assert_matches_sql(
        table.apply(events, late_events), awkward_dir, "FROM {{refresh_user_tiers}}"
    )
    assert rows(table.apply(events, late_events)) == []
    all_events = events.union(late_events.select(*events.columns).subtract(events))
    assert rows(table.read()) == rows(
        assign_user_tiers(aggregate_user_totals(all_events))
    )
