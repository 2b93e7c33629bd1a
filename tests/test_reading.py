"""Tests for how much log data and stored state each job scans."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    input_file_name,
    lit,
    regexp_extract,
)

from shoptrail import schemas
from shoptrail.operators.cleaning import clean_actions
from shoptrail.operators.prepare import dated_events
from shoptrail.operators.sessions import session_summary
from shoptrail.plans import incremental, jobs
from shoptrail.plans.inputs import StoredLog
from shoptrail.plans.tasks import load_tasks
from shoptrail.queries import tasks
from shoptrail.queries.catalog import discover_queries
from shoptrail.queries.definitions import load_definition
from shoptrail.sources.tables import read_table, stream_files
from shoptrail.streaming import actions
from tests.support import assert_matches_sql, rows, write_tables
from tests.watching import watched

HISTORY_ROWS = 120_000
# Expected number of full scans per query, as (event log, action log).
EXPECTED_SCANS = {
    "run_pending_tasks": (2, 1),
    "database_task_run": (1, 0),
    "event_store_job": (1, 0),
    "raw_session_task_job": (1, 0),
    "raw_session_extract_job": (2, 0),
    "prepare_actions_job": (2, 0),
    "stage_counts": (1, 0),
    "cohort_top_categories": (0, 2),
    "session_detail_job": (0, 2),
}


@pytest.fixture(autouse=True)
def whole_paths_in_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})


@pytest.mark.parametrize("name", EXPECTED_SCANS)
def test_query_scans_each_log_at_most_twice(spark, sample_dir, name):
    with watched(spark) as tracker:
        rows(discover_queries()[name](spark, sample_dir))
    logs = ("shop_events", "visit_actions")
    scan_counts = [
        tracker.rows_scanned(log) / read_table(spark, sample_dir, log).count()
        for log in logs
    ]
    assert scan_counts == pytest.approx(EXPECTED_SCANS[name], abs=0.05)


@pytest.mark.parametrize("supports", [(0.1,), (0.1, 0.4, 0.9)])
def test_event_store_is_counted_once_and_reuses_baskets_across_supports(
    spark, tmp_path, supports
):
    purchase = {"event_time": "2024-01-01 10:00:00", "event_type": "purchase"}
    purchases = [
        purchase | {"user_id": user, "category_code": category}
        for user in range(12)
        for category in ("ab", "abc", "bd")[user % 3]
    ]
    events = [
        *purchases,
        *purchases[:3],
        purchase,
        purchase | {"user_id": 1},
        {"user_id": 20},
        {},
    ]
    association_task = {"task_name": "rules", "task_type": "ASSOCIATION"}
    task_records = [
        association_task | {"task_id": n, "task_param": f'{{"minSupport": {support}}}'}
        for n, support in enumerate(supports)
    ]
    data_dir = write_tables(tmp_path, shop_events=events, analysis_tasks=task_records)
    with watched(spark) as tracker:
        result = tasks.event_store_job(spark, data_dir)
        assert_matches_sql(result, data_dir, load_definition("event_store_job"))
    # One scan each for actions, users, baskets and the final count, minus files pruned by filters.
    assert 3 * len(events) < tracker.rows_scanned("/events/version") <= 4 * len(events)
    assert tracker.rows_scanned("/actions/version") == len(events) - 3
    assert ("product_association",) in rows(result, "result_table")


@pytest.mark.parametrize("inputs", [tasks.raw_inputs, tasks.action_inputs])
def test_date_is_parsed_once_for_all_task_date_filters(spark, sample_dir, inputs):
    tasks_df = read_table(spark, sample_dir, "analysis_tasks")
    bounded_tasks = [task for task in load_tasks(tasks_df) if task.end_date]
    ranking = jobs.category_rankings(inputs(spark, sample_dir), bounded_tasks)
    plan = ranking._jdf.queryExecution().executedPlan().toString()
    assert len(bounded_tasks) > 3 and len(re.findall("RLIKE", plan)) == 1


def make_history_df(spark, start: int, end: int, page: int = 1):
    """Build one raw row per user and session, with 2,000 consecutive IDs a day (60 days in full)."""
    row_id = col("id")
    day = date_add(lit("2024-01-01"), (row_id / 2000).cast("int")).cast("string")
    timestamp = concat(day, lit(f" 10:00:0{page}"))
    columns = {
        **dict.fromkeys(["session_id", "user_session"], concat(lit("s"), row_id)),
        **{
            "user_id": row_id,
            "date": day,
            "action_time": timestamp,
            "event_time": timestamp,
        },
        **{"page_id": lit(page), "event_type": lit("purchase")},
    }
    return spark.range(start, end, numPartitions=1).withColumns(columns)


STREAMS = {
    "parts of sessions": lambda spark, path: actions.SessionStats(
        spark, path, spark.range(HISTORY_ROWS).toDF("user_id")
    ),
    "parts of paths": lambda spark, path: actions.PageConversion(spark, path, [1, 2]),
    "visits": actions.GapSessions,
}


@pytest.mark.parametrize("state", STREAMS)
def test_small_batch_scans_fraction_of_state(spark, tmp_path, configure, state):
    configure({"spark.sql.shuffle.partitions": 1})
    job = STREAMS[state](spark, f"{tmp_path}/job")
    for batch in (
        make_history_df(spark, 0, HISTORY_ROWS),
        make_history_df(spark, 5000, 5010, page=2),
    ):
        batch.to(schemas.RAW_ACTIONS).write.mode("append").parquet(f"{tmp_path}/source")
        with watched(spark) as tracker:
            job.catch_up(stream_files(spark, f"{tmp_path}/source", schemas.RAW_ACTIONS))
    assert 10 <= tracker.rows_scanned(f"job/{state.split()[0]}") < HISTORY_ROWS / 4


def test_late_actions_scan_fraction_of_log_and_summaries(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    log = StoredLog(spark, f"{tmp_path}/log").actions
    log.append(
        clean_actions(make_history_df(spark, 0, HISTORY_ROWS).to(schemas.RAW_ACTIONS))
    )
    table = incremental.SessionTable(spark, f"{tmp_path}/summaries")
    table.initialize(log.read())
    raw_late_actions = make_history_df(spark, 5000, 5010, page=2).withColumn(
        "date", lit("2024-02-20")
    )
    late_actions = clean_actions(raw_late_actions.to(schemas.RAW_ACTIONS))
    with watched(spark) as tracker:
        table.apply(log.read(), late_actions)
    assert tracker.rows_scanned("log/actions") == 2 * 2000
    assert 10 <= tracker.rows_scanned("/summaries") < HISTORY_ROWS / 4
    updated = table.read().filter("change = 'updated'").drop("change")
    assert rows(updated) == rows(
        session_summary(log.read().unionByName(late_actions), late_actions)
    )


def test_late_events_scan_fraction_of_log_and_totals(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    log = StoredLog(spark, f"{tmp_path}/log")
    log.add_events(
        dated_events(make_history_df(spark, 0, HISTORY_ROWS).to(schemas.RAW_EVENTS))
    )
    table = incremental.UserTotalsTable(spark, f"{tmp_path}/tiers")
    table.initialize(log.events.read())
    overlapping_batch = make_history_df(spark, 5000, 5005).union(
        make_history_df(spark, 5005, 5010, page=2)
    )
    with watched(spark) as tracker:
        tier_changes = table.apply(
            log.events.read(), dated_events(overlapping_batch.to(schemas.RAW_EVENTS))
        )
        assert rows(tier_changes, "user_id", "new_level") == [
            (n, "high_value") for n in range(5005, 5010)
        ]
    assert tracker.rows_scanned("log/events") == 2000
    assert 5 <= tracker.rows_scanned("tiers/totals") < HISTORY_ROWS / 4


def test_event_to_action_conversion_is_distributed_across_tasks(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.files.maxPartitionNum": 1,
            "spark.sql.shuffle.partitions": 50,
        }
    )
    log = StoredLog(spark, f"{tmp_path}/log")
    log.add_events(
        dated_events(make_history_df(spark, 0, HISTORY_ROWS).to(schemas.RAW_EVENTS))
    )
    partition_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1)
    partition_sizes = [
        n for _, n in rows(log.actions.read().groupBy(partition_id).count())
    ]
    assert (
        sum(partition_sizes) == HISTORY_ROWS and max(partition_sizes) < HISTORY_ROWS / 4
    )
