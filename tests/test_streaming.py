"""Check that streaming results match batch results with out-of-order data, restarts and replays."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from shoptrail.queries.definitions import load_definition
from shoptrail.queries.navigation import CHECKOUT_FLOW
from shoptrail.sources.tables import INPUT_TABLES, stream_files, read_clean_users
from shoptrail.streaming import actions, events
from shoptrail.streaming.base import STATE_SETTINGS
from tests.awkward_tables import generate_edge_case_tables
from tests.stops import stopping_after
from tests.support import make_arrow_table, assert_matches_sql, timestamp_at, rows

JOBS = {
    "stream_prepare_actions": ("shop_events", events.PreparedActions),
    "stream_distinct_events": ("shop_events", events.DistinctEvents),
    "stream_user_tiers": ("shop_events", events.UserTiers),
    "stream_category_windows": ("shop_events", events.CategoryWindows),
    "stream_cart_purchases": ("shop_events", events.CartPurchases),
    "stream_top_categories": ("visit_actions", actions.DailyTopCategories),
    "stream_session_stats": ("visit_actions", actions.SessionStats),
    "stream_page_conversion": ("visit_actions", actions.PageConversion),
    "stream_gap_sessions": ("visit_actions", actions.GapSessions),
}


class StreamHarness:
    """Write files to a source directory and process them with a new job instance on each run."""

    def __init__(self, spark, base_dir: Path, name: str, users):
        self.table, job_class = JOBS[name]
        extra_args = {
            actions.SessionStats: [users],
            actions.PageConversion: [CHECKOUT_FLOW],
        }
        self.new_job = lambda: job_class(
            spark, str(base_dir / "job"), *extra_args.get(job_class, [])
        )
        self._spark = spark
        self._source = base_dir / "source"
        self._source.mkdir()

    def deliver(self, records: list[dict]) -> Path:
        path = self._source / f"{len(os.listdir(self._source))}.parquet"
        staging_path = self._source.with_name("unfinished")
        pq.write_table(
            make_arrow_table(records, INPUT_TABLES[self.table]), staging_path
        )
        return staging_path.rename(path)

    def stream(self):
        return stream_files(self._spark, str(self._source), INPUT_TABLES[self.table], 1)

    def catch_up(self):
        return self.new_job().catch_up(self.stream())


@pytest.fixture
def new_feed(spark, tmp_path, awkward_dir):
    return lambda name: StreamHarness(
        spark, tmp_path, name, read_clean_users(spark, awkward_dir)
    )


def shuffled_records(table: str) -> list[dict]:
    records = generate_edge_case_tables()[table]
    return random.Random(3).sample(records, len(records))


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_across_micro_batches_and_restart(
    new_feed, awkward_dir, name
):
    harness = new_feed(name)
    records = shuffled_records(harness.table)
    harness.deliver(records[:300])
    harness.catch_up()
    harness.deliver(records[300:-10])
    harness.deliver(records[-10:])
    assert_matches_sql(harness.catch_up(), awkward_dir, load_definition(name))


@pytest.mark.parametrize(
    ("name", "commits"),
    [
        ("stream_session_stats", 3),
        ("stream_top_categories", 3),
        ("stream_gap_sessions", 1),
    ],
)
def test_interrupted_micro_batch_is_applied_exactly_once(
    new_feed, awkward_dir, name, commits
):
    harness = new_feed(name)
    records = shuffled_records(harness.table)
    harness.deliver(records[:300])
    harness.deliver(records[300:450])
    harness.deliver(records[450:])
    with stopping_after(commits, OSError), pytest.raises(StreamingQueryException):
        harness.catch_up()
    assert_matches_sql(harness.catch_up(), awkward_dir, load_definition(name))


def test_large_single_day_file_is_sorted_and_written_by_multiple_tasks(
    new_feed, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.shuffle.partitions": 200,
        }
    )
    harness = new_feed("stream_prepare_actions")
    harness.deliver(
        [
            {"user_id": 1, "event_time": str(timestamp_at(second))}
            for second in range(40_000)
        ]
    )
    rows_per_file = [
        n for _, n in rows(harness.catch_up().groupBy(input_file_name()).count())
    ]
    assert sum(rows_per_file) == 40_000 and max(rows_per_file) < 12_000


def test_running_stream_can_downgrade_tier_on_first_purchase(new_feed):
    harness = new_feed("stream_user_tiers")
    job = harness.new_job()
    (query,) = job.start(harness.stream())
    try:
        for event_type, expected_level in (
            ("cart", "potential"),
            ("purchase", "silent"),
        ):
            harness.deliver([{"user_id": 1, "event_type": event_type}])
            query.processAllAvailable()
            assert rows(job.result(), "user_id", "user_level") == [(1, expected_level)]
    finally:
        query.stop()


def make_action(seconds: int, page: int) -> dict:
    return {
        "user_id": 1,
        "session_id": "s",
        "page_id": page,
        "action_time": str(timestamp_at(seconds)),
    }


def test_late_visit_retracts_page_transition(new_feed):
    harness = new_feed("stream_page_conversion")
    harness.deliver([make_action(0, 6), make_action(9000, 7)])
    assert rows(harness.catch_up()) == [("6_7", 6, 1, 1, 1.0)]
    harness.deliver([make_action(4000, 99)])
    assert rows(harness.catch_up()) == [("6_7", 6, 1, 0, 0.0)]


def test_late_action_in_backdated_file_merges_two_sessions(new_feed):
    harness = new_feed("stream_gap_sessions")
    harness.deliver([make_action(0, 1), make_action(3600, 1)])
    assert harness.catch_up().count() == 2
    os.utime(harness.deliver([make_action(1800, 1)]), (1, 1))
    assert rows(harness.catch_up()) == [
        (1, timestamp_at(0), timestamp_at(3600), 3, 0, 0)
    ]


def test_invalid_timestamps_are_quarantined_verbatim_and_spark_conf_is_restored(
    spark, new_feed
):
    harness = new_feed("stream_distinct_events")
    harness.deliver(
        [
            {"event_time": text}
            for text in (" soon", f"{timestamp_at(0)} UTC", f" {timestamp_at(0)}.250")
        ]
    )
    assert rows(harness.catch_up(), "event_time") == [(timestamp_at(0),)]
    assert rows(harness.new_job().quarantine(), "event_time") == [(" soon",)]
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)
