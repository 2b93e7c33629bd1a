"""Tests for the physical plan properties that determine whether jobs scale."""

import datetime as dt
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, md5, size, timestamp_seconds, when

from shoptrail import schemas
from shoptrail.operators import categories, filters, paths, quality
from shoptrail.operators.ordering import TIME_BUCKET_SECONDS, collect_time_buckets
from shoptrail.operators.shaping import split_hot_keys
from shoptrail.plans import jobs
from shoptrail.plans.inputs import Inputs, StoredLog
from shoptrail.plans.tasks import Task
from shoptrail.sources.tables import read_clean_actions, read_clean_users
from tests.support import make_df, rows
from tests.watching import watched


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_filter_uses_skew_join_when_users_cannot_be_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": 50,
        }
    )
    user_id = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("user_id")
    actions = spark.range(0, 90_000, numPartitions=10).select(user_id, md5(F.hex("id")))
    joined = filters.filter_cohort_actions(actions, spark.range(10).toDF("user_id"))
    assert len(joined.collect()) == 30_006
    assert "skew=true" in get_executed_plan(joined)


def test_time_buckets_stay_bounded_for_long_session_with_duplicates(spark):
    second = when(col("id") % 3 > 0, col("id")).otherwise(0)
    visits = spark.range(300_000).select(
        lit("crawler").alias("session_id"),
        timestamp_seconds(second).alias("action_time"),
        lit(1).alias("page_id"),
    )
    sizes = collect_time_buckets(visits, paths.SESSION, paths.VISIT_ORDER).select(
        size("steps")
    )
    assert max(rows(sizes)) <= (TIME_BUCKET_SECONDS,)


def test_split_hot_keys_isolates_only_top_keys_and_preserves_rows(spark):
    keys = [*[None] * 4, *"aaabbbcc"]
    df = make_df(spark, ({"key": key} for key in keys), "key string")
    regular_df, hot_df = split_hot_keys(df, "key", key_rows=2, keys=2)
    assert rows(hot_df) in ([(None,)] * 4 + [(tied_key,)] * 3 for tied_key in "ab")
    assert rows(regular_df.union(hot_df)) == rows(df)
    assert rows(split_hot_keys(df, "key", key_rows=2)[0]) == [("c",)] * 2


def test_hop_rates_shuffle_unskewed_sessions_once(spark):
    visits = spark.range(20_000, numPartitions=2).select(
        F.hex(floor(col("id") / 20)).alias("session_id"),
        timestamp_seconds(col("id") * 300).alias("action_time"),
        (col("id") % 30).alias("page_id"),
    )
    with watched(spark) as tracker:
        assert (
            sum(hops for (hops,) in rows(paths.page_hop_rates(visits), "hops"))
            == 19_000
        )
    assert 20_000 <= tracker.rows_shuffled() < 25_000


def test_quality_report_aggregates_each_unskewed_user_in_one_task(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    events = spark.range(20_000, numPartitions=2).select(
        floor(col("id") / 20).alias("user_id"), (col("id") % 20).alias("product_id")
    )
    other_inputs = (
        make_df(spark, [{}], schema) for schema in (schemas.RAW_ACTIONS, schemas.USERS)
    )
    with watched(spark) as tracker:
        report = rows(
            quality.input_quality_report(events.to(schemas.RAW_EVENTS), *other_inputs)
        )
    assert ("shop_events", "unknown_user", 20_000, 20_000) in report
    assert 20_000 <= tracker.rows_shuffled() < 23_000


def test_category_counts_read_three_columns_and_shuffle_once(spark, sample_dir):
    plan = get_executed_plan(
        categories.category_counts(read_clean_actions(spark, sample_dir))
    )
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        re.sub(r"#\w+", "", columns)
        == "click_category_id,order_category_ids,pay_category_ids"
    )
    assert plan.count("Exchange") == 1


def make_page_flow(num_pages: int) -> str:
    return ",".join(map(str, range(num_pages)))


def test_more_tasks_and_longer_flows_add_no_scans_or_shuffles(spark, sample_dir):
    inputs = Inputs(
        read_clean_actions(spark, sample_dir), read_clean_users(spark, sample_dir)
    )
    tasks = [
        Task(
            n,
            start_date=dt.date(2024, 1, n),
            min_age=n,
            target_page_flow=make_page_flow(n),
        )
        for n in range(2, 12)
    ]
    for job in (jobs.session_counters, jobs.category_rankings, jobs.conversion_rates):
        baseline_plan, full_plan = get_executed_plan(
            job(inputs, tasks[:2])
        ), get_executed_plan(job(inputs, tasks))
        assert all(
            baseline_plan.count(node) == full_plan.count(node)
            for node in ("FileScan", "Exchange")
        )


def test_task_dates_prune_stored_action_log_partitions(
    spark, tmp_path, small_actions, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    log = StoredLog(spark, str(tmp_path)).actions
    log.append(small_actions)
    ranking = jobs.category_rankings(
        Inputs(log.read()), [Task(1, start_date=dt.date(2019, 3, 2))]
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*>= 2019-03-02", get_executed_plan(ranking)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        categories.city_top_products(read_clean_actions(spark, sample_dir))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
