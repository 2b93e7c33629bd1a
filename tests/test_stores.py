"""Tests for stored tables, the shared checkpoint directory and JDBC export."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from shoptrail import schemas, workspace
from shoptrail.sources import jdbc
from shoptrail.sources.stores import (
    AppendTable,
    KeyedTable,
    ResultTable,
    read_result,
    replace_result,
)
from tests.stops import SimulatedCrash, stopping_after
from tests.support import make_df, rows

SCHEMA = schemas.schema(task_id=schemas.LONG, value=schemas.TEXT)


@pytest.fixture
def values(spark):
    return lambda *pairs: make_df(
        spark, ({"task_id": k, "value": v} for k, v in pairs), SCHEMA
    )


def test_replace_affects_only_given_tasks_even_with_empty_input(
    spark, tmp_path, values
):
    table = ResultTable(spark, str(tmp_path), SCHEMA)
    table.replace(values((1, "a"), (1, "a"), (-2, "b"), (3, "c")), [1, -2, 3])
    table.replace(values((-2, "new"), (1, "not asked for")), [-2, 3])
    assert rows(table.read()) == [(-2, "new"), (1, "a"), (1, "a")]
    assert (table.task_ids(), table.tasks_with_rows()) == ([-2, 1, 3], [-2, 1])
    assert table.obsolete_folders() == []
    table.replace(values(), [1])
    assert table.obsolete_folders() == [f"{tmp_path}/{table.versions()[0].folder}"]


def test_read_result_scans_only_requested_task_partition(spark, tmp_path, values):
    for task_id in (1, 2):
        replace_result(values((None, "x")).drop("task_id"), str(tmp_path), task_id)
    task_df = read_result(spark, str(tmp_path), 2, StructType([SCHEMA["value"]]))
    assert rows(task_df) == [(2, "x")]
    assert all("task_id=2" in path for path in task_df.inputFiles())
    missing_task_df = read_result(spark, str(tmp_path), 9, SCHEMA)
    assert (rows(missing_task_df), missing_task_df.dtypes) == ([], task_df.dtypes)


def test_interrupted_replace_is_atomic_and_retryable(spark, tmp_path, values):
    table = ResultTable(spark, str(tmp_path), SCHEMA)
    table.replace(values((1, "old")), [1])
    with stopping_after(0), pytest.raises(SimulatedCrash):
        table.replace(values((1, "new")), [1])
    assert rows(table.read()) == [(1, "old")]
    table.replace(values((1, "new")), [1])
    assert rows(table.read()) == [(1, "new")]


def test_upserts_overwrite_by_key_before_and_after_compaction(spark, tmp_path, values):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["task_id"], compact_after=3)
    table.replace(values((None, "a"), (1, "a"), (2, "a"), (2, "b")))
    table.upsert(values((None, "b"), (2, "c")))
    second_upsert_version = table.upsert(values((2, "d"), (3, "d")))
    assert rows(table.read()) == [(None, "b"), (1, "a"), (2, "d"), (3, "d")]
    table.upsert(values((1, "e")))
    assert table.obsolete_folders() == []
    table.upsert(values((3, "f")))
    assert len(table.obsolete_folders()) == 4
    assert rows(table.read()) == [(None, "b"), (1, "e"), (2, "d"), (3, "f")]
    assert rows(table.read(before=second_upsert_version)) == [
        (None, "b"),
        (1, "a"),
        (2, "c"),
    ]


def test_small_upserts_are_compacted_without_rewriting_snapshot(
    spark, tmp_path, values
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["task_id"], compact_after=3)
    table.replace(
        spark.range(20_000).selectExpr("id AS task_id", "md5(string(id)) AS value")
    )
    for i in range(8):
        last_version = table.upsert(values((i % 5, f"turn {i}"), (None, f"turn {i}")))
    kinds = [version.kind for version in table.versions()]
    assert (kinds.count("snapshot"), kinds.count("merged")) == (1, 3)
    assert len(table.obsolete_folders()) == 9 and table.read().count() == 20_001
    lookup_keys = values((None, ""), (2, ""), (3, ""), (-1, ""))
    assert rows(table.lookup(lookup_keys)) == [(2, "turn 7"), (3, "turn 3")]
    assert rows(table.lookup(lookup_keys, last_version)) == [
        (2, "turn 2"),
        (3, "turn 3"),
    ]
    assert rows(table.read().filter("task_id IS NULL")) == [(None, "turn 7")]
    many_keys = spark.range(0, 20_000, 50).toDF("task_id")
    assert rows(table.lookup(many_keys), "task_id") == rows(many_keys)


def test_append_is_idempotent_per_label(spark, tmp_path, values):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by=["value"])
    for label in ("monday", "tuesday", "monday"):
        table.append(values((1, None)), label)
    assert rows(table.read()) == [(1, None), (1, None)]
    with pytest.raises(ValueError, match="label"):
        table.append(values(), "2024/01")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    files = workspace.materialize(spark.range(3), "test").inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)


def test_export_replaces_task_rows_and_preserves_edge_case_strings(spark, values):
    edge_cases = [(1, None), (1, ""), (1, "😀'\"" * 20_000)]
    with jdbc.embedded_database(spark) as url:
        jdbc.export_jdbc(values((1, "old"), (2, "stays"), (3, "goes")), url, "results")
        assert (
            jdbc.export_jdbc(
                values(*edge_cases), url, "results", batch_size=2, task_ids=[1, 3]
            )
            == 3
        )
        assert rows(jdbc.read_jdbc_result(spark, url, "results", [1, 2, 3])) == [
            *edge_cases,
            (2, "stays"),
        ]
        assert rows(jdbc.read_jdbc_result(spark, url, "results", [2])) == [(2, "stays")]


def test_jdbc_read_splits_large_session_across_partitions(spark):
    time_expr = "IF(id % 100 = 0, NULL, timestamp_seconds(1.7e9 + id)) AS action_time"
    detail_df = spark.range(4000).selectExpr(
        "3L AS task_id", "'kiosk' AS session_id", time_expr
    )
    with jdbc.embedded_database(spark) as url:
        jdbc.export_jdbc(detail_df, url, "session_detail")
        stored_df = jdbc.read_jdbc_result(spark, url, "session_detail", [3])
        partition_sizes = [
            n for _, n in rows(stored_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 600


@pytest.mark.parametrize(
    ("faults", "stored"), [(1, "new"), (jdbc.STAGING_ATTEMPTS, "old")]
)
def test_duplicates_staged_by_task_retry_never_reach_target_table(
    spark, values, faults, stored
):
    original_write = DataFrameWriter.jdbc
    remaining_faults = iter(range(faults))

    def write_twice(writer, url, table, mode, properties):
        original_write(writer, url, table, mode, properties)
        if table != "results" and next(remaining_faults, None) is not None:
            original_write(writer, url, table, "append", properties)

    with jdbc.embedded_database(spark) as url:
        jdbc.export_jdbc(values((1, "old")), url, "results")
        with mock.patch.object(DataFrameWriter, "jdbc", write_twice):
            if stored == "old":
                with pytest.raises(jdbc.ExportError):
                    jdbc.export_jdbc(values((1, "new")), url, "results", task_ids=[1])
            else:
                jdbc.export_jdbc(values((1, "new")), url, "results", task_ids=[1])
        assert rows(jdbc.read_jdbc_result(spark, url, "results", [1])) == [(1, stored)]


def test_jdbc_task_read_and_export_adapt_to_existing_schemas(spark, values):
    with jdbc.embedded_database(spark) as url:
        statement = spark._jvm.java.sql.DriverManager.getConnection(
            url
        ).createStatement()
        statement.execute(
            "CREATE TABLE task (task_id BIGINT, task_type VARCHAR(9), create_time TIMESTAMP)"
        )
        statement.execute("INSERT INTO task VALUES (1, 'TOP10', CURRENT_TIMESTAMP)")
        assert rows(
            jdbc.read_jdbc_tasks(spark, url), "task_id", "task_type", "status"
        ) == [(1, "TOP10", None)]
        statement.execute(
            "CREATE TABLE narrow (id INT GENERATED ALWAYS AS IDENTITY, task_id INT)"
        )
        for _ in range(2):
            jdbc.export_jdbc(values((7, "has no column")), url, "narrow", task_ids=[7])
        assert rows(jdbc.read_jdbc_result(spark, url, "narrow", [7])) == [(2, 7)]
