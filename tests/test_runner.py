"""Tests for running tasks through the Python API and the CLI."""

import json

import pytest

from shoptrail import cli, schemas
from shoptrail.operators import baskets
from shoptrail.plans import analyses, jobs, tasks
from shoptrail.plans.inputs import Inputs
from shoptrail.sources import jdbc
from shoptrail.sources.stores import get_result_tables
from tests.support import make_df, rows

TASKS = [
    {
        "task_id": 1,
        "task_type": "no such type",
        "task_param": '{"targetPageFlow": "1,2"}',
    },
    {"task_id": 2, "task_type": "TOP10", "status": "RUNNING"},
    {"task_id": 3, "task_type": "TOP10", "task_param": '{"startDate": "2019-03-02"}'},
    {"task_id": 4, "task_type": "RANDOM", "status": "FINISHED"},
    {"task_id": 5, "task_type": "TOP10", "task_param": "{"},
]


def test_full_task_batch_matches_individual_runs(small_actions, small_users):
    variants = [{}, {"sex": "male"}, {"keywords": ["phone"], "min_age": 30}]
    batch = [tasks.Task(n, **variants[n % 3]) for n in range(tasks.TASKS_PER_SCAN)]
    individual_results = [
        rows(analyses.session_job(small_actions, small_users, **v))[0] for v in variants
    ]
    batch_result = jobs.session_counters(Inputs(small_actions, small_users), batch)
    assert rows(batch_result) == [
        (n, *individual_results[n % 3]) for n in range(tasks.TASKS_PER_SCAN)
    ]


def test_flow_items_must_be_64_bit_integers():
    task = tasks.Task(1, target_page_flow=f"1, -2 ,+003,,1.0,٣,{2**63},{-(2**63)}")
    assert task.flow == [1, -2, 3, None, None, None, None, -(2**63)]


@pytest.fixture
def run_command(spark, tmp_path, small_csv_dir):
    (tmp_path / "tasks.json").write_text("\n".join(map(json.dumps, TASKS)))
    return [
        *(
            "run",
            "--tasks",
            f"{tmp_path}/tasks.json",
            "--results",
            f"{tmp_path}/results",
        ),
        *("--format", "csv", "--actions", f"{small_csv_dir}/actions.csv"),
        *("--users", f"{small_csv_dir}/users.csv"),
    ]


def test_cli_runs_reports_and_exports_task(spark, tmp_path, run_command, capsys):
    results_args = ("--results", f"{tmp_path}/results")
    assert cli.main([*run_command, "--task-id", "1"]) == cli.SUCCESS
    assert cli.main(["report", "conversion", *results_args]) == cli.SUCCESS
    assert "33.33" in capsys.readouterr().out
    with jdbc.embedded_database(spark) as url:
        export_command = ["export", "top10_category", *results_args, "--url", url]
        assert cli.main(export_command) == cli.SUCCESS
        assert cli.main([*export_command, "--task-id", "7"]) == cli.BAD_REQUEST
        assert jdbc.read_jdbc_result(spark, url, "top10_category", [1]).count() == 4


def test_cli_reports_task_failures_and_bad_requests(run_command, capsys):
    assert cli.main([*run_command, "--task-id", "5"]) == cli.TASK_FAILED
    assert cli.main([*run_command, "--task-id", "99"]) == cli.BAD_REQUEST
    assert cli.main([*run_command, "--mode", "raw"]) == cli.BAD_REQUEST
    assert cli.main([*run_command, "--users", "no-such-file"]) == cli.BAD_REQUEST
    assert (
        cli.main([*run_command, "--mode", "stored", "--log", "no-such-log"])
        == cli.BAD_REQUEST
    )
    stderr = capsys.readouterr().err
    assert all(
        cause in stderr for cause in ("task 99", "--events", "such-file", "such-log")
    )


def test_cli_stores_log_merges_late_files_and_runs_task(
    spark, tmp_path, run_command, small_csv_dir
):
    (tmp_path / "late.csv").write_text(
        "2019-03-05,1,s9,1,2019-03-05 08:00:00,,late,1,,,,,1\n" * 2
    )
    task_args = run_command[:5]
    input_args = run_command[5:]
    log_args = ("--log", f"{tmp_path}/log")
    table_args = ("--table", f"{tmp_path}/delivered")
    commands = [
        ["store", *log_args, *input_args],
        ["load", "actions", "--files", f"{small_csv_dir}/actions.csv", *table_args],
        ["load", "actions", "--files", f"{tmp_path}/late.csv", *table_args],
        ["merge", *table_args, *log_args],
        [*task_args, "--mode", "stored", *log_args, "--task-id", "3"],
    ]
    assert {cli.main(command) for command in commands} == {cli.SUCCESS}
    ranking = get_result_tables(spark, f"{tmp_path}/results")["top10_category"].read()
    assert rows(ranking, "category_id", "click_count") == [("5", 2), ("late", 1)]


def test_cli_writes_results_to_task_database(spark, run_command):
    with jdbc.embedded_database(spark) as url:
        make_df(spark, TASKS, schemas.TASKS).write.jdbc(url, "task")
        assert (
            cli.main(["run", "--tasks", url, *run_command[5:], "--task-id", "2"])
            == cli.SUCCESS
        )
        assert jdbc.read_jdbc_result(spark, url, "top10_category", [2]).count() == 4


def test_cli_reports_all_rows_without_truncation(spark, tmp_path, capsys):
    long_text = "category," * 30
    rules = (
        {"task_id": n, "antecedent": long_text, "consequent": "z"} for n in range(6)
    )
    rules = make_df(spark, [*rules] * 20, schemas.RESULT_TABLES["product_association"])
    get_result_tables(spark, str(tmp_path))["product_association"].replace(
        rules, range(6)
    )
    command = ["report", "rules", "--results", str(tmp_path)]
    assert (
        cli.main(command)
        == cli.main([*command, "--output", f"{tmp_path}/out"])
        == cli.SUCCESS
    )
    assert capsys.readouterr().out.count(long_text) == 120
    assert spark.read.parquet(f"{tmp_path}/out").count() == 120


def test_stored_mode_matches_raw_mode_for_all_result_tables(
    spark, tmp_path, sample_dir
):
    raw_args = ["--mode", "raw", "--events", f"{sample_dir}/shop_events.parquet"]
    run_args = ["run", "--tasks", f"{sample_dir}/analysis_tasks.parquet", "--results"]
    assert cli.main(["store", "--log", f"{tmp_path}/log", *raw_args]) == cli.SUCCESS
    cli.main([*run_args, f"{tmp_path}/raw", *raw_args])
    cli.main(
        [
            *run_args,
            f"{tmp_path}/stored",
            "--mode",
            "stored",
            "--log",
            f"{tmp_path}/log",
        ]
    )
    stored_tables = get_result_tables(spark, f"{tmp_path}/stored")
    for name, table in get_result_tables(spark, f"{tmp_path}/raw").items():
        assert rows(stored_tables[name].read()) == rows(table.read()) != []


def test_cli_runs_on_sampled_raw_events(spark, tmp_path, run_command, sample_dir):
    raw_args = (
        "--mode",
        "raw",
        "--format",
        "parquet",
        "--events",
        f"{sample_dir}/shop_events.parquet",
    )
    assert (
        cli.main([*run_command, *raw_args, "--sample", "0.1", "--task-id", "2"])
        == cli.SUCCESS
    )
    assert (
        get_result_tables(spark, f"{tmp_path}/results")["top10_category"].read().count()
        == 10
    )


def test_cli_load_stream_query_and_list_commands(
    spark, tmp_path, small_csv_dir, awkward_dir, capsys
):
    stream_args = (
        "--source",
        f"{awkward_dir}/visit_actions.*",
        "--state",
        f"{tmp_path}/stream",
    )
    commands = [
        [
            "load",
            "users",
            "--files",
            f"{small_csv_dir}/users.csv",
            "--table",
            f"{tmp_path}/users",
        ],
        ["stream", "page-conversion", *stream_args, "--flow", "1", "2"],
        [
            "query",
            "top_categories",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/top",
        ],
        ["list"],
    ]
    assert [cli.main(command) for command in commands] == [cli.SUCCESS] * 4
    stdout = capsys.readouterr().out
    assert "quarantined" in stdout and "1_2" in stdout and "weekly_retention" in stdout
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10
