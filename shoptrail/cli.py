"""The command line: run tasks, load files, follow a log, and show or export results."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.operators import reports
from shoptrail.operators.cleaning import clean_actions
from shoptrail.plans.incremental import merge_late_actions
from shoptrail.plans.inputs import Inputs, StoredLog, prepare_job
from shoptrail.plans.runner import DatabaseRunner, TaskRunner, UnknownTaskError
from shoptrail.plans.tasks import FAILED
from shoptrail.queries.catalog import discover_queries
from shoptrail.session import build_session
from shoptrail.sources import deliveries
from shoptrail.sources.csv_files import read_csv, read_lines
from shoptrail.sources.jdbc import export_jdbc, read_jdbc_tasks
from shoptrail.sources.stores import get_result_tables
from shoptrail.sources.tables import physical_row_id, stream_files
from shoptrail.streaming import actions, events

SUCCESS, TASK_FAILED, BAD_REQUEST = 0, 1, 2
PREVIEW_ROWS = 100

FILE_TYPES = {
    "actions": deliveries.ACTION_FILES._replace(
        clean=partial(clean_actions, date_first=True)
    ),
    "users": deliveries.USER_FILES,
    "events": deliveries.DATED_EVENT_FILES,
}
REPORTS = {
    "duration": ("session_aggr_stat", reports.duration_share),
    "depth": ("session_aggr_stat", reports.step_report),
    "categories": ("top10_category", reports.category_series),
    "conversion": ("page_convert_rate", reports.conversion_report),
    "tiers": ("user_level_stat", reports.tier_share),
    "rules": ("product_association", reports.rule_report),
}
STREAMS = {
    "prepare-actions": (schemas.RAW_EVENTS, events.PreparedActions),
    "distinct-events": (schemas.RAW_EVENTS, events.DistinctEvents),
    "user-tiers": (schemas.RAW_EVENTS, events.UserTiers),
    "category-windows": (schemas.RAW_EVENTS, events.CategoryWindows),
    "cart-purchases": (schemas.RAW_EVENTS, events.CartPurchases),
    "top-categories": (schemas.RAW_ACTIONS, actions.DailyTopCategories),
    "session-stats": (schemas.RAW_ACTIONS, actions.SessionStats),
    "page-conversion": (schemas.RAW_ACTIONS, actions.PageConversion),
    "gap-sessions": (schemas.RAW_ACTIONS, actions.GapSessions),
}


class UsageError(ValueError):
    """Raised when command-line options are missing or inconsistent."""


def _require_options(
    options: argparse.Namespace, required_by: str, *names: str
) -> None:
    missing = [f"--{name}" for name in names if not getattr(options, name)]
    if missing:
        raise UsageError(f"{required_by} needs {' and '.join(missing)}")


def _read(
    spark: SparkSession, path: str, schema: StructType, file_format: str
) -> DataFrame:
    if file_format == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(file_format).load(path)


def _show(summary: DataFrame) -> None:
    """Print every row. Use for tables that scale with tasks, files or dates, not log volume."""
    summary.show(summary.count(), truncate=False)


def _preview(result: DataFrame) -> None:
    """Print the first rows of a potentially log-sized result, with a notice if rows are omitted."""
    result.show(PREVIEW_ROWS, truncate=False)
    if result.limit(PREVIEW_ROWS + 1).count() > PREVIEW_ROWS:
        print(
            "shoptrail: this is a preview; --output writes every row", file=sys.stderr
        )


def _write_or_show(
    result: DataFrame, output_path: str | None, show: Callable[[DataFrame], None]
) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        show(result)


def _connection_properties(options: argparse.Namespace) -> dict[str, str]:
    return json.loads(options.properties.read_text()) if options.properties else {}


def _read_tasks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.tasks.startswith("jdbc:"):
        return read_jdbc_tasks(
            spark, options.tasks, properties=_connection_properties(options)
        )
    if options.tasks.endswith((".json", ".jsonl")):
        return spark.read.json(options.tasks, schemas.TASKS, mode="FAILFAST")
    return _read(spark, options.tasks, schemas.TASKS, "parquet")


def _require_stored_log(spark: SparkSession, path: str) -> StoredLog:
    stored_log = StoredLog(spark, path)
    if not (stored_log.actions.versions() and stored_log.users.versions()):
        raise UsageError(f"{path} holds no stored log; see the store command")
    return stored_log


def _build_inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    if options.mode == "raw":
        _require_options(options, "raw mode", "events")
        raw_events = _read(spark, options.events, schemas.RAW_EVENTS, options.format)
        sample_key = physical_row_id() if options.format == "parquet" else None
        return prepare_job(raw_events, options.sample, sample_key)
    input_dfs = {
        name: file_type.clean(
            _read(spark, getattr(options, name), file_type.raw, options.format)
        )
        for name, file_type in FILE_TYPES.items()
        if getattr(options, name)
    }
    if options.mode == "stored":
        _require_options(options, "stored mode", "log")
        return replace(_require_stored_log(spark, options.log).inputs(), **input_dfs)
    _require_options(options, "actions mode", "actions", "users")
    return Inputs(**input_dfs)


def _build_runner(
    spark: SparkSession, options: argparse.Namespace
) -> TaskRunner | DatabaseRunner:
    # CSV scans read every column, so even a second scan costs more than materializing a typed copy.
    runner_kwargs = {"direct_scans": 1} if options.format == "csv" else {}
    inputs = _build_inputs(spark, options)
    if options.tasks.startswith("jdbc:") and not options.results:
        properties = _connection_properties(options)
        return DatabaseRunner(spark, options.tasks, inputs, properties, **runner_kwargs)
    _require_options(options, "a task table in files", "results")
    return TaskRunner(
        _read_tasks(spark, options), inputs, options.results, **runner_kwargs
    )


def _run(options: argparse.Namespace) -> int:
    runner = _build_runner(build_session(), options)
    report = (
        runner.run_pending()
        if options.task_id is None
        else runner.run_task(options.task_id)
    )
    _show(report.orderBy("task_id"))
    return SUCCESS if report.filter(col("status") == FAILED).isEmpty() else TASK_FAILED


def _store(options: argparse.Namespace) -> int:
    spark = build_session()
    print(json.dumps(StoredLog(spark, options.log).add(_build_inputs(spark, options))))
    return SUCCESS


def _load(options: argparse.Namespace) -> int:
    spark = build_session()
    table = deliveries.DeliveryTable(spark, options.table, FILE_TYPES[options.kind])
    table.load(read_lines(spark, options.files))
    _show(table.outcomes().orderBy("file_name"))
    return SUCCESS


def _merge(options: argparse.Namespace) -> int:
    spark = build_session()
    stored_log = _require_stored_log(spark, options.log)
    loaded_df = deliveries.DeliveryTable(
        spark, options.table, FILE_TYPES[options.kind]
    ).rows()
    if options.kind == "events":
        if not stored_log.events.newest():
            raise UsageError(f"{options.log} was stored without events")
        print(json.dumps(stored_log.add_events(loaded_df)))
    else:
        _show(merge_late_actions(stored_log.actions, loaded_df).orderBy("date"))
    return SUCCESS


def _stream(options: argparse.Namespace) -> int:
    spark = build_session()
    schema, job_type = STREAMS[options.job]
    job_kwargs = {}
    if job_type is actions.SessionStats:
        _require_options(options, options.job, "users")
        job_kwargs["users"] = _read(spark, options.users, schemas.USERS, "parquet")
    if job_type is actions.PageConversion:
        _require_options(options, options.job, "flow")
        job_kwargs["flow"] = options.flow
    job = job_type(spark, options.state, **job_kwargs)
    raw_stream = stream_files(spark, options.source, schema, options.files_per_batch)
    if options.every:
        job.start(raw_stream, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        _write_or_show(job.catch_up(raw_stream), options.output, _preview)
    return SUCCESS


def _report(options: argparse.Namespace) -> int:
    table_name, build_report = REPORTS[options.name]
    report = build_report(
        get_result_tables(build_session(), options.results)[table_name].read(
            options.task_id
        )
    )
    sort_columns = (
        name
        for name in ("position", "step", "rank", "series")
        if name in report.columns
    )
    _write_or_show(report.orderBy("task_id", *sort_columns), options.output, _show)
    return SUCCESS


def _export(options: argparse.Namespace) -> int:
    table = get_result_tables(build_session(), options.results)[options.table]
    task_ids = options.task_id or table.task_ids()
    if unknown_ids := sorted(set(task_ids) - set(table.task_ids())):
        raise UsageError(f"{options.table} holds no result for tasks {unknown_ids}")
    properties = _connection_properties(options)
    row_count = export_jdbc(
        table.read(task_ids),
        options.url,
        options.table,
        task_ids=task_ids,
        properties=properties,
    )
    print(f"exported {row_count} rows of tasks {task_ids}")
    return SUCCESS


def _query(options: argparse.Namespace) -> int:
    _write_or_show(
        discover_queries()[options.name](build_session(), options.data),
        options.output,
        _preview,
    )
    return SUCCESS


def _list(_: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")
    return SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, summary: str):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        return subparser.add_argument

    def add_input_options(add_option, *modes: str) -> None:
        add_option(
            "--mode",
            choices=modes,
            default="actions",
            help="where the actions come from",
        )
        add_option(
            "--format",
            choices=("parquet", "csv"),
            default="parquet",
            help="of the inputs",
        )
        add_option("--actions", help="the action log")
        add_option("--users", help="the user export")
        add_option(
            "--events", help="the raw event log; spend and association rules need it"
        )
        add_option(
            "--sample",
            type=float,
            default=1.0,
            help="share of the events to use in raw mode",
        )

    def add_output_option(add_option) -> None:
        add_option(
            "--output", help="write the whole result as Parquet to this new folder"
        )

    add_option = add_command(
        "run", _run, "run one task, or every task that has not finished"
    )
    add_option(
        "--tasks",
        required=True,
        help="the task table: Parquet, a .json file or a JDBC URL",
    )
    add_option(
        "--properties",
        type=Path,
        help="JSON file of connection properties for that URL",
    )
    add_option(
        "--results",
        help="folder for results and statuses; by default the tasks' database",
    )
    add_option(
        "--task-id", type=int, help="run just this task, even if it has finished"
    )
    add_option("--log", help="the stored log, for stored mode")
    add_input_options(add_option, "actions", "raw", "stored")

    add_option = add_command(
        "store", _store, "add typed logs to a store by date, so that runs read less"
    )
    add_option("--log", required=True, help="folder for the stored log")
    add_input_options(add_option, "actions", "raw")

    add_option = add_command(
        "load", _load, "load delivered CSV files, with a quarantine for broken lines"
    )
    add_option("kind", choices=FILE_TYPES)
    add_option("--files", required=True, help="a file, folder or pattern")
    add_option("--table", required=True, help="folder of the table to add to")

    add_option = add_command(
        "merge", _merge, "add loaded rows to a stored log, none of them twice"
    )
    add_option("kind", choices=("actions", "events"), nargs="?", default="actions")
    add_option("--table", required=True, help="folder of the loaded files")
    add_option("--log", required=True, help="folder of the stored log")

    add_option = add_command(
        "stream", _stream, "keep a table current as Parquet log files arrive"
    )
    add_option("job", choices=STREAMS)
    add_option("--source", required=True, help="folder in which the files arrive")
    add_option(
        "--state", required=True, help="folder for the job's tables and checkpoints"
    )
    add_option("--every", help="keep running with this interval, such as '1 minute'")
    add_option(
        "--files-per-batch",
        type=int,
        help="take a backlog in batches of this many files",
    )
    add_option("--users", help="the user export, for session-stats")
    add_option("--flow", type=int, nargs="+", help="the pages, for page-conversion")
    add_output_option(add_option)

    add_option = add_command("report", _report, "show stored results as a chart table")
    add_option("name", choices=REPORTS)
    add_option("--results", required=True, help="folder of the result tables")
    add_option("--task-id", type=int, nargs="+", help="only these tasks")
    add_output_option(add_option)

    add_option = add_command("export", _export, "copy a result table to a database")
    add_option("table", choices=schemas.RESULT_TABLES)
    add_option("--results", required=True, help="folder of the result tables")
    add_option("--url", required=True, help="JDBC URL")
    add_option("--properties", type=Path, help="JSON file of connection properties")
    add_option("--task-id", type=int, nargs="+", help="only these tasks")

    add_option = add_command(
        "query", _query, "run a ready-made query over a data folder"
    )
    add_option(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    add_option("--data", required=True, help="folder of the input tables")
    add_output_option(add_option)

    add_command("list", _list, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a task failed, 2 for an invalid request."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        return options.handler(options)
    except (UsageError, UnknownTaskError) as usage_error:
        print(f"shoptrail: {usage_error}", file=sys.stderr)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        print(f"shoptrail: {error.getMessage()}", file=sys.stderr)
    return BAD_REQUEST
