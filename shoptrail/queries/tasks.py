"""Jobs driven by the task table. Each runs its tasks, writes a result table and reads it back."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shoptrail.operators import quality
from shoptrail.operators.reports import as_numbers, result_numbers
from shoptrail.operators.shaping import union_all
from shoptrail.plans import cohorts, jobs, tasks
from shoptrail.plans.inputs import Inputs, StoredLog, prepare_job
from shoptrail.plans.runner import DatabaseRunner, TaskRunner
from shoptrail.plans.sharing import replicate_per_task
from shoptrail.sources import deliveries, jdbc
from shoptrail.sources.stores import ResultTable, get_result_tables
from shoptrail.sources.tables import (
    read_table,
    read_clean_actions,
    read_clean_events,
    read_clean_users,
)
from shoptrail.workspace import materialize, new_scratch_path


def action_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Build action-mode inputs from the action log and the user export."""
    return Inputs(
        read_clean_actions(spark, data_dir, date_first=True),
        read_clean_users(spark, data_dir),
    )


def raw_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Build raw-mode inputs, all derived from the event log."""
    return prepare_job(read_table(spark, data_dir, "shop_events"))


def _read_tasks(spark: SparkSession, data_dir: str) -> list[tasks.Task]:
    return tasks.load_tasks(read_table(spark, data_dir, "analysis_tasks"))


def run_jobs(
    spark: SparkSession,
    data_dir: str,
    inputs: Inputs,
    *wanted: jobs.Job,
    only: str | None = None
) -> dict[str, ResultTable]:
    """Run jobs for tasks of any status into new result tables. ``only`` filters by task type."""
    results = get_result_tables(spark, new_scratch_path(spark, "results"))
    selected_tasks = [
        task for task in _read_tasks(spark, data_dir) if only in (None, task.task_type)
    ]
    jobs.run_jobs(
        spark,
        wanted,
        inputs.for_scans(jobs.count_input_scans(wanted, selected_tasks)),
        selected_tasks,
        results,
    )
    return results


def _run_job_and_read_result(
    spark: SparkSession, data_dir: str, inputs: Inputs, job: jobs.Job
) -> DataFrame:
    return run_jobs(spark, data_dir, inputs, job)[job.table].read()


def _compute_per_session_task(
    spark: SparkSession,
    data_dir: str,
    compute: Callable[[Sequence[tasks.Task]], DataFrame],
) -> DataFrame:
    batch_results = list(
        map(compute, tasks.batch_tasks(_read_tasks(spark, data_dir), tasks.SESSION))
    )
    return (
        union_all(batch_results)
        if batch_results
        else compute([tasks.Task(task_id=0)]).limit(0)
    )


def task_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's resolved type and parameters, and whether it is valid."""
    return tasks.task_parameters(read_table(spark, data_dir, "analysis_tasks"))


def session_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in each session task's cohort by duration and depth."""
    return _run_job_and_read_result(
        spark, data_dir, action_inputs(spark, data_dir), jobs.SESSION_STATS
    )


def top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories in the date range of each session or top-10 task."""
    return _run_job_and_read_result(
        spark, data_dir, action_inputs(spark, data_dir), jobs.TOP_CATEGORIES
    )


def page_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute step-to-step conversion rates for each session task's page flow."""
    return _run_job_and_read_result(
        spark, data_dir, action_inputs(spark, data_dir), jobs.PAGE_CONVERSION
    )


def session_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of every sampled session for each sampling task."""
    return _run_job_and_read_result(
        spark, data_dir, action_inputs(spark, data_dir), jobs.SESSION_EXTRACT
    )


def session_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actions for the sessions in each sampling task's stored summaries."""
    inputs = action_inputs(spark, data_dir)
    results = run_jobs(
        spark, data_dir, inputs, jobs.SESSION_EXTRACT, jobs.SESSION_DETAIL
    )
    return results[jobs.SESSION_DETAIL.table].read()


def user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile task's user count and mean spend per value tier from the event log."""
    return _run_job_and_read_result(
        spark,
        data_dir,
        Inputs(events=read_clean_events(spark, data_dir)),
        jobs.USER_PROFILE,
    )


def action_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each profile task's value tiers from the action log, which has no price data."""
    return _run_job_and_read_result(
        spark, data_dir, Inputs(read_clean_actions(spark, data_dir)), jobs.USER_PROFILE
    )


def association_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 rules that meet each association task's thresholds."""
    inputs = Inputs(events=read_clean_events(spark, data_dir))
    return _run_job_and_read_result(spark, data_dir, inputs, jobs.ASSOCIATION_RULES)


def run_pending_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all unfinished tasks and return each task's final status and stored row count."""
    inputs = replace(
        action_inputs(spark, data_dir), events=read_clean_events(spark, data_dir)
    )
    tasks_df = read_table(spark, data_dir, "analysis_tasks")
    return TaskRunner(
        tasks_df, inputs, new_scratch_path(spark, "results")
    ).run_pending()


def database_task_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a database's unfinished tasks with one scan of the raw log and read back all metrics.

    Uses the JDBC URL in ``spark.shoptrail.export.url``, or an embedded database if it is unset.
    If the task table does not exist, it is created from the one in ``data_dir``.
    """
    with jdbc.open_export_database(spark) as url:
        read_table(spark, data_dir, "analysis_tasks").write.jdbc(
            url, jdbc.TASK_TABLE, "ignore"
        )
        runner = DatabaseRunner(spark, url, raw_inputs(spark, data_dir), direct_scans=1)
        statuses = as_numbers(runner.run_pending(), "task", col("status"), ["ran"])
        task_ids = [
            task_id for (task_id,) in runner.tasks().select("task_id").collect()
        ]
        metrics = (
            result_numbers(name, table.read(task_ids))
            for name, table in runner.results.items()
        )
        return materialize(union_all([*metrics, statuses]), "database-numbers")


def event_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log, then late-arriving event files, and run all tasks on that store only."""
    stored_log = StoredLog(spark, new_scratch_path(spark, "log"))
    stored_log.add(raw_inputs(spark, data_dir), count=False)
    lines = read_table(spark, data_dir, "event_lines")
    stored_log.add_events(
        deliveries.select_valid_rows(lines, deliveries.DATED_EVENT_FILES), count=False
    )
    inputs = stored_log.inputs()
    results = run_jobs(spark, data_dir, inputs, *jobs.JOBS)
    input_tables = {
        "events": inputs.events,
        "actions": inputs.actions,
        "users": inputs.users,
    }
    valid_tasks = [task for task in _read_tasks(spark, data_dir) if task.valid]
    row_counts = replicate_per_task(
        quality.stage_counts(input_tables).toDF("part", "rows"), valid_tasks
    )
    metrics = (result_numbers(name, table.read()) for name, table in results.items())
    return union_all([*metrics, as_numbers(row_counts, "store", col("part"), ["rows"])])


def raw_session_task_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three jobs of each session task on raw events and return one row per metric."""
    session_jobs = (jobs.SESSION_STATS, jobs.TOP_CATEGORIES, jobs.PAGE_CONVERSION)
    results = run_jobs(
        spark, data_dir, raw_inputs(spark, data_dir), *session_jobs, only=tasks.SESSION
    )
    return union_all(
        result_numbers(job.table, results[job.table].read()) for job in session_jobs
    )


def raw_top_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the event log's categories by views, carts and purchases for each top-10 task."""
    inputs = raw_inputs(spark, data_dir)
    results = run_jobs(spark, data_dir, inputs, jobs.TOP_CATEGORIES, only=tasks.TOP10)
    return results[jobs.TOP_CATEGORIES.table].read()


def raw_session_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sampling tasks on raw events and return session summaries with detail row counts."""
    inputs = raw_inputs(spark, data_dir)
    results = run_jobs(
        spark, data_dir, inputs, jobs.SESSION_EXTRACT, jobs.SESSION_DETAIL
    )
    join_keys = ["task_id", "session_id"]
    details = results[jobs.SESSION_DETAIL.table].read()
    detail_counts = details.groupBy(*join_keys).agg(count("*").alias("detail_rows"))
    return results[jobs.SESSION_EXTRACT.table].read().join(detail_counts, join_keys)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each of the five stages, per session task in raw mode."""
    compute = partial(cohorts.task_stage_counts, raw_inputs(spark, data_dir).events)
    return _compute_per_session_task(spark, data_dir, compute)


def cohort_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users matching each session task's age, sex, profession and city filters."""
    compute = partial(
        cohorts.cohort_users, Inputs(users=read_clean_users(spark, data_dir))
    )
    return _compute_per_session_task(spark, data_dir, compute)


def cohort_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration, depth and action count for the sessions selected by each session task."""
    compute = partial(cohorts.cohort_sessions, action_inputs(spark, data_dir))
    return _compute_per_session_task(spark, data_dir, compute)


def cohort_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top categories of each session task's cohort, with their rank across all users."""
    compute = partial(cohorts.cohort_top_categories, action_inputs(spark, data_dir))
    return _compute_per_session_task(spark, data_dir, compute)
