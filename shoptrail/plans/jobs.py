"""Jobs for each task type. Each job writes one result table for many tasks using shared scans."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, broadcast, col, posexplode, size

from shoptrail import schemas
from shoptrail.concurrency import run_concurrently
from shoptrail.functions.predicates import has, in_period
from shoptrail.operators import baskets, categories, paths, sampling, sessions
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.ordering import collect_time_buckets
from shoptrail.operators.shaping import create_empty_df, create_literal_df
from shoptrail.plans import analyses, cohorts, sharing
from shoptrail.plans.inputs import Inputs
from shoptrail.plans.tasks import (
    ASSOCIATION,
    PROFILE,
    RANDOM,
    SESSION,
    TOP10,
    Period,
    Task,
    batch_tasks,
    task_ids,
)
from shoptrail.sources.jdbc import DatabaseTable
from shoptrail.sources.stores import ResultTable
from shoptrail.workspace import materialize

Results = Mapping[str, ResultTable | DatabaseTable]


def session_counters(inputs: Inputs, tasks: Sequence[Task]) -> DataFrame:
    """Return one row per task with its cohort's session counts by duration and depth."""
    stats = sessions.session_stats(
        cohorts.cohort_sessions(inputs, tasks), by=["task_id"]
    )
    return sharing.fill_missing_task_counts(stats, tasks)


def category_rankings(inputs: Inputs, tasks: Sequence[Task]) -> DataFrame:
    """Return each task's top ten categories, rolled up from daily counts shared by all tasks."""
    daily_counts = categories.category_counts(
        sharing.filter_task_periods(inputs.actions, tasks), by=["date"]
    )
    task_counts = sharing.for_tasks_in(
        daily_counts, tasks, sharing.build_task_bitmask(tasks, Task.covers_date)
    )
    totals = categories.roll_up_category_counts(task_counts, ["task_id"])
    return categories.top_categories(totals, by=["task_id"])


def conversion_rates(inputs: Inputs, tasks: Sequence[Task]) -> DataFrame:
    """Compute single-hop conversion rates for each task's page flow.

    Page visits are shuffled and sorted once. Each time bucket (``leg``) is then filtered to each
    distinct task period.
    """
    spark = inputs.actions.sparkSession
    tasks = [task for task in tasks if paths.get_flow_hops(task.flow)]
    if not tasks:
        return create_empty_df(spark, schemas.RESULT_TABLES["page_convert_rate"])
    periods = list(dict.fromkeys(task.period for task in tasks))
    task_hops = [
        (task, hop) for task in tasks for hop in paths.get_flow_hops(task.flow)
    ]
    hops = [hop for _, hop in task_hops]
    hops_df = create_literal_df(
        spark,
        ((*hop, task.task_id, periods.index(task.period)) for task, hop in task_hops),
        schemas.schema(paths.HOPS_SCHEMA, task_id=schemas.LONG, period=schemas.INT),
    )

    def get_pages_in_period(period: Period) -> Column:
        return F.filter("steps", lambda step: in_period(*period, on=step["date"]))[
            "page_id"
        ]

    visits = paths.extract_page_visits(
        sharing.filter_task_periods(inputs.actions, tasks), "date"
    )
    pages_by_period = posexplode(array(*map(get_pages_in_period, periods))).alias(
        "period", "pages"
    )
    hop_summaries = (
        collect_time_buckets(
            paths.mark_duplicate_visits(visits, hops), paths.SESSION, paths.VISIT_ORDER
        )
        .select("session_id", "leg", pages_by_period)
        .filter(size("pages") > 0)
        .select(
            "period",
            "session_id",
            "leg",
            *paths.build_hop_summary_columns(col("pages"), hops)
        )
    )
    counts = paths.count_hop_sessions(hop_summaries, broadcast(hops_df), by=["period"])
    return paths.with_convert_rate(counts).select("task_id", *schemas.CONVERSION.names)


def drawn_actions(inputs: Inputs, tasks: Sequence[Task]) -> DataFrame:
    """Sample sessions for each task and return their actions, tagged with ``task_id``.

    Date ranges only determine which sessions are eligible. A sampled session keeps all its actions.
    """
    eligible_sessions = (
        sharing.filter_task_periods(inputs.actions, tasks)
        .filter(has("session_id"))
        .groupBy("session_id")
        .agg(
            bit_or(sharing.build_task_bitmask(tasks, Task.covers_date)).alias(
                "eligible_for"
            )
        )
        .transform(sharing.for_tasks_in, tasks, "eligible_for")
    )
    quotas = {task.task_id: task.extract_number for task in tasks}
    sampled_sessions = sampling.sample_sessions_by_quota(
        eligible_sessions.select("task_id", "session_id"), "task_id", quotas
    )
    sampled_sessions = materialize(sampled_sessions, "drawn-sessions")
    return join_lookup(
        inputs.actions.drop("date", "city_id"), sampled_sessions, ["session_id"]
    )


def drawn_summaries(drawn: DataFrame) -> DataFrame:
    """Summarise each task's sampled sessions from the output of :func:`drawn_actions`."""
    summaries = sessions.session_summary(drawn, by=["task_id"])
    return summaries.select(*schemas.RESULT_TABLES["session_random_extract"].names)


def drawn_details(drawn: DataFrame) -> DataFrame:
    """Flatten the output of :func:`drawn_actions` for export."""
    return sessions.flatten_actions(drawn, "task_id")


def tier_summaries(inputs: Inputs, tasks: Sequence[Task]) -> DataFrame:
    """Compute user count and mean spend per tier from events, falling back to actions."""
    activity = inputs.events if inputs.events is not None else inputs.actions
    return sharing.replicate_per_task(analyses.profile_job(activity), tasks).drop(
        "task_bit"
    )


def with_baskets(inputs: Inputs) -> Inputs:
    """Return the inputs with materialized purchase baskets, which don't depend on task thresholds."""
    if inputs.events is None:
        return inputs
    return replace(
        inputs,
        baskets=baskets.materialize_baskets(
            baskets.build_purchase_baskets(inputs.events)
        ),
    )


def strongest_rules(inputs: Inputs, tasks: Sequence[Task]) -> DataFrame:
    """Return each task's top 20 association rules, mining once at the lowest requested support.

    Purchases are only recorded in the event log, so the result is empty without it.
    """
    if inputs.events is None:
        return create_empty_df(
            inputs.actions.sparkSession, schemas.RESULT_TABLES["product_association"]
        )
    is_materialized = inputs.baskets is not None
    itemsets, basket_count = baskets.mine_itemsets(
        (
            inputs.baskets
            if is_materialized
            else baskets.build_purchase_baskets(inputs.events)
        ),
        min(task.min_support for task in tasks),
        baskets.MIN_BASKETS,
        is_materialized,
    )

    def meets_thresholds(task: Task) -> Column:
        is_frequent = col("freq") >= task.min_support * basket_count
        return is_frequent & (col("confidence") >= task.min_confidence)

    rules = baskets.flatten_rules(baskets.generate_rules(itemsets))
    task_rules = sharing.for_tasks_in(
        rules, tasks, sharing.build_task_bitmask(tasks, meets_thresholds)
    )
    return baskets.top_rules(task_rules, by=["task_id"])


@dataclass(frozen=True)
class Job:
    """A job that computes one result table for the given task types.

    ``compute`` receives the inputs and a batch of tasks. ``scans`` lists each input once per scan.
    If ``builds_on`` is set, that upstream step receives the inputs and tasks instead, and
    ``compute`` receives its output. Jobs with the same upstream step share a single run of it.

    If there are multiple batches, ``prepare`` runs first to add shared data to the inputs.
    """

    table: str
    task_types: tuple[str, ...]
    compute: Callable[..., DataFrame]
    scans: tuple[str, ...] = ("actions",)
    builds_on: Callable[[Inputs, Sequence[Task]], DataFrame] | None = None
    prepare: Callable[[Inputs], Inputs] | None = None


_TWO_ACTION_SCANS = ("actions", "actions")

SESSION_STATS = Job(
    "session_aggr_stat", (SESSION,), session_counters, ("actions", "users")
)
TOP_CATEGORIES = Job("top10_category", (SESSION, TOP10), category_rankings)
PAGE_CONVERSION = Job("page_convert_rate", (SESSION,), conversion_rates)
SESSION_EXTRACT = Job(
    "session_random_extract",
    (RANDOM,),
    drawn_summaries,
    _TWO_ACTION_SCANS,
    drawn_actions,
)
SESSION_DETAIL = Job(
    "session_detail", (RANDOM,), drawn_details, _TWO_ACTION_SCANS, drawn_actions
)
USER_PROFILE = Job("user_level_stat", (PROFILE,), tier_summaries, ("events",))
ASSOCIATION_RULES = Job(
    "product_association",
    (ASSOCIATION,),
    strongest_rules,
    ("events",),
    prepare=with_baskets,
)

JOBS = (
    SESSION_STATS,
    TOP_CATEGORIES,
    PAGE_CONVERSION,
    SESSION_EXTRACT,
    SESSION_DETAIL,
    USER_PROFILE,
    ASSOCIATION_RULES,
)


def _plan_job_runs(
    jobs: Iterable[Job], tasks: Sequence[Task]
) -> Iterator[tuple[list[Job], list[Sequence[Task]]]]:
    """Group jobs by shared upstream step and yield each group with its task batches."""
    jobs_by_step = defaultdict(list)
    for job in jobs:
        jobs_by_step[job.builds_on or job].append(job)
    for job_group in jobs_by_step.values():
        yield job_group, list(batch_tasks(tasks, *job_group[0].task_types))


def count_input_scans(jobs: Iterable[Job], tasks: Sequence[Task]) -> Counter[str]:
    """Return the maximum number of scans per input when running the jobs for these tasks."""
    scans = (
        job_group[0].scans * len(batches)
        for job_group, batches in _plan_job_runs(jobs, tasks)
    )
    return Counter(name for names in scans for name in names)


def run_jobs(
    spark: SparkSession,
    jobs: Sequence[Job],
    inputs: Inputs,
    tasks: Sequence[Task],
    results: Results,
) -> None:
    """Run the jobs, overwriting stored results only for valid tasks of the jobs' types.

    Batches run concurrently. Each is written as soon as it completes, even if another one fails.
    """

    def write_results(job: Job, batch: Sequence[Task], *compute_args) -> None:
        results[job.table].replace(job.compute(*compute_args), task_ids(batch))

    def run_batch(
        job_group: list[Job], prepared_inputs: Inputs, batch: Sequence[Task]
    ) -> None:
        upstream_step = job_group[0].builds_on
        compute_args = (
            [upstream_step(prepared_inputs, batch)]
            if upstream_step
            else [prepared_inputs, batch]
        )
        if len(job_group) > 1:
            compute_args = [materialize(*compute_args, "shared-rows")]
        run_concurrently(
            spark,
            *(partial(write_results, job, batch, *compute_args) for job in job_group)
        )

    def run_job_group(job_group: list[Job], batches: list[Sequence[Task]]) -> None:
        prepare = job_group[0].prepare
        prepared_inputs = prepare(inputs) if prepare and len(batches) > 1 else inputs
        run_concurrently(
            spark,
            *(
                partial(run_batch, job_group, prepared_inputs, batch)
                for batch in batches
            )
        )

    run_concurrently(
        spark,
        *(partial(run_job_group, *job_run) for job_run in _plan_job_runs(jobs, tasks))
    )
