"""Helpers for sharing scans and shuffles across a batch of tasks.

Each row carries a bitmask of the tasks it applies to, with the first task in the batch as the
least significant bit. Rows are replicated per task only after the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, broadcast, lit, posexplode, when

from shoptrail import schemas
from shoptrail.functions.predicates import any_of
from shoptrail.operators.shaping import create_literal_df
from shoptrail.plans.tasks import Task, task_ids


def build_task_bitmask(
    tasks: Sequence[Task], condition: Callable[[Task], Column]
) -> Column:
    """Build a bitmask of the tasks whose condition the row satisfies."""
    bits = (
        when(condition(task), 1 << bit).otherwise(0) for bit, task in enumerate(tasks)
    )
    return sum(bits, lit(0).cast("long"))


def replicate_per_task(rows: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Replicate each row per task, adding ``task_id`` and its bitmask position, ``task_bit``."""
    ids = lit(task_ids(tasks)).cast("array<long>")
    return rows.select(posexplode(ids).alias("task_bit", "task_id"), "*")


def is_task_bit_set(bits: Column | str) -> Column:
    """Check whether a replicated row's ``task_bit`` is set in the ``bits`` mask."""
    return bit_get(bits, "task_bit") == 1


def for_tasks_in(
    rows: DataFrame, tasks: Sequence[Task], bits: Column | str
) -> DataFrame:
    """Replicate each row for every task whose bit is set in the ``bits`` mask."""
    return replicate_per_task(rows, tasks).filter(is_task_bit_set(bits))


def filter_task_periods(actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Keep actions within any task's date range, using a filter that allows partition pruning."""
    return actions.filter(any_of(task.covers_date() for task in tasks))


def fill_missing_task_counts(counts: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Add zero counts for tasks missing from ``counts``, which must have at most one row per task."""
    id_rows = ([task.task_id] for task in tasks)
    task_ids_df = create_literal_df(counts.sparkSession, id_rows, schemas.TASK_KEY)
    return task_ids_df.join(broadcast(counts), "task_id", "left").fillna(0)
