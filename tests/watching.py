"""Read executed plans and job metrics from the Spark session's status stores."""

import contextlib
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class SparkJobTracker:
    """Track jobs run in a ``watched`` block by a thread and any threads or streams it starts."""

    def __init__(self, spark: SparkSession):
        self.tag = uuid.uuid4().hex
        self._context = spark.sparkContext._jsc.sc()
        self._executions = spark._jsparkSession.sharedState().statusStore()

    def _job_ids(self) -> list[int]:
        self._context.listenerBus().waitUntilEmpty(60_000)
        return list(self._context.statusTracker().getJobIdsForTag(self.tag))

    def _execution_ids(self) -> set[int]:
        optional_ids = (
            self._context.statusStore().jobWithAssociatedSql(job_id)._2()
            for job_id in self._job_ids()
        )
        return {
            optional_id.get() for optional_id in optional_ids if optional_id.isDefined()
        }

    def plans(self) -> str:
        """Return the physical plans of all tracked actions and writes."""
        executions = map(self._executions.execution, self._execution_ids())
        return "\n".join(
            execution.get().physicalPlanDescription() for execution in executions
        )

    def rows_scanned(self, location: str) -> int:
        """Return the number of rows read by file scans whose plan node contains ``location``."""
        total = 0
        for execution_id in self._execution_ids():
            metrics = self._executions.executionMetrics(execution_id)
            nodes = (
                self._executions.planGraph(execution_id)
                .makeDotFile(metrics)
                .splitlines()
            )
            for scan in (
                node for node in nodes if "FileScan" in node and location in node
            ):
                match = re.search(r"number of output rows: ([\d,]+)", scan)
                total += int(match[1].replace(",", "")) if match else 0
        return total

    def _stages(self) -> list:
        status_tracker = self._context.statusTracker()
        stage_ids = {
            n
            for job_id in self._job_ids()
            for n in status_tracker.getJobInfo(job_id).get().stageIds()
        }
        return [self._context.statusStore().lastStageAttempt(n) for n in stage_ids]

    def rows_shuffled(self) -> int:
        """Return the total number of shuffle records written across all stages."""
        return sum(stage.shuffleWriteRecords() for stage in self._stages())


@contextlib.contextmanager
def watched(spark: SparkSession) -> Iterator[SparkJobTracker]:
    tracker = SparkJobTracker(spark)
    spark.sparkContext.addJobTag(tracker.tag)
    try:
        yield tracker
    finally:
        spark.sparkContext.removeJobTag(tracker.tag)
