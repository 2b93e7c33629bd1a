"""Intermediate tables stored in the cluster's shared folder so they survive executor loss."""

import atexit
import contextlib
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="shoptrail-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a temporary folder, which is removed when the
    process ends. A cluster must name one, because its executors share no local disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _create_temp_folder()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/shoptrail/{purpose}-{uuid.uuid4().hex}"
    )


@contextlib.contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless explicitly configured."""
    was_unset = spark.conf.get(CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(CLEANUP_SETTING)


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a Parquet table and return a DataFrame that reads it back.

    This truncates the lineage like a reliable checkpoint. Downstream plans also get column pruning
    and accurate size statistics, which Spark uses to choose broadcast joins. Upstream shuffle
    files are removed immediately, so they do not accumulate in multi-step jobs.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, purpose)
    with _shuffle_cleanup_enabled(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
