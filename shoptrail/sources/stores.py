"""Versioned Parquet tables whose writes are atomic, even if a job is interrupted.

Every write goes to a new ``version=...`` directory and is committed by a marker file. Nothing is
overwritten, renamed or deleted, so readers never see partial writes, a job can write to a table
it reads, and object stores behave like file systems. Directories that readers no longer need are
reported by ``obsolete_folders`` and left to the owner's retention policy.
"""

import math
import re
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.operators.combining import semi_join, upsert_result
from shoptrail.operators.pruning import build_range_predicate
from shoptrail.operators.shaping import create_empty_df
from shoptrail.sources.folders import HadoopFolder

COMPACT_AFTER = 16
KEY_SLOTS = 2**16
PAGE_ROWS = 1000

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d+)-([a-z]+)-([\w.-]+)")


class Version(NamedTuple):
    """A single write to a table. Versions sort from oldest to newest."""

    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        """The version's directory name, relative to the table root."""
        return f"version={self.number:010d}-{self.kind}-{self.label}"


class VersionedTable:
    """A directory of immutable versions that share a fixed schema.

    Rows are rebalanced by ``partition_by`` before writing, so small partitions get one file each
    and skewed partitions are split across tasks. Pass ``rebalance=False`` to skip that shuffle
    when each task already writes a reasonably sized file per partition.
    """

    _HIDDEN = schemas.schema(version=schemas.TEXT)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ):
        self.spark = spark
        self.schema = schema
        self._root = HadoopFolder(spark, path)
        self._partition_by = tuple(partition_by)
        self._rebalance = rebalance

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [version for version in self._attempts() if self._is_committed(version)]

    def newest(self, kind: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by ``kind``, or None."""
        candidates = (v for v in reversed(self._attempts()) if kind in (None, v.kind))
        return next(filter(self._is_committed, candidates), None)

    def labelled(self, label: str) -> Version | None:
        """Return the committed version with the given label, or None."""
        candidates = (version for version in self._attempts() if version.label == label)
        return next(filter(self._is_committed, candidates), None)

    def rows_of(self, *versions: Version) -> DataFrame:
        """Read the rows written in the given versions."""
        return self._scan(version.folder for version in versions).select(
            *self.schema.names
        )

    def _attempts(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self._root.names())
        )
        return sorted(Version(int(match[1]), match[2], match[3]) for match in matches)

    def _is_committed(self, version: Version) -> bool:
        return self._root.has(f"{version.folder}/{_COMMIT_MARKER}")

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        storage_schema = schemas.schema(self.schema, self._HIDDEN)
        paths = [self._root.path_of(folder) for folder in folders]
        if not paths:
            return create_empty_df(self.spark, storage_schema)
        reader = self.spark.read.schema(storage_schema).option(
            "basePath", self._root.path
        )
        return reader.parquet(*paths).select(*storage_schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self._partition_by and self._rebalance:
            df = df.hint("rebalance", *self._partition_by)
        return df.write.partitionBy(*self._partition_by)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        subfolders: Iterable[str] = (),
    ) -> Version:
        """Write a new version, unless one with this ``label`` is already committed."""
        if label and (existing_version := self.labelled(label)):
            return existing_version
        next_number = (
            max((attempt.number for attempt in self._attempts()), default=0) + 1
        )
        version = Version(next_number, kind, label or uuid.uuid4().hex)
        if not _VERSION_FOLDER_PATTERN.fullmatch(version.folder):
            raise ValueError(f"a label must be usable as a folder name: {label!r}")
        self._writer(df.to(self.schema)).parquet(self._root.path_of(version.folder))
        for subfolder in subfolders:
            self._root.make_folder(f"{version.folder}/{subfolder}")
        self._root.make_file(f"{version.folder}/{_COMMIT_MARKER}")
        return version


class AppendTable(VersionedTable):
    """An append-only table."""

    def append(self, df: DataFrame, label: str | None = None) -> Version:
        """Append ``df`` atomically. ``label`` is an optional idempotency key."""
        return self._write(df, "append", label)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.rows_of(*self.versions())


class KeyedTable(VersionedTable):
    """A merge-on-read table whose upsert cost scales with the update size, not the table size.

    An upsert writes only the changed rows, and reads merge the versions by key. Files are sorted
    by a hash of the first key and use small pages, so :meth:`lookup` can skip most pages. After
    ``compact_after`` upserts, the next one triggers compaction first. Compaction assumes a single
    writer; pass None if the table has multiple writers.
    """

    _HIDDEN = schemas.schema(version=schemas.TEXT, key_slot=schemas.INT)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int | None = COMPACT_AFTER,
    ):
        super().__init__(spark, path, schema)
        self.keys = tuple(keys)
        self._compact_after = compact_after

    def replace(self, df: DataFrame, label: str | None = None) -> Version:
        """Replace the table's contents with ``df``. ``label`` is an optional idempotency key."""
        return self._write(df, "snapshot", label)

    def upsert(self, df: DataFrame, label: str | None = None) -> Version:
        """Upsert ``df``, replacing all rows with matching keys. Idempotent per ``label``."""
        if self._compact_after is not None:
            self.compact(self._compact_after)
        return self._write(df, "upsert", label)

    def read(self, before: Version | None = None) -> DataFrame:
        """Read the table's current state, or its state just ``before`` a given version."""
        return self._overlay(self._current(before), lit(True))

    def lookup(
        self, lookup_keys: DataFrame, before: Version | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` whose first key is non-null and in ``lookup_keys``."""
        versions = self._current(before)
        slots = (
            lookup_keys.select(self._slot()).distinct().collect() if versions else []
        )
        predicate = build_range_predicate(
            "key_slot", ((slot, slot) for (slot,) in slots), KEY_SLOTS // 1000
        )
        return semi_join(self._overlay(versions, predicate), lookup_keys, self.keys[0])

    def compact(self, min_deltas: int = COMPACT_AFTER) -> None:
        """Merge the latest versions into one once there are at least ``min_deltas`` deltas.

        An older version is included only if it is at most twice the combined size of the newer
        ones. This keeps write amplification logarithmic, and small upserts do not cause the bulk
        of the table to be rewritten.
        """
        versions = self._current()
        if sum(version.kind != "snapshot" for version in versions) < min_deltas:
            return
        sizes = [self._root.size(version.folder) for version in versions]
        start = max(len(versions) - 2, 0)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted = self._overlay(versions[start:], lit(True))
        if start:
            self._write(
                compacted, "merged", f"{versions[start - 1].number}.{uuid.uuid4().hex}"
            )
        else:
            self.replace(compacted)

    def obsolete_folders(self) -> list[str]:
        """Return the paths of versions needed by neither the current nor the previous state."""
        latest = self.newest()
        in_use = {*self._current(), *self._current(before=latest)}
        superseded = (
            v for v in self._attempts() if latest and v < latest and v not in in_use
        )
        return [
            self._root.path_of(v.folder) for v in superseded if self._is_committed(v)
        ]

    def _current(self, before: Version | None = None) -> list[Version]:
        """Return the active versions, oldest first.

        A merged version's label starts with the number of the version it applies on top of.
        """
        active_versions, max_number = [], math.inf
        for version in reversed(self._attempts()):
            is_visible = version.number <= max_number and (
                before is None or version < before
            )
            if is_visible and self._is_committed(version):
                active_versions.insert(0, version)
                if version.kind == "snapshot":
                    break
                if version.kind == "merged":
                    max_number = int(version.label.partition(".")[0])
        return active_versions

    def _overlay(self, versions: Sequence[Version], predicate: Column) -> DataFrame:
        def scan(selected_versions: Sequence[Version]) -> DataFrame:
            return self._scan(version.folder for version in selected_versions).filter(
                predicate
            )

        base = scan(versions[:1]).select(*self.schema.names)
        deltas = scan(versions[1:])
        if len(versions) < 2:
            return base
        if len(versions) > 2:
            is_latest = col("version") == F.max("version").over(
                Window.partitionBy(*self.keys)
            )
            deltas = deltas.withColumn("_newest", is_latest).filter("_newest")
        return upsert_result(base, deltas.select(*self.schema.names), self.keys)

    def _slot(self) -> Column:
        first_key = (col(key).cast(self.schema[key].dataType) for key in self.keys[:1])
        return pmod(xxhash64(lit(0), *first_key), lit(KEY_SLOTS)).cast("int")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.withColumn("key_slot", self._slot()).sortWithinPartitions(
            "key_slot"
        )
        return sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)


class ResultTable(VersionedTable):
    """Results partitioned by ``task_id``, each read from the latest version that includes it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, partition_by=["task_id"])

    def replace(self, df: DataFrame, task_ids: Iterable[int]) -> None:
        """Atomically replace the given tasks' results, clearing those with no rows in ``df``."""
        task_ids = list(task_ids)
        if task_ids:
            task_rows = df.filter(col("task_id").isin(task_ids))
            self._write(
                task_rows, "tasks", None, (f"task_id={task_id}" for task_id in task_ids)
            )

    def read(self, task_ids: Iterable[int] | None = None) -> DataFrame:
        """Read results for the given tasks (all by default), scanning only their partitions."""
        return self._scan(self._current(task_ids).values()).drop("version")

    def task_ids(self) -> list[int]:
        """Return the IDs of tasks with a stored result, including empty results."""
        return sorted(self._current())

    def tasks_with_rows(self) -> list[int]:
        """Return the IDs of tasks whose current result is non-empty, without opening any files."""
        return sorted(
            task for task, folder in self._current().items() if self._root.names(folder)
        )

    def obsolete_folders(self) -> list[str]:
        """Return the paths of versions whose results have all been superseded."""
        committed = self.versions()
        in_use = {folder.split("/")[0] for folder in self._current().values()}
        return [
            self._root.path_of(v.folder) for v in committed if v.folder not in in_use
        ]

    def _current(self, task_ids: Iterable[int] | None = None) -> dict[int, str]:
        requested_ids = None if task_ids is None else set(task_ids)
        folders: dict[int, str] = {}
        for version in filter(self._is_committed, reversed(self._attempts())):
            for name in self._root.names(version.folder):
                column, _, value = name.partition("=")
                if column == "task_id" and (
                    requested_ids is None or int(value) in requested_ids
                ):
                    folders.setdefault(int(value), f"{version.folder}/{name}")
            if folders.keys() == requested_ids:
                break
        return folders


def get_result_tables(spark: SparkSession, path: str) -> dict[str, ResultTable]:
    """Return the seven result tables under ``path``, keyed by name."""
    return {
        name: ResultTable(spark, f"{path}/{name}", schema)
        for name, schema in schemas.RESULT_TABLES.items()
    }


def replace_result(df: DataFrame, path: str, task_id: int) -> None:
    """Write ``df`` as a task's result, replacing any previous result."""
    task_rows = df.withColumn("task_id", lit(task_id).cast("long"))
    ResultTable(df.sparkSession, path, task_rows.schema).replace(task_rows, [task_id])


def read_result(
    spark: SparkSession, path: str, task_id: int, schema: StructType
) -> DataFrame:
    """Read a task's result. An unknown task returns an empty DataFrame with the same schema."""
    table_schema = schemas.schema(schemas.TASK_KEY, schema)
    return ResultTable(spark, path, table_schema).read([task_id])
