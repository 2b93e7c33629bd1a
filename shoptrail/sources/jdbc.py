"""JDBC support for exporting and reading results and maintaining the task table."""

import contextlib
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.operators.shaping import create_empty_df
from shoptrail.workspace import materialize

BATCH_SIZE = 5000
MAX_CONNECTIONS = 8
STAGING_ATTEMPTS = 3
URL_SETTING = "spark.shoptrail.export.url"
TASK_TABLE = "task"

_PARTITION_COLUMNS = ("action_time", "start_time", "task_id")


class ExportError(RuntimeError):
    """Raised when rows could not be staged exactly once. The target table is left unchanged."""


@contextlib.contextmanager
def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]) -> Iterator:
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
    try:
        connection.setAutoCommit(False)
        yield connection
    finally:
        connection.rollback()
        connection.close()


def _quoted(connection, columns: Sequence[str]) -> list[str]:
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    return [f"{quote}{name}{quote}" for name in columns]


def _publish_staging_table(
    connection,
    staging: str,
    table: str,
    columns: Sequence[str],
    task_ids: Sequence[int],
    row_count: int,
) -> bool:
    """Publish the staged rows if their count equals ``row_count``, then drop the staging table."""
    quoted = dict(
        zip(map(str.lower, columns), _quoted(connection, columns), strict=True)
    )
    column_list = ", ".join(quoted.values())
    statement = connection.createStatement()
    try:
        for task_id in task_ids:
            statement.executeUpdate(
                f"DELETE FROM {table} WHERE {quoted['task_id']} = {task_id:d}"
            )
        insert_sql = (
            f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging}"
        )
        count_matches = statement.executeLargeUpdate(insert_sql) == row_count
        if count_matches:
            connection.commit()
        return count_matches
    finally:
        connection.rollback()
        statement.executeUpdate(f"DROP TABLE {staging}")
        connection.commit()


def _align_to_target_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select the columns shared with the target schema, matching its casing and data types."""
    source_columns = {name.lower() for name in df.columns}
    common_fields = (
        field for field in target_schema if field.name.lower() in source_columns
    )
    return df.select(
        *(df[f.name].cast(f.dataType).alias(f.name) for f in common_fields)
    )


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = BATCH_SIZE,
    task_ids: Sequence[int] = (),
    properties: Mapping[str, str] | None = None,
    max_connections: int = MAX_CONNECTIONS,
) -> int:
    """Replace the existing rows for ``task_ids`` with ``df`` and return the inserted row count.

    Executors batch-insert into a staging table unique to this call. The delete and insert on
    ``table`` then run in one transaction, so readers see either the old rows or the new ones.
    Losing an executor after it commits duplicates its staged rows; the row count check detects
    this and staging is retried. A missing table is created. For an existing table, only columns
    in its schema are written.
    """
    properties = dict(properties or {})
    row_count = df.count()
    df.limit(0).write.jdbc(url, table, mode="ignore", properties=properties)
    df = _align_to_target_schema(
        df, df.sparkSession.read.jdbc(url, table, properties=properties).schema
    )
    write_options = {
        "batchsize": str(batch_size),
        "numPartitions": str(max_connections),
    }
    for _ in range(STAGING_ATTEMPTS):
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        df.write.jdbc(
            url, staging, mode="errorifexists", properties=properties | write_options
        )
        with _connect(df.sparkSession, url, properties) as connection:
            if _publish_staging_table(
                connection, staging, table, df.columns, task_ids, row_count
            ):
                return row_count
    raise ExportError(
        f"{STAGING_ATTEMPTS} attempts failed to stage exactly {row_count} rows"
    )


def _query_column_bounds(
    connection, table: str, column: str, task_column: str, task_ids: Sequence[int]
):
    """Return a column's minimum and maximum for the given tasks, as strings."""
    column, task_column = _quoted(connection, [column, task_column])
    id_list = ", ".join(f"{task_id:d}" for task_id in task_ids)
    query = f"SELECT MIN({column}), MAX({column}) FROM {table} WHERE {task_column} IN ({id_list})"
    result_set = connection.createStatement().executeQuery(query)
    result_set.next()
    return result_set.getString(1), result_set.getString(2)


def read_jdbc_result(
    spark: SparkSession,
    url: str,
    table: str,
    task_ids: Sequence[int],
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the exported rows for the given tasks in parallel, with predicate pushdown.

    Tables that grow with the log are read in partitions of their timestamp column, so even a
    single session of a single task uses multiple connections. Other reads partition by task ID.
    """
    properties = dict(properties or {})
    reader = spark.read.option("fetchsize", BATCH_SIZE)
    columns = {
        name.lower(): name
        for name in reader.jdbc(url, table, properties=properties).columns
    }
    column = next(columns[name] for name in _PARTITION_COLUMNS if name in columns)
    if task_ids:
        with _connect(spark, url, properties) as connection:
            low, high = _query_column_bounds(
                connection, table, column, columns["task_id"], task_ids
            )
        if low != high:
            bounds = {
                "lowerBound": low,
                "upperBound": high,
                "numPartitions": MAX_CONNECTIONS,
            }
            reader = reader.options(partitionColumn=column, **bounds)
    exported = reader.jdbc(url, table, properties=properties)
    return exported.filter(exported["task_id"].isin(list(task_ids)))


def read_jdbc_tasks(
    spark: SparkSession,
    url: str,
    table: str = TASK_TABLE,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read and materialize the task table so that a run sees a consistent snapshot."""
    reader = spark.read.option("preferTimestampNTZ", True)
    tasks = reader.jdbc(url, table, properties=dict(properties or {}))
    return materialize(tasks.to(schemas.TASKS), "tasks")


class Database:
    """A database that holds a task table and the result tables.

    Tasks run concurrently but their writes are serialized, which limits the connection count and
    prevents lock contention between transactions of the same run.
    """

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.writing = threading.Lock()

    def tasks(self) -> DataFrame:
        """Return a current snapshot of the task table."""
        return read_jdbc_tasks(self.spark, self.url, properties=self.properties)

    def set_status(
        self, task_ids: Sequence[int], status: str, finish_time: str | None
    ) -> None:
        """Update the status and finish time of the given tasks in one transaction."""
        columns = self.spark.read.jdbc(
            self.url, TASK_TABLE, properties=self.properties
        ).columns
        finish_timestamp = finish_time and self.spark._jvm.java.sql.Timestamp.valueOf(
            finish_time
        )
        with self.writing, _connect(
            self.spark, self.url, self.properties
        ) as connection:
            quoted = dict(
                zip(map(str.lower, columns), _quoted(connection, columns), strict=True)
            )
            clauses = (
                "SET {status} = ?, {finish_time} = ? WHERE {task_id} = ?".format_map(
                    quoted
                )
            )
            statement = connection.prepareStatement(f"UPDATE {TASK_TABLE} {clauses}")
            statement.setString(1, status)
            statement.setTimestamp(2, finish_timestamp)
            for task_id in task_ids:
                statement.setLong(3, task_id)
                statement.executeUpdate()
            connection.commit()

    def result_tables(self) -> dict[str, "DatabaseTable"]:
        """Return the seven result tables by name, creating any missing ones as empty tables."""
        for name, schema in schemas.RESULT_TABLES.items():
            create_empty_df(self.spark, schema).write.jdbc(
                self.url, name, "ignore", self.properties
            )
        return {name: DatabaseTable(self, name) for name in schemas.RESULT_TABLES}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that stores results by ``task_id``."""

    database: Database
    name: str

    def replace(self, df: DataFrame, task_ids: Sequence[int]) -> None:
        """Atomically replace the given tasks' results, clearing those with no rows in ``df``."""
        df = materialize(df.filter(df["task_id"].isin(task_ids)), self.name)
        url = self.database.url
        properties = self.database.properties
        with self.database.writing:
            export_jdbc(df, url, self.name, task_ids=task_ids, properties=properties)

    def read(self, task_ids: Sequence[int]) -> DataFrame:
        """Read the results for the given tasks."""
        source = self.database
        return read_jdbc_result(
            source.spark, source.url, self.name, task_ids, source.properties
        )


@contextlib.contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the URL of a new in-memory Derby database, for testing exports without a server.

    The database runs in the driver JVM and is dropped on exit, so Spark tasks can only reach it
    in local mode.
    """
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:export_{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection
    connect(f"{url};create=true").close()
    try:
        yield url
    finally:
        # Derby reports a successful drop as an exception.
        with contextlib.suppress(Py4JJavaError):
            connect(f"{url};drop=true")


def open_export_database(spark: SparkSession) -> contextlib.AbstractContextManager[str]:
    """Provide the configured export URL, falling back to an embedded database in local mode."""
    configured_url = spark.conf.get(URL_SETTING, None)
    if configured_url:
        return contextlib.nullcontext(configured_url)
    if not spark.sparkContext._jsc.isLocal():
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return embedded_database(spark)
