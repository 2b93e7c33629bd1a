"""Helpers for building small inputs and for comparing results."""

import datetime as dt
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schemas
from shoptrail.queries.definitions import expand_includes
from shoptrail.sources.tables import INPUT_TABLES


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample folder {scale}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(records: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from records. Naive timestamps are interpreted as UTC."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def timestamp_at(seconds: int | None) -> dt.datetime | None:
    """Return the timestamp ``seconds`` after 2024-01-01 00:00:00."""
    return (
        None
        if seconds is None
        else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)
    )


def make_visits_df(spark: SparkSession, visits: Iterable[tuple]) -> DataFrame:
    """Build a page visits DataFrame from ``(session, seconds, page)`` tuples."""
    records = (
        {"session_id": s, "action_time": timestamp_at(t), "page_id": page}
        for s, t, page in visits
    )
    return make_df(
        spark, records, "session_id string, action_time timestamp, page_id long"
    )


def make_actions_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build a typed actions DataFrame. Missing ID list columns default to empty arrays."""
    defaults = {name: [] for name in schemas.ID_LIST_COLUMNS}
    return make_df(
        spark, (defaults | dict(record) for record in records), schemas.ACTIONS
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        cursor = conn.execute(expand_includes(sql))
        return [column[0] for column in cursor.description], cursor.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query. ``{{name}}`` expands to the named SQL definition."""
    return run_sql(data_dir, sql)[1]


def _normalize_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or selected columns, as sorted tuples with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sort_rows(zip(*values, strict=True))


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows ascending, nulls first. Floats are compared last, rounded to six decimals."""

    def sort_key(row):
        exact_key = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [round(v, 6) for v in row if isinstance(v, float)]

    return sorted(map(tuple, records), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the SQL query, including duplicates."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    actual = rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
