"""Joins and merges where both tables can be large."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from shoptrail.functions.predicates import all_of, has

BROADCAST_ROWS = 1_000_000


def _join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_{key}_in_table" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join potentially skewed ``rows`` to a lookup table with few rows per join key.

    Spark broadcasts the table if it is small enough; otherwise adaptive query execution (AQE)
    splits the skewed partitions of ``rows``. AQE only does so when both sides come directly from a
    shuffle, which is not the case for a table just aggregated on the join keys. Comparing keys with
    ``<=>`` gives the join its own partitioning, so skew join handling still applies.
    """
    return _join_null_safe(rows, table.filter(has(*keys)), keys, how)


def join_with_size_hint(
    rows: DataFrame,
    table: DataFrame,
    table_row_count: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow numeric table if it has few rows, or use :func:`join_lookup`."""
    if table_row_count <= BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    return join_lookup(rows, table, keys, how)


def semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``other``. Keys may be duplicated on either side."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def upsert_result(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, matching on ``keys`` with null-safe equality."""
    unchanged = _join_null_safe(existing, updates.select(*keys), keys, "left_anti")
    return unchanged.unionByName(updates)


def find_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows not in ``stored``, comparing all stored columns.

    The stored table is first filtered to rows whose hash matches an incoming row, so that a small
    batch only requires scanning the table, not shuffling it. The remaining rows are compared in
    full, which makes hash collisions harmless.
    """
    incoming = incoming.select(*stored.columns)
    row_hash = xxhash64(*stored.columns).alias("_digest")
    hash_matches = semi_join(
        stored.select("*", row_hash), incoming.select(row_hash), "_digest"
    )
    return incoming.distinct().subtract(hash_matches.drop("_digest").distinct())
