"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    transform,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def valid_utf8_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 in :func:`text_or_empty` with U+FFFD so that Python can decode it."""
    return make_valid_utf8(text_or_empty(column)).alias("text")


def text_hash() -> Column:
    """Return a 64-bit hash of the text, used to distinguish rows that share an id."""
    return xxhash64(text_or_empty()).alias("text_hash")


def extract_matches(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of a pattern, by default words delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression on each use, and for each element inside a lambda.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_retained_docs(docs: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, per ``(doc_id, text_hash)`` in ``retained_df``.

    The semi join and the deduplication window use the same keys, so texts are shuffled only once.
    """
    id_key, hash_key, row_number_column = (
        unique_column_name(docs, name) for name in ("_id", "_hash", "_copy")
    )

    def build_join_keys(hash_column: Column) -> list[Column]:
        return [
            coalesce(doc_id(), lit(0)).alias(id_key),
            xxhash64(doc_id(), hash_column).alias(hash_key),
        ]

    retained_keys = retained_df.select(*build_join_keys(col("text_hash")))
    return (
        docs.select("*", *build_join_keys(text_hash()))
        .join(retained_keys, [id_key, hash_key], "left_semi")
        .withColumn(
            row_number_column,
            row_number().over(Window.partitionBy(id_key, hash_key).orderBy(id_key)),
        )
        .filter(col(row_number_column) == 1)
        .drop(id_key, hash_key, row_number_column)
    )
