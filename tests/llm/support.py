"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "kept Score size digest text_hash run rank bucket count start ids part place shingles key hash "
    "plan _plan _ID _hash _copy n_words keep_id component_id toxic offset a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words mixed with stop words. Different seeds give almost no overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)
    ]
    words[::4] = rng.choices(["the", "of", "and", "to"], k=len(words[::4]))
    return " ".join(words)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def make_documents_df(
    spark: SparkSession, docs: Iterable[tuple], parts: int | None = 3
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, source[, lang]])`` rows plus conflicting columns.

    ``parts`` is the number of partitions. If it is None, the DataFrame remains an in-memory local
    relation, on which Spark evaluates column expressions eagerly.
    """
    records = (
        dict(zip(("doc_id", "text", "source", "lang"), doc, strict=False))
        for doc in docs
    )
    df = make_df(spark, records, "doc_id long, text string, source string, lang string")
    return add_conflicting_columns(df.repartition(parts) if parts else df)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in collect_records(df)}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_DOCS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\v\f", None),
    (4, generate_text(4, 60), None),
    (4, generate_text(4, 60), None),
    (5, generate_text(4, 60), "b"),
    (None, generate_text(6, 40), "b"),
    (None, None, None),
    (7, "one", "b"),
    (8, "Ünï çödé\xa0no break 字 😀\x00 <|endoftext|> \x1c end.", "é"),
    (-(2**63), generate_text(9, 30), "a"),
    (2**63 - 1, generate_text(9, 30), "a"),
    (10, generate_text(10, 60_000), "a"),
]
