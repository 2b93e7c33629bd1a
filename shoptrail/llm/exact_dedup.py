"""Exact text deduplication using a tree merge of sorted runs of digests.

Each input partition forms one sorted run. In each round, groups of ``fan_in`` runs are shuffled
and merged into one, so n partitions need ``log(n) / log(fan_in)`` rounds; a fan-in of 2 gives a
binomial tree. Merged runs are partitioned by digest, so even the final run is distributed across
tasks. A run has one entry per distinct text, so a merge combines at most ``fan_in`` entries per
text, no matter how many duplicates it has.

Entries merge only if their SHA-256 digest, a second independent hash and their length all match.
Finally, the texts in each group are compared byte for byte.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    lower,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from shoptrail.llm.documents import (
    doc_id,
    select_retained_docs,
    text_hash,
    text_or_empty,
)
from shoptrail.operators.combining import join_lookup
from shoptrail.workspace import materialize

Keep = Literal["smallest", "largest"]

FAN_IN = 8
_FINGERPRINT_COLUMNS = ("digest", "text_hash", "text_bytes")


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    fingerprints = docs.select(
        spark_partition_id().alias("run"),
        doc_id(),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
        text_hash(),
        octet_length(text_or_empty()).alias("text_bytes"),
    )
    return materialize(fingerprints, "fingerprints")


def merge_runs(
    fingerprints: DataFrame, num_runs: int, keep: Keep, fan_in: int
) -> DataFrame:
    """Merge runs 0 to ``num_runs - 1`` into one ``keep_id`` and ``group_size`` per fingerprint.

    Each level keeps the minimum rank: the id, or its bitwise complement to keep the largest id.
    The rank is a struct, so Spark uses sort-based aggregation instead of hash aggregation.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    sort_key = col("doc_id") if keep == "smallest" else bitwise_not("doc_id")
    rank = struct(isnull("doc_id").alias("missing"), sort_key.alias("order"), "doc_id")
    level_df = fingerprints.select(
        "run", *_FINGERPRINT_COLUMNS, rank.alias("rank"), lit(1).alias("group_size")
    )
    while True:
        merged_run = floor(col("run") / fan_in).alias("run")
        level_df = level_df.groupBy(merged_run, *_FINGERPRINT_COLUMNS).agg(
            F.min("rank").alias("rank"), F.sum("group_size").alias("group_size")
        )
        num_runs = -(-num_runs // fan_in)
        if num_runs <= 1:
            return level_df.select(
                *_FINGERPRINT_COLUMNS, col("rank.doc_id").alias("keep_id"), "group_size"
            )


def _join_duplicate_groups(
    fingerprints: DataFrame, groups: DataFrame, how: str
) -> DataFrame:
    """Join rows to their duplicate groups, including ``run`` in the join key to avoid skew."""
    join_keys = ["run", *_FINGERPRINT_COLUMNS]
    run_entries = fingerprints.select(*join_keys).distinct()
    run_entries = join_lookup(
        run_entries, groups.filter("group_size > 1"), _FINGERPRINT_COLUMNS
    )
    return fingerprints.join(run_entries, join_keys, how)


def _verify_duplicate_texts(docs: DataFrame, duplicates: DataFrame) -> None:
    """Raise on a hash collision. Fetching texts by id spreads even large groups across tasks."""
    texts = (
        select_retained_docs(docs.select(doc_id(), text_or_empty()), duplicates)
        .select("text")
        .distinct()
    )
    text_counts = texts.groupBy(sha2("text", 256).alias("digest"), text_hash()).count()
    if collision := text_counts.filter("count > 1").first():
        raise ValueError(
            f"different texts have the SHA-256 digest {collision['digest']}"
        )


def _group_duplicates(
    docs: DataFrame, keep: Keep, fan_in: int, compare_texts: bool
) -> tuple[DataFrame, DataFrame]:
    fingerprints = _compute_fingerprints(docs)
    num_runs = (fingerprints.agg(F.max("run")).first()[0] or 0) + 1
    groups = materialize(
        merge_runs(fingerprints, num_runs, keep, fan_in), "text-groups"
    )
    if compare_texts:
        _verify_duplicate_texts(
            docs, _join_duplicate_groups(fingerprints, groups, "inner")
        )
    return fingerprints, groups


def find_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Full texts are compared without normalization, and null equals empty. A null id is kept only if
    its group has no other id. Duplicate rows each count toward ``group_size`` and get the same
    result. Other columns are ignored, and empty input returns no rows. If ``compare_texts`` is
    false, the hash collision check is skipped and no text is shuffled.
    """
    fingerprints, groups = _group_duplicates(docs, keep, fan_in, compare_texts)
    keep_id = coalesce("keep_id", "doc_id")
    return _join_duplicate_groups(fingerprints, groups, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Keep = "smallest",
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
) -> DataFrame:
    """Keep one row per distinct text, with all columns. Ties on id are broken arbitrarily."""
    _, groups = _group_duplicates(docs, keep, fan_in, compare_texts)
    return select_retained_docs(
        docs, groups.select(col("keep_id").alias("doc_id"), "text_hash")
    )
