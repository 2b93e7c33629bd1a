"""Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

1. Collapse documents with identical sets into one node, identified by their smallest id.
2. Assign nodes to buckets with MinHash LSH. Each member is paired only with its bucket's hub, so
   a bucket of n nodes yields n - 1 candidate pairs.
3. Verify the candidates on their full sets, and compute the connected components.
4. Two members can be similar even if neither is similar to the hub. For buckets that still span
   multiple components, run an exact similarity join to find edges between those components.

No step collects a whole bucket or component into one task, and bucket sizes are not capped.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    row_number,
    struct,
    when,
)

from shoptrail.llm.blocks import lengths_to_offsets, iter_text_blocks
from shoptrail.llm.documents import (
    doc_id,
    select_retained_docs,
    text_hash,
    text_or_empty,
)
from shoptrail.llm.minhash import (
    PARITY_WORDS,
    Banding,
    parity_bits,
    compute_shingle_sets,
    compute_signatures,
)
from shoptrail.operators.combining import join_lookup, semi_join
from shoptrail.operators.linking import find_connected_components
from shoptrail.workspace import materialize

THRESHOLD = 0.8
SHINGLE_WORDS = 5
FALSE_NEGATIVE_RATE = 1e-5


def _to_list_array(values: np.ndarray, lengths: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.view(np.int64)
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and LSH buckets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = compute_shingle_sets(block["text"], shingle_words)
            buckets = banding.buckets(compute_signatures(sets)).ravel()
            yield (
                block.drop_columns("text")
                .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "digest", pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
                )
                .append_column(
                    "buckets", _to_list_array(buckets, [banding.bands] * len(sets))
                )
            )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, buckets array<long>"
    return materialize(texts.mapInArrow(sketch_batches, schema), "sketches")


def _materialize_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = compute_shingle_sets(block["text"], shingle_words)
            shingles = _to_list_array(np.concatenate(sets), list(map(len, sets)))
            parity = _to_list_array(
                np.concatenate([*map(parity_bits, sets)]), [PARITY_WORDS] * len(sets)
            )
            block = block.drop_columns("text")
            yield block.append_column("shingles", shingles).append_column(
                "parity", parity
            )

    schema = "doc_id long, text_hash long, shingles array<long>, parity array<long>"
    return materialize(texts.mapInArrow(shingle_batches, schema), "shingle-sets")


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the row with the smallest id for each distinct shingle set."""
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representative = F.min(struct("doc_id", "text_hash", "buckets")).alias("first")
    return materialize(
        valid_sketches.groupBy("digest")
        .agg(representative)
        .select("digest", "first.*"),
        "nodes",
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets; ``company`` sums each node's bucket sizes."""
    members = nodes.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    total_bucket_size = (
        F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    )
    members = join_lookup(members, shared_buckets, ["bucket"]).select(
        "doc_id", "bucket", total_bucket_size
    )
    return materialize(members, "bucket-members")


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    endpoints = greatest(left_col, right_col).alias("high"), least(
        left_col, right_col
    ).alias("low")
    return df.select(*endpoints).filter(col("high") != col("low")).distinct()


def _star_edges(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's hub.

    The hub is the member with the largest total bucket size (``company``). As the most typical
    text in its cluster, it is the most likely to pass verification. It also tends to be the same
    across bands, so most edges are duplicates and can be dropped.
    """
    hub = F.max(struct("company", "doc_id"))["doc_id"].alias("hub")
    hubs = members.groupBy("bucket").agg(hub)
    return _distinct_pairs(join_lookup(members, hubs, ["bucket"]), "doc_id", "hub")


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    for side in ("high", "low"):
        side_sets = sets.select(
            col("doc_id").alias(side), col("shingles").alias(f"{side}_set")
        )
        pairs = join_lookup(pairs, side_sets, [side])
    intersection_size = F.size(array_intersect("high_set", "low_set")).cast("long")
    total_size = F.size("high_set").cast("long") + F.size("low_set")
    p, q = threshold.as_integer_ratio()
    return pairs.filter(intersection_size * (p + q) >= total_size * p).select(
        "high", "low"
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    df = join_lookup(df, roots.withColumnRenamed("high", "doc_id"), ["doc_id"], "left")
    return df.withColumn("component_id", coalesce("low", "doc_id")).drop("low")


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in more than one component, with their row counts."""
    spans_components = (F.min("component_id") < F.max("component_id")).alias("spans")
    return (
        df.groupBy(key)
        .agg(count("*").alias("count"), spans_components)
        .filter("spans")
        .drop("spans")
    )


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Index the shingles of each set that could be the rarest one shared with a near-duplicate.

    Given the rarest shared shingle, the overlap is limited to that shingle and the more frequent
    ones. This gives an upper bound on the other set's size, stored in ``fits``. Shingles that occur
    in only one component are excluded, so a text with enough unique content produces no rows.
    """
    p, q = threshold.as_integer_ratio()
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("doc_id", "text_hash", "component_id", size, "shingles")
    postings = postings.withColumn("shingle", explode("shingles")).drop("shingles")
    frequency_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        desc("count"), "shingle"
    )
    return (
        join_lookup(
            postings, _find_cross_component_keys(postings, "shingle"), ["shingle"]
        )
        .withColumn("most", row_number().over(frequency_window).cast("long"))
        .filter(col("most") * q >= col("size") * p)
        .withColumn("fits", floor(col("most") * (p + q) / p) - col("size"))
        .select("shingle", "doc_id", "text_hash", "component_id", "size", "fits")
    )


def _is_candidate_pair(threshold: Fraction) -> Column:
    """Build the ``larger``/``smaller`` prefix join condition that near-duplicates must satisfy."""
    p, q = threshold.as_integer_ratio()
    larger_parity = col("larger.parity")
    smaller_parity = col("smaller.parity")
    hamming_distance = sum(
        bit_count(larger_parity[i].bitwiseXOR(smaller_parity[i]))
        for i in range(PARITY_WORDS)
    )
    return (
        (col("larger.shingle") == col("smaller.shingle"))
        & (col("larger.component_id") != col("smaller.component_id"))
        & (col("smaller.size") <= least("larger.size", "larger.fits"))
        & (col("larger.size") <= col("smaller.fits"))
        & (
            hamming_distance * (p + q)
            <= (col("larger.size") + col("smaller.size")) * (q - p)
        )
    )


def _find_missed_candidates(
    members: DataFrame, sets: DataFrame, roots: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs covering every cross-component match that the star edges missed.

    Applies prefix and positional filtering (Xiao et al., 2008) to the members of buckets that span
    components. Each text is first checked against per-shingle min/max bounds, so variants of a
    heavily duplicated text are pruned per row rather than per pair. Parity bitmaps then prune
    pairs just below the threshold in the join condition, before they are emitted.
    """
    members = _with_component(members, roots)
    unresolved = join_lookup(
        members, _find_cross_component_keys(members, "bucket"), ["bucket"], "left_semi"
    )
    unresolved = unresolved.select("doc_id", "component_id").distinct()
    prefixes = _build_prefix_index(sets.join(unresolved, "doc_id"), threshold)
    prefixes = materialize(
        prefixes.join(sets.drop("shingles"), ["doc_id", "text_hash"]), "prefix"
    )

    smaller_prefixes = prefixes.filter(col("fits") >= col("size"))
    shingle_bounds = smaller_prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        F.max("fits").alias("most_fits"),
        F.min("component_id").alias("first"),
        F.max("component_id").alias("last"),
    )
    larger_prefixes = join_lookup(prefixes, shingle_bounds, ["shingle"]).filter(
        (col("fits") >= col("least_size"))
        & (col("size") <= col("most_fits"))
        & ((col("component_id") != col("first")) | (col("component_id") != col("last")))
    )
    candidates = larger_prefixes.alias("larger").join(
        smaller_prefixes.alias("smaller"), _is_candidate_pair(threshold)
    )
    return _distinct_pairs(candidates, "larger.doc_id", "smaller.doc_id")


def _assign_components(
    docs: DataFrame, threshold: float, shingle_words: int, false_negative_rate: float
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(doc_id(), text_hash(), text_or_empty())
    sketches = _compute_sketches(
        texts, shingle_words, Banding.choose(threshold, false_negative_rate)
    )
    nodes = _deduplicate_sketches(sketches)
    members = _get_bucket_members(nodes)
    sets = _materialize_shingle_sets(
        select_retained_docs(texts, semi_join(nodes, members, "doc_id")), shingle_words
    )
    roots = find_connected_components(
        _confirm(_star_edges(members), sets, threshold_ratio)
    )
    missed_edges = _confirm(
        _find_missed_candidates(members, sets, roots, threshold_ratio),
        sets,
        threshold_ratio,
    )
    roots = find_connected_components(roots.unionByName(missed_edges))
    components = _with_component(nodes, roots).select("digest", "component_id")
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    return join_lookup(sketches, components, ["digest"], "left").withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc_id"))}
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their full-text shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document
    is kept. There are no false positives, barring 64-bit shingle hash collisions. A pair exactly at
    the threshold shares no bucket with probability at most ``false_negative_rate``; more similar
    pairs are missed far less often.

    Texts that are null or have no words never match. Rows with a null id never match either; they
    are kept and have a null component. Duplicate rows get the same result. Different texts with the
    same smallest id are treated as matches. Other columns are ignored, and empty input yields empty
    output.
    """
    assignments = _assign_components(
        docs, threshold, shingle_words, false_negative_rate
    )
    return assignments.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicated and with all columns."""
    return select_retained_docs(
        docs,
        _assign_components(docs, threshold, shingle_words, false_negative_rate).filter(
            "kept"
        ),
    )
