"""Downsample or upsample the documents of each source to match target mixture weights.

Each source's target is met with whole epochs plus the documents whose hash is below a threshold.
The threshold comes from a histogram of word counts by hash prefix. Only the bucket containing the
target is refined on the next hash bits, until a single document remains. Documents are never
sorted, and only histogram buckets are shuffled, regardless of source size.

Thresholds increase with the budget, so a smaller budget's mix is a subset of a larger budget's.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.documents import (
    WORD,
    doc_id,
    text_hash,
    unique_column_name,
    text_or_empty,
)
from shoptrail.workspace import materialize

Weights = Column | Mapping[str | None, float]

HASH_BITS = 60
BUCKET_BITS = 10
MAX_EPOCHS = 3


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Assign weights by repeating ``cycle`` over the sources in code-point order, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in cycle])[source_index % len(cycle)]


def _weight_column(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        weights = coalesce(*cases, lit(0.0))
    return greatest(weights.cast("double"), lit(0.0))


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _sampling_hash(seed: int) -> Column:
    sampling_key = coalesce(doc_id(), text_hash())
    return shiftrightunsigned(xxhash64(lit(seed), sampling_key), 64 - HASH_BITS).alias(
        "hash"
    )


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size")
    return materialize(
        docs.select(doc_id(), _source(), size, _sampling_hash(seed)), "document-sizes"
    )


def _with_source_row(df: DataFrame, lookup: DataFrame, struct_col: str) -> DataFrame:
    """Null-safe join a materialized lookup table on source, nesting its rows in ``struct_col``."""
    nested_lookup = lookup.select(struct("*").alias(struct_col))
    return df.join(nested_lookup, _source().eqNullSafe(col(struct_col)["source"]))


def _allocate_budgets(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Allocate each budget by weight, redistributing any excess over a source's cap.

    This is water-filling: sources reach their caps in order of cap-to-weight ratio. The words per
    unit of weight left for the remaining sources rise while sources are capped, then fall.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    budget_window = Window.partitionBy("budget")
    saturation_order = struct(weight == 0, try_divide(cap, weight), "source")
    allocated_words = F.sum(cap).over(budget_window.orderBy(saturation_order)) - cap
    remaining_weight = F.sum(weight).over(
        budget_window.orderBy(saturation_order.desc())
    )
    remaining_words = (
        col("budget") * F.sum("source_size").over(budget_window) - allocated_words
    )
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _weight_column(weights))
        .withColumn(
            "budget", explode(lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn(
            "level", coalesce(try_divide(remaining_words, remaining_weight), lit(0.0))
        )
        .withColumn("target", least(cap, weight * F.max("level").over(budget_window)))
        .select("source", "budget", "source_size", "target")
    )


def _refine_boundary_buckets(
    doc_sizes: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Narrow each boundary ``bucket`` to the sub-bucket where cumulative words reach ``wanted``."""
    group_cols = ["source", "budget", "source_size", "target", "epochs"]
    histogram = (
        _with_source_row(doc_sizes, boundaries, "search")
        .filter(shiftright("hash", shift + BUCKET_BITS) == col("search.bucket"))
        .select(*(f"search.{name}" for name in (*group_cols, "wanted")), "size", "hash")
        .groupBy(*group_cols, "wanted", shiftright("hash", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
        )
    )
    bucket_window = Window.partitionBy("source", "budget").orderBy("bucket")
    preceding_words = F.sum("words").over(bucket_window) - col("words")
    return (
        histogram.withColumn("wanted", col("wanted") - preceding_words)
        .filter(col("wanted") <= col("words"))
        .withColumn("place", row_number().over(bucket_window))
        .filter(col("place") == 1)
        .drop("place")
    )


def _compute_thresholds(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    if not budgets or min(*budgets, max_epochs) < 0:
        raise ValueError(
            "give at least one budget; budgets and max_epochs cannot be negative"
        )
    target_words = F.round("target").cast("long")
    epoch_words = greatest("source_size", lit(1))
    boundaries = _allocate_budgets(doc_sizes, weights, budgets, max_epochs).withColumns(
        {
            "epochs": floor(target_words / epoch_words),
            "wanted": target_words % epoch_words,
            "bucket": lit(0),
        }
    )
    boundaries = materialize(boundaries, "mix-targets")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(
            _refine_boundary_buckets(doc_sizes, boundaries, shift), "mix-boundaries"
        )
        if boundaries.filter(col("low") < col("high")).isEmpty():
            break
    include_boundary_doc = (col("wanted") * 2 > col("words")).cast("long")
    return boundaries.withColumn("threshold", col("low") + include_boundary_doc)


def _copy_count(plan: Column, doc_hash: Column) -> Column:
    return (plan["epochs"] + (doc_hash < plan["threshold"]).cast("long")).cast("int")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the number of ``copies`` and sampled words (``taken``) per row and ``budget``.

    Sizes are word counts, and a budget is a multiple of the corpus size. ``weights`` maps sources
    to weights, or is an expression over ``source`` and ``source_size``. Missing or negative weights
    are treated as 0. Each ``target`` is capped at ``max_epochs`` times its ``source_size``.
    Documents are never split, so a source deviates from its target (rounded to whole words) by at
    most half a document.

    Null is a valid source, and null text has size 0. A source with no words contributes nothing.
    Rows with the same id, or with a null id and the same text, are sampled as one document. On a
    tie between overshooting and undershooting the target, the boundary document is excluded. Other
    columns are ignored, and empty input yields empty output. The result is deterministic for a
    given seed, regardless of row order or partitioning.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    copies = _copy_count(col("plan"), col("hash"))
    return _with_source_row(
        doc_sizes, _compute_thresholds(doc_sizes, weights, budgets, max_epochs), "plan"
    ).select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "plan.budget",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each row as many times as :func:`plan_mix` specifies, preserving all columns."""
    plan_col = unique_column_name(docs, "_plan")
    copy_col = unique_column_name(docs, "_copy")
    thresholds = _compute_thresholds(
        _compute_doc_sizes(docs, seed), weights, [budget], max_epochs
    )
    repeats = explode(
        array_repeat(lit(True), _copy_count(col(plan_col), _sampling_hash(seed)))
    )
    return (
        _with_source_row(docs, thresholds, plan_col)
        .withColumn(copy_col, repeats)
        .drop(plan_col, copy_col)
    )
