"""The graph of consecutive product views, and PageRank over it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from shoptrail.functions.predicates import has, is_event
from shoptrail.operators.combining import join_with_size_hint, join_lookup
from shoptrail.operators.ordering import split_skewed_buckets, with_lag_lead
from shoptrail.operators.shaping import rows_of, drop_null_timestamps, union_all
from shoptrail.workspace import materialize

DAMPING = 0.85
# Iterations within one query plan shuffle the links at most once. The scores are then materialized
# to shared storage, which truncates the lineage and limits the cost of a lost executor to one pass.
STEPS_PER_PASS = 5


def build_browse_edges(events: DataFrame) -> DataFrame:
    """Count the distinct ``sessions`` in which ``target`` is viewed directly after ``source``."""
    session_key = ["user_session"]
    order_cols = ["event_time", "product_id"]
    views = drop_null_timestamps(
        events.filter(is_event("view") & has("user_session", "product_id")),
        "event_time",
    )
    views = split_skewed_buckets(
        views.select(*session_key, *order_cols), session_key, "event_time"
    )
    return (
        with_lag_lead(views, session_key, order_cols, source=("product_id", -1))
        .filter(col("source") != col("product_id"))
        .groupBy("source", col("product_id").alias("target"))
        .agg(count_distinct("user_session").alias("sessions"))
    )


def _normalize_edges(edges: DataFrame, weight_col: str) -> DataFrame:
    """Compute the ``share`` of each ``node``'s outgoing weight that goes to each ``target``.

    Every node also gets a zero-weight self-loop, the only edge on which ``dead_end`` is non-null.
    It keeps the node in each iteration's output and carries its previous score.
    """
    endpoints = rows_of(
        {"node": col("source"), "sent": col(weight_col)},
        {"node": col("target"), "sent": 0},
    )
    nodes = edges.select(endpoints).groupBy("node").agg(F.sum("sent").alias("sent"))
    normalized_edges = join_lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select("node", "target", (col(weight_col) / col("sent")).alias("share"))
    self_loops = nodes.select(
        "node",
        col("node").alias("target"),
        lit(0.0).alias("share"),
        (col("sent") == 0).alias("dead_end"),
    )
    return union_all([normalized_edges, self_loops])


def _step(scored_links: DataFrame, base_score: float, damping: float) -> DataFrame:
    return scored_links.groupBy(col("target").alias("node")).agg(
        F.max("dead_end").alias("dead_end"),
        (base_score + damping * F.sum(col("score") * col("share"))).alias("score"),
        F.max(when(has("dead_end"), col("score"))).alias("before"),
    )


def page_rank(
    edges: DataFrame, weight_col: str, damping: float = DAMPING, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node`` to within a relative ``tolerance``.

    Each iteration gives every node the same base score plus its damped share of its predecessors'
    scores. The fixed point is proportional to PageRank for any base score, so the base only needs
    updating for the dangling nodes' mass once per pass. When no score changes by more than a
    fraction of the base in one iteration, that fraction bounds every score's relative error.
    """
    # Partitioning links by target lets most of each iteration's aggregation happen map-side.
    links = _normalize_edges(materialize(edges, "edges"), weight_col).hint(
        "rebalance", "target"
    )
    links = materialize(links, "links")
    scores = links.filter(has("dead_end")).withColumns(
        {"score": lit(1.0), "before": lit(0.0)}
    )
    base_score = 0.0
    while True:
        node_count, total_score, dangling_mass, max_delta = scores.agg(
            count("*"),
            F.sum("score"),
            F.sum(col("score") * col("dead_end").cast("int")),
            F.max(F.abs(col("score") - col("before"))),
        ).first()
        # The total has the same relative error bound, so dividing by it can double the error.
        if node_count == 0 or max_delta <= base_score * tolerance / (2 + tolerance):
            return scores.select(
                "node", (col("score") / lit(total_score)).alias("score")
            )
        base_score = (
            (1 - damping) * total_score + damping * dangling_mass
        ) / node_count
        for _ in range(STEPS_PER_PASS):
            scored_links = join_with_size_hint(
                links, scores.select("node", "score"), node_count, ["node"]
            )
            scores = _step(scored_links, base_score, damping)
        scores = materialize(scores, "scores")


def product_browse_rank(events: DataFrame) -> DataFrame:
    """Score products by PageRank over consecutive views. The scores sum to 1."""
    return page_rank(build_browse_edges(events), "sessions").withColumnRenamed(
        "node", "product_id"
    )
