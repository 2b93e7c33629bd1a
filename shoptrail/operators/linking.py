"""Connected components of user ids linked by shared sessions, such as households.

Each iteration is materialized to the shared directory to truncate the query plan, so losing an
executor requires recomputing at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, explode, lit

from shoptrail.functions.predicates import has
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.shaping import rows_of, union_all
from shoptrail.workspace import materialize


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from ``high`` to ``low``."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    large_star_edges = join_lookup(edges, min_neighbours, ["low"], "left")
    large_star_edges = large_star_edges.select(
        "high", coalesce("lowest", "low").alias("low")
    ).distinct()
    return (
        join_lookup(large_star_edges, _get_min_neighbours(large_star_edges), ["high"])
        .select(explode(array("high", "low")).alias("high"), col("lowest").alias("low"))
        .filter(col("high") != col("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.select(
        rows_of(
            {"node": col("high"), "down": True}, {"node": col("low"), "down": False}
        )
    )
    violates_star = (bool_or("down") & (count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(violates_star).filter("tangled").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) to its root (``low``), the smallest node in its component.

    The alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014) converges in few
    iterations even on long chains, and no step collects a node's full adjacency list.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_contract_stars(edges), "links")
    return edges


def linked_users(events: DataFrame) -> DataFrame:
    """Group users connected by shared sessions, using the smallest user id as the group id.

    Each user in a session is linked to the session's smallest user id, avoiding pairwise edges.
    """
    user_sessions = (
        events.filter(has("user_id")).select("user_id", "user_session").distinct()
    )
    user_sessions = materialize(user_sessions, "user-sessions")
    shared_sessions = (
        user_sessions.groupBy("user_session")
        .agg(F.min("user_id").alias("low"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = join_lookup(
        user_sessions, shared_sessions, ["user_session"]
    ).withColumnRenamed("user_id", "high")
    components = find_connected_components(
        edges.select("high", "low").filter(col("high") != col("low"))
    )
    members = components.select(
        col("high").alias("user_id"), col("low").alias("group_id")
    )
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    candidate_assignments = [
        user_sessions.select(
            "user_id", col("user_id").alias("group_id"), lit(1).alias("group_size")
        ),
        join_lookup(members, group_sizes, ["group_id"]),
        group_sizes.withColumn("user_id", col("group_id")),
    ]
    return (
        union_all(candidate_assignments)
        .groupBy("user_id")
        .agg(
            F.min("group_id").alias("group_id"), F.max("group_size").alias("group_size")
        )
    )
