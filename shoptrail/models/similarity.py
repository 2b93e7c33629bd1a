"""Item-to-item similarity for finding substitute products, based only on browsing behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, explode, lit, sqrt

from shoptrail.functions.predicates import has, is_event
from shoptrail.operators.browsing import build_browse_edges
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.shaping import rows_of
from shoptrail.workspace import materialize

MIN_VIEWERS = 5
# Shrinkage damps chance co-occurrences: a pair seen in this many sessions has its score halved.
SHRINKAGE_SESSIONS = 3


def find_similar_products(
    events: DataFrame, k: int = 5, min_viewers: int = MIN_VIEWERS
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each product with at least ``min_viewers`` viewers.

    Similarity counts the sessions that view two products consecutively, normalised by their
    distinct viewer counts. This generates at most one pair per view, even for very active users.
    Products with too few neighbours are padded with the most viewed products, at similarity 0.
    """
    views = events.filter(is_event("view") & has("user_id", "product_id"))
    viewer_counts = views.groupBy("product_id").agg(
        count_distinct("user_id").alias("viewers")
    )
    eligible = materialize(
        viewer_counts.filter(col("viewers") >= min_viewers), "eligible-products"
    )
    most_viewed = eligible.orderBy(desc("viewers"), "product_id").take(k + 1)
    fallback_ids = lit([row.product_id for row in most_viewed]).cast("array<long>")

    source, target = col("source"), col("target")
    symmetric_pairs = rows_of(
        {"product_id": source, "similar_product_id": target},
        {"product_id": target, "similar_product_id": source},
    )
    pairs = (
        build_browse_edges(views)
        .select(symmetric_pairs, "sessions")
        .union(eligible.select("product_id", explode(fallback_ids), lit(0)))
        .filter(col("product_id") != col("similar_product_id"))
        .groupBy("product_id", "similar_product_id")
        .agg(F.sum("sessions").alias("sessions"))
    )
    neighbour_viewers = eligible.toDF("similar_product_id", "other_viewers")
    sessions = col("sessions")
    cosine = sessions / sqrt("viewers") / sqrt("other_viewers")
    pairs = join_lookup(pairs, eligible, ["product_id"])
    pairs = join_lookup(pairs, neighbour_viewers, ["similar_product_id"])
    scored = pairs.withColumn(
        "similarity", cosine * sessions / (sessions + SHRINKAGE_SESSIONS)
    )
    sort_order = [desc("similarity"), desc("other_viewers"), "similar_product_id"]
    nearest = top_per_group(scored, ["product_id"], sort_order, k)
    return nearest.select("product_id", "rank", "similar_product_id", "similarity")
