"""Personalised recommendations of products that a user has not interacted with yet.

The model is a mixture: a user first picks a category by affinity, then a product by its popularity
in that category. The ranking within a category is the same for all users, so a user's top ``k`` are
among the first ``k`` unseen products of each of their categories and of the global ranking. Scoring
only those candidates gives the exact top ``k`` without cross joining users and products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    mode,
    when,
)

from shoptrail.functions.predicates import has, is_event
from shoptrail.models.holdout import TEST_DAYS, with_test_day
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.ranking import rank_all, top_per_group
from shoptrail.operators.shaping import repeat_rows
from shoptrail.workspace import materialize

# Implicit feedback weight of each event type.
EVENT_WEIGHTS = {"view": 1, "cart": 2, "purchase": 3}
# Weight of global popularity, on the same scale as a user's summed event weights.
GLOBAL_PRIOR = 20
# Sentinel category that contains every product. Real category names are never blank.
ALL_CATEGORIES = ""


def _rank_products_by_category(interactions: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) and ``share``, within its category and globally."""
    products = interactions.groupBy("product_id").agg(
        count("*").alias("users"),
        mode("category", deterministic=True).alias("category"),
    )
    category = explode(array("category", lit(ALL_CATEGORIES))).alias("shelf")
    category_products = materialize(
        products.select("product_id", "users", category), "products"
    )
    ranked = rank_all(
        category_products, ["shelf"], [desc("users"), "product_id"], "place"
    )
    totals = category_products.groupBy("shelf").agg(F.sum("users").alias("shelf_users"))
    share = (col("users") / col("shelf_users")).alias("share")
    return join_lookup(ranked, totals, ["shelf"]).select(
        "shelf", "place", "product_id", share
    )


def product_recommendations(
    events: DataFrame, k: int = 10, test_days: int = TEST_DAYS
) -> DataFrame:
    """Recommend the top ``k`` products for each user, trained on events before the test period.

    Pass ``test_days=0`` to train on the whole log.
    """
    event_weight = coalesce(
        *(
            when(is_event(event_type), weight)
            for event_type, weight in EVENT_WEIGHTS.items()
        )
    )
    valid_events = events.filter(
        is_event(*EVENT_WEIGHTS) & has("user_id", "product_id")
    )
    interactions = materialize(
        with_test_day(valid_events, "event_time", test_days)
        .filter(col("day") < 0)
        .groupBy("user_id", "product_id")
        .agg(
            F.max(event_weight).alias("interest"), F.max("category").alias("category")
        ),
        "met-products",
    )
    category_rankings = materialize(_rank_products_by_category(interactions), "shelves")
    affinity = when(col("shelf") == ALL_CATEGORIES, GLOBAL_PRIOR).otherwise(
        F.sum("interest")
    )
    affinities = (
        join_lookup(interactions, category_rankings, ["product_id"])
        .groupBy("user_id", "shelf")
        .agg(affinity.alias("taste"), count("*").alias("already_met"))
    )
    candidate_ranks = repeat_rows(affinities, col("already_met") + k).withColumnRenamed(
        "copy_no", "place"
    )
    candidates = join_lookup(
        candidate_ranks, category_rankings, ["shelf", "place"]
    ).select("user_id", "product_id", (col("taste") * col("share")).alias("score"))
    unseen_candidates = (
        candidates.unionByName(interactions.drop("category"), allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("interest").alias("interest"))
        .filter(~has("interest"))
    )
    recommendations = top_per_group(
        unseen_candidates, ["user_id"], [desc("score"), "product_id"], k
    )
    return recommendations.select("user_id", "rank", "product_id", "score")
