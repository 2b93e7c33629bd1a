"""Category and product popularity by clicks, orders and payments.

Rows and list items are not deduplicated: every occurrence is counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    posexplode,
    posexplode_outer,
    size,
)

from shoptrail import schemas
from shoptrail.functions.predicates import has
from shoptrail.operators.ranking import rank_all, top_per_group
from shoptrail.operators.shaping import rows_of

TOP_K = 10
COUNTS = tuple(schemas.POPULARITY.names)


def explode_ids(actions: DataFrame, *columns: str) -> DataFrame:
    """Explode id lists (all four by default) into one row per item, with its 1-based position."""

    def build_fields(column: str) -> dict[str, object]:
        action_type, id_type, _ = column.split("_")
        return {"kind": action_type, "id_type": id_type, "items": col(column)}

    action_cols = ("user_id", "session_id", "action_time")
    return (
        actions.select(
            *action_cols,
            rows_of(*map(build_fields, columns or schemas.ID_LIST_COLUMNS)),
        )
        .select(
            *action_cols,
            "kind",
            "id_type",
            posexplode("items").alias("position", "item"),
        )
        .withColumn("position", col("position") + 1)
    )


def _count_category_occurrences(
    actions: DataFrame, category: Column, count_col: str
) -> DataFrame:
    categories = actions.select(category.alias("category_id")).filter(
        has("category_id")
    )
    return categories.groupBy("category_id").agg(count("*").alias(count_col))


def count_category_clicks(actions: DataFrame) -> DataFrame:
    """Count the clicks on each category."""
    return _count_category_occurrences(actions, col("click_category_id"), "click_count")


def count_category_orders(actions: DataFrame) -> DataFrame:
    """Count the occurrences of each category in orders."""
    return _count_category_occurrences(
        actions, explode_outer("order_category_ids"), "order_count"
    )


def count_category_payments(actions: DataFrame) -> DataFrame:
    """Count the occurrences of each category in payments."""
    return _count_category_occurrences(
        actions, explode_outer("pay_category_ids"), "pay_count"
    )


def _aggregate_popularity_counts(
    actions: DataFrame, entity: str, by: Sequence[str]
) -> DataFrame:
    """Count clicks, orders and payments per category or product in one scan and one shuffle.

    The clicked id and the order and payment lists are concatenated, and an item's position in the
    array identifies its action type.
    """
    id_col = f"{entity}_id"
    ordered_ids = col(f"order_{entity}_ids")
    clicked_ids = array(col(f"click_{entity}_id").cast("string"))
    all_ids = concat(clicked_ids, ordered_ids, f"pay_{entity}_ids")
    position = col("place")
    num_ordered = col("orders")
    return (
        actions.select(
            *by, size(ordered_ids).alias("orders"), all_ids.alias("mentioned")
        )
        .select(*by, "orders", posexplode_outer("mentioned").alias("place", id_col))
        .filter(has(id_col))
        .groupBy(*by, id_col)
        .agg(
            count_if(position == 0).alias("click_count"),
            count_if(position.between(1, num_ordered)).alias("order_count"),
            count_if(position > num_ordered).alias("pay_count"),
        )
    )


def _popularity_sort_order(id_col: str) -> list[Column]:
    return [*map(desc, COUNTS), asc(id_col)]


def category_counts(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks, orders and payments per category with any activity; missing counts are 0."""
    return _aggregate_popularity_counts(actions, "category", by)


def roll_up_category_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up finer-grained category counts to the ``by`` columns."""
    return counts.groupBy(*by, "category_id").agg(
        *(F.sum(name).alias(name) for name in COUNTS)
    )


def top_categories(
    counts: DataFrame, k: int = TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` categories by clicks, orders, payments, then id as a string."""
    ranked = top_per_group(counts, by, _popularity_sort_order("category_id"), k)
    return ranked.select(*by, *schemas.CATEGORY_RANKING.names)


def rank_categories(counts: DataFrame) -> DataFrame:
    """Compute the ``overall_rank`` of every category, in the order of :func:`top_categories`."""
    ranked = rank_all(counts, (), _popularity_sort_order("category_id"))
    return ranked.select("category_id", col("rank").cast("int").alias("overall_rank"))


def top_sessions_per_category(
    actions: DataFrame, categories: int = TOP_K, sessions: int = TOP_K
) -> DataFrame:
    """Return the sessions with the most clicks on each of the most popular categories."""
    popular_categories = top_categories(category_counts(actions), categories).select(
        "category_id", col("rank").alias("category_rank")
    )
    clicks = (
        actions.select(col("click_category_id").alias("category_id"), "session_id")
        .filter(has("session_id"))
        .join(broadcast(popular_categories), "category_id")
        .groupBy("category_id", "category_rank", "session_id")
        .agg(count("*").alias("click_count"))
    )
    sort_order = [desc("click_count"), "session_id"]
    return top_per_group(
        clicks, ["category_id"], sort_order, sessions, "session_rank"
    ).select(
        "category_id", "category_rank", "session_id", "session_rank", "click_count"
    )


def city_top_products(actions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each city's top ``k`` products by clicks, orders, payments, then id as a string."""
    counts = _aggregate_popularity_counts(
        actions.filter(has("city_id")), "product", ["city_id"]
    )
    ranked = top_per_group(counts, ["city_id"], _popularity_sort_order("product_id"), k)
    return ranked.select("city_id", "product_id", "rank", *COUNTS)
