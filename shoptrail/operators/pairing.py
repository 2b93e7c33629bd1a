"""Pair generation and product co-occurrence analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.predicates import has
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.shaping import count_copies, repartition_by_keys
from shoptrail.workspace import materialize

MAX_SMALL_ORDER_ITEMS = 32
TILE_SIZE = 256


def generate_tiled_pairs(
    df: DataFrame, group_cols: Sequence[str], key: str, bands: Column
) -> DataFrame:
    """Generate all row pairs per group, with columns suffixed ``_a`` and ``_b`` in key order.

    Use this when the output itself consists of pairs. Each group is hashed into ``bands`` bands,
    and each pair of bands forms a tile joined by one task, so the work per task does not grow with
    the group size.
    """
    band = pmod(xxhash64(key), bands)
    all_bands = explode(sequence(lit(0).cast("long"), bands - 1))
    tile_keys = [*group_cols, "_row", "_column"]

    def build_join_side(
        suffix: str, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        value_cols = (
            col(name).alias(name + suffix)
            for name in df.columns
            if name not in group_cols
        )
        return repartition_by_keys(
            df.select(
                *group_cols,
                tile_row.alias("_row"),
                tile_column.alias("_column"),
                *value_cols,
            ),
            *tile_keys,
        )

    pairs = build_join_side("_a", band, all_bands).join(
        build_join_side("_b", all_bands, band), tile_keys
    )
    return pairs.filter(col(f"{key}_a") < col(f"{key}_b")).drop("_row", "_column")


def _generate_small_order_pairs(orders: DataFrame) -> DataFrame:
    remaining_items = F.slice("items", col("place") + 2, size("items"))
    return orders.select("*", posexplode("items").alias("place", "product_a")).select(
        "product_a", explode(remaining_items).alias("product_b"), "copies"
    )


def _deduplicate_orders(actions: DataFrame) -> DataFrame:
    """Return distinct ``items`` sets with a ``copies`` count and a size-ordered ``order`` id."""
    items = sort_array(array_distinct("order_product_ids")).alias("items")
    order_id = struct(
        size("items").alias("size"), monotonically_increasing_id().alias("serial")
    )
    order_counts = count_copies(
        actions.filter(size("order_product_ids") > 0).select(items)
    )
    return materialize(order_counts.withColumn("order", order_id), "orders")


def _generate_large_order_pairs(
    order_items: DataFrame, product_stats: DataFrame
) -> DataFrame:
    is_retained = ~col("order").eqNullSafe(col("sits_out"))
    retained_items = (
        join_lookup(order_items, product_stats, ["product"])
        .filter(is_retained)
        .select(*order_items.columns)
    )
    bands = ceil(col("order.size") / TILE_SIZE)
    return generate_tiled_pairs(
        retained_items, ["order", "copies"], "product", bands
    ).drop("order")


def _add_pruned_order_counts(
    pairs: DataFrame, large_order_items: DataFrame
) -> DataFrame:
    """Count the smaller of the orders a pair's products were pruned from, if it contains both."""
    a_order_is_smaller = col("sits_out_a") <= col("sits_out_b")
    keyed_pairs = pairs.withColumns(
        {
            "order": when(
                has("sits_out_a", "sits_out_b"), least("sits_out_a", "sits_out_b")
            ),
            "product": when(a_order_is_smaller, col("product_b")).otherwise(
                col("product_a")
            ),
        }
    )
    joined = join_lookup(keyed_pairs, large_order_items, ["order", "product"], "left")
    return joined.withColumn(
        "pair_orders", col("pair_orders") + coalesce("copies", lit(0))
    )


def products_ordered_together(
    actions: DataFrame, max_small_order_items: int = MAX_SMALL_ORDER_ITEMS
) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift.

    Identical orders are processed once, and a small order yields a bounded number of pairs. Large
    orders are pruned by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): each product is
    removed from the largest non-duplicated order containing it (``sits_out``), so a bulk order only
    pairs products that also appear in an even larger order. A pair loses at most one shared order
    this way, the smaller of the two its products were pruned from. The pair is therefore still
    generated, and a lookup restores its exact count.
    """
    orders = _deduplicate_orders(actions)
    is_large = col("order.size") > max_small_order_items
    order_items = orders.select("order", "copies", explode("items").alias("product"))
    product_stats = order_items.groupBy("product").agg(
        F.sum("copies").alias("orders"),
        F.max(when(is_large & (col("copies") == 1), col("order"))).alias("sits_out"),
    )
    product_stats = materialize(
        product_stats.filter(col("orders") > 1), "reordered-products"
    )
    pairs = (
        _generate_small_order_pairs(orders.filter(~is_large))
        .unionByName(
            _generate_large_order_pairs(order_items.filter(is_large), product_stats)
        )
        .groupBy("product_a", "product_b")
        .agg(F.sum("copies").alias("pair_orders"))
    )
    for suffix in ("_a", "_b"):
        suffixed_stats = product_stats.withColumnsRenamed(
            {name: name + suffix for name in product_stats.columns}
        )
        pairs = join_lookup(pairs, suffixed_stats, [f"product{suffix}"])
    total_orders = orders.agg(F.sum("copies")).scalar()
    lift = col("pair_orders") / col("orders_a") * total_orders / col("orders_b")
    return (
        _add_pruned_order_counts(pairs, order_items.filter(is_large))
        .filter(col("pair_orders") > 1)
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )
