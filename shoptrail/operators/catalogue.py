"""Catalogue analytics from the event log: price history and sales by category hierarchy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    size,
    split,
    struct,
    try_divide,
)

from shoptrail.functions.predicates import has, is_event
from shoptrail.functions.times import DAY_SECONDS, time_bucket
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.profiles import purchase_total
from shoptrail.operators.shaping import drop_null_timestamps
from shoptrail.workspace import materialize

_COUNT_EVENT_TYPES = {"views": "view", "carts": "cart", "purchases": "purchase"}


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _merge_equal_prices(periods: DataFrame, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("product_id", *partition_cols).orderBy("valid_from")
    price_changed = ~col("price").eqNullSafe(lag("price").over(window))
    return (
        periods.withColumn("changes", price_changed)
        .withColumn("period", count_if("changes").over(window))
        .groupBy("product_id", *partition_cols, "period", "price")
        .agg(F.min("valid_from").alias("valid_from"), *_sums(*_COUNT_EVENT_TYPES))
    )


def product_price_history(events: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history, with views, carts and purchases per period.

    Only events with a product, a timestamp and a positive price are included. The highest price in
    each second is used, and a period lasts until the price changes; the latest period has a null
    ``valid_to``. Periods are computed per day and then merged, so that a popular product's
    per-second rows do not all end up in one task.
    """
    priced_events = drop_null_timestamps(
        events.filter(has("product_id") & (col("price") > 0)), "event_time"
    )
    prices_per_second = priced_events.groupBy(
        "product_id", col("event_time").alias("valid_from")
    ).agg(
        F.max("price").alias("price"),
        *(
            count_if(is_event(event_type)).alias(name)
            for name, event_type in _COUNT_EVENT_TYPES.items()
        ),
    )
    prices_with_day = prices_per_second.withColumn(
        "day", time_bucket("valid_from", DAY_SECONDS)
    )
    window = Window.partitionBy("product_id").orderBy("valid_from")
    return _merge_equal_prices(_merge_equal_prices(prices_with_day, "day")).select(
        "product_id",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        "price",
        lag("price").over(window).alias("previous_price"),
        *_COUNT_EVENT_TYPES,
    )


def _category_prefix(category_col: str, depth: Column) -> Column:
    return call_function("substring_index", col(category_col), lit("."), depth)


def _explode_category_ancestors(df: DataFrame, top: int = 1) -> DataFrame:
    """Explode each row into its category and ancestors (``branch``); ``depth`` 0 is the root."""
    depths = sequence(lit(top), size(split("category", r"\.")))
    df = df.withColumn("depth", explode(depths))
    return df.withColumn("branch", _category_prefix("category", col("depth")))


def category_tree_sales(events: DataFrame) -> DataFrame:
    """Roll up purchases, buyers and revenue to every branch of the dot-separated category tree.

    ``revenue_share`` is relative to the parent branch, and null if the parent has no revenue.
    ``top_brand`` is the brand with the most revenue in the branch, with ties broken by name.
    """
    branch_key = ["branch", "depth"]
    sales = (
        events.filter(is_event("purchase"))
        .groupBy("category", "brand", "user_id")
        .agg(count("*").alias("purchases"), purchase_total().alias("revenue"))
    )
    sales = materialize(sales, "sales")
    buyers = count_distinct("user_id").alias("buyers")
    branches = (
        _explode_category_ancestors(sales, top=0)
        .groupBy(*branch_key)
        .agg(*_sums("purchases", "revenue"), buyers)
    )
    branches = materialize(
        branches.withColumn("revenue", col("revenue").cast("double")), "tree"
    )
    top_brands = (
        _explode_category_ancestors(sales.filter(has("brand")))
        .groupBy(*branch_key, "brand")
        .agg(*_sums("revenue"))
        .groupBy(*branch_key)
        .agg(F.min(struct(-col("revenue"), "brand"))["brand"].alias("top_brand"))
    )
    parents = branches.select(*branch_key, "revenue").toDF(
        "parent", "parent_depth", "parent_revenue"
    )
    parent_depth = col("depth") - 1
    return (
        branches.withColumns(
            {
                "parent": _category_prefix("branch", parent_depth),
                "parent_depth": parent_depth,
            }
        )
        .transform(join_lookup, parents, ["parent", "parent_depth"])
        .join(top_brands, branch_key, "left")
        .withColumn("revenue_share", try_divide("revenue", "parent_revenue"))
        .select(
            *branch_key, "purchases", "buyers", "revenue", "revenue_share", "top_brand"
        )
    )
