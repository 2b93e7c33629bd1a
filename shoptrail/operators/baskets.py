"""Market basket analysis of categories: baskets, frequent itemsets and association rules."""

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_remove,
    asc,
    col,
    collect_list,
    desc,
    explode,
    monotonically_increasing_id,
    raise_error,
    size,
    sort_array,
    substring,
    when,
)

from shoptrail import schemas
from shoptrail.functions.predicates import has, is_event
from shoptrail.functions.text import join_sorted
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.shaping import create_empty_df, get_shuffle_partitions
from shoptrail.workspace import materialize

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3
MIN_BASKETS = 10
TOP_RULES = 20
MAX_ITEMSETS = 5_000_000
MAX_ITEMSETS_SETTING = "spark.shoptrail.maxItemsets"
# Metrics are compared at this many decimals, so that floating-point noise cannot reorder rules.
COMPARISON_DECIMALS = 9

_ITEMSETS_SCHEMA = schemas.schema(
    items=schemas.TEXT_LIST,
    item_count=schemas.INT,
    freq=schemas.LONG,
    support=schemas.DOUBLE,
)


class TooManyItemsetsError(ValueError):
    """Raised when the minimum support yields more frequent itemsets than the configured limit."""


def build_purchase_baskets(events: DataFrame, min_items: int = 2) -> DataFrame:
    """Collect the sorted, distinct purchased categories of users with at least ``min_items``."""
    purchases = events.filter(is_event("purchase") & has("user_id")).select(
        "user_id", "category"
    )
    return (
        purchases.distinct()
        .groupBy("user_id")
        .agg(sort_array(collect_list("category")).alias("items"))
        .withColumn("item_count", size("items"))
        .filter(col("item_count") >= min_items)
    )


def materialize_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize the basket items so they can be mined at multiple support thresholds."""
    return materialize(baskets.select("items"), "baskets")


def mine_itemsets(
    baskets: DataFrame, min_support: float, min_baskets: int = 1, stored: bool = False
) -> tuple[DataFrame, int]:
    """Mine frequent itemsets with parallel FP-Growth and return them with the basket count.

    With fewer than ``min_baskets`` baskets, mining is skipped and no itemsets are returned. Mining
    scans the baskets several times, so they are materialized first unless already ``stored``.

    At a very low support, a single basket of n items makes 2**n itemsets frequent. To prevent a
    runaway job, :class:`TooManyItemsetsError` is raised once the itemset count exceeds
    ``spark.shoptrail.maxItemsets``. Results are never truncated.
    """
    spark = baskets.sparkSession
    baskets = baskets.select("items") if stored else materialize_baskets(baskets)
    basket_count = baskets.count()
    if basket_count < max(min_baskets, 1):
        return create_empty_df(spark, _ITEMSETS_SCHEMA), basket_count
    max_itemsets = int(spark.conf.get(MAX_ITEMSETS_SETTING, str(MAX_ITEMSETS)))
    limit_error = TooManyItemsetsError(
        f"more than {max_itemsets} itemsets have a support of {min_support}; "
        f"raise the support or {MAX_ITEMSETS_SETTING}"
    )
    partition_row_index = monotonically_increasing_id() % 2**33
    guarded_freq = when(partition_row_index < max_itemsets, col("freq")).otherwise(
        raise_error(str(limit_error))
    )
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(spark)
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").alias("items"),
        size("items").alias("item_count"),
        guarded_freq.alias("freq"),
        (col("freq") / basket_count).alias("support"),
    )
    try:
        itemsets = materialize(itemsets, "itemsets")
    except Exception as error:
        if str(limit_error) in str(error):
            raise limit_error from None
        raise
    if itemsets.count() > max_itemsets:
        raise limit_error
    return itemsets, basket_count


def frequent_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return all category itemsets, of any size, with a support of at least ``min_support``."""
    return mine_itemsets(baskets, min_support)[0]


def generate_rules(itemsets: DataFrame) -> DataFrame:
    """Generate all single-consequent association rules from the frequent itemsets."""
    antecedents = itemsets.select(
        col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    consequents = itemsets.filter(col("item_count") == 1).select(
        col("items")[0].alias("consequent"), col("support").alias("consequent_support")
    )
    rules = (
        itemsets.filter(col("item_count") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .transform(join_lookup, antecedents, ["antecedent"])
        .transform(join_lookup, consequents, ["consequent"])
    )
    confidence = col("freq") / col("antecedent_freq")
    return rules.select(
        "antecedent",
        "consequent",
        "freq",
        "support",
        confidence.alias("confidence"),
        (confidence / col("consequent_support")).alias("lift"),
    )


def association_rules(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return the single-consequent rules that meet the support and confidence thresholds.

    The result is empty if there are fewer than ``min_baskets`` baskets.
    """
    itemsets, _ = mine_itemsets(baskets, min_support, min_baskets)
    return (
        generate_rules(itemsets)
        .filter(col("confidence") >= min_confidence)
        .drop("freq")
    )


def flatten_rules(rules: DataFrame, max_chars: int | None = None) -> DataFrame:
    """Format antecedents as comma-separated strings; ``max_chars`` truncates both rule sides."""
    columns = {"antecedent": join_sorted("antecedent"), "consequent": col("consequent")}
    if max_chars is not None:
        columns = {
            name: substring(text, 1, max_chars) for name, text in columns.items()
        }
    return rules.withColumns(columns)


def rule_sort_order() -> list[Column]:
    """Return the sort keys for rules: confidence, lift, antecedent, consequent, then support."""
    metrics = (
        F.round(name, COMPARISON_DECIMALS).desc() for name in ("confidence", "lift")
    )
    return [*metrics, asc("antecedent"), asc("consequent"), desc("support")]


def top_rules(
    rules: DataFrame, k: int = TOP_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rules per group, ranked from 1."""
    return top_per_group(rules, by, rule_sort_order(), k).select(
        *by, "rank", "antecedent", "consequent", "support", "confidence", "lift"
    )


def recommend_from_rules(baskets: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """Recommend up to ``k`` unpurchased categories per basket, ranked by highest rule confidence.

    The first antecedent item is the join key, so a rule is only checked against baskets that
    contain that item.
    """
    keyed_rules = materialize(rules.withColumn("item", col("antecedent")[0]), "rules")
    contains_antecedent = size(array_except("antecedent", "items")) == 0
    candidates = (
        join_lookup(baskets.withColumn("item", explode("items")), keyed_rules, ["item"])
        .filter(contains_antecedent & ~array_contains("items", col("consequent")))
        .groupBy("user_id", col("consequent").alias("category"))
        .agg(F.max("confidence").alias("confidence"))
    )
    sort_order = [F.round("confidence", COMPARISON_DECIMALS).desc(), "category"]
    ranked = top_per_group(candidates, ["user_id"], sort_order, k)
    return ranked.select("user_id", "category", "rank", "confidence")
