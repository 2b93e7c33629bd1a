"""Purchase queries: sales, carts and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import baskets, catalogue, commerce, pairing
from shoptrail.plans import analyses
from shoptrail.sources.tables import read_clean_actions, read_clean_events


def daily_shop_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic, sales and users, including new users and rolling 7-day reach."""
    return commerce.daily_shop_metrics(read_clean_events(spark, data_dir))


def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at the view, cart and purchase funnel stages per category."""
    return commerce.category_purchase_funnel(read_clean_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that users added to the cart but did not purchase within a day."""
    return commerce.abandoned_carts(read_clean_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's constant-price intervals with their view, cart and purchase counts."""
    return catalogue.product_price_history(read_clean_events(spark, data_dir))


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, buyers, share and top brand for each node of the category hierarchy."""
    return catalogue.category_tree_sales(read_clean_events(spark, data_dir))


def purchase_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct categories purchased per user, for users with at least two."""
    return baskets.build_purchase_baskets(read_clean_events(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category itemsets with at least 1% support."""
    return baskets.frequent_itemsets(purchase_baskets(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category association rules with at least 1% support and 30% confidence."""
    return baskets.association_rules(purchase_baskets(spark, data_dir))


def flatten_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format rule antecedents and consequents as strings for tools without array support."""
    return baskets.flatten_rules(association_rules(spark, data_dir))


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 association rules with at least 1% support and 30% confidence."""
    return analyses.association_job(read_clean_events(spark, data_dir))


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three categories per buyer using the association rules."""
    all_baskets = baskets.build_purchase_baskets(
        read_clean_events(spark, data_dir), min_items=1
    )
    return baskets.recommend_from_rules(all_baskets, association_rules(spark, data_dir))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return pairing.products_ordered_together(read_clean_actions(spark, data_dir))
