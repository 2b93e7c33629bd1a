"""Page value, measured as the probability that a visitor on a page eventually pays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct

from shoptrail.functions.predicates import has
from shoptrail.operators.absorption import TOLERANCE, compute_win_probabilities
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.ordering import with_lag_lead
from shoptrail.operators.paths import (
    NEXT_PAGE,
    SESSION,
    VISIT_ORDER,
    extract_page_visits,
)
from shoptrail.operators.shaping import count_copies, rows_of, union_all
from shoptrail.workspace import materialize


def _count_transitions_until_payment(actions: DataFrame) -> DataFrame:
    """Count ``visits`` from ``page_id`` to ``next_page``, which is null for a payment or exit."""
    is_payment = size("pay_product_ids") > 0
    sort_key = struct(*VISIT_ORDER)
    paid_at = F.min(sort_key).alias("paid_at")
    first_payments = (
        extract_page_visits(actions.filter(is_payment)).groupBy(*SESSION).agg(paid_at)
    )
    visit_counts = count_copies(extract_page_visits(actions.filter(~is_payment)))
    visits_before_payment = join_lookup(
        visit_counts, first_payments, SESSION, "left"
    ).filter(~has("paid_at") | (sort_key <= col("paid_at")))
    transitions = with_lag_lead(
        visits_before_payment.select(
            *visit_counts.columns, col("paid_at.page_id").alias("paid_page")
        ),
        SESSION,
        VISIT_ORDER,
        next_page=NEXT_PAGE,
    )
    transition_rows = rows_of(
        {"next_page": coalesce("next_page", "paid_page"), "visits": 1, "paid": 0},
        {"next_page": col("page_id"), "visits": col("copies") - 1, "paid": 0},
    )
    payment_visits = first_payments.select(
        "paid_at.page_id", lit(1).alias("visits"), lit(1).alias("paid")
    )
    return (
        union_all(
            [
                transitions.select("page_id", transition_rows).filter(
                    col("visits") > 0
                ),
                payment_visits,
            ]
        )
        .groupBy("page_id", "next_page")
        .agg(F.sum("visits").alias("visits"), F.sum("paid").alias("paid"))
    )


def page_payment_probability(
    actions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute the probability that a visitor on each page pays after any number of transitions.

    Sessions, truncated at their first payment, define an absorbing Markov chain whose transition
    counts come from the log. A page with no path to a payment has a probability of exactly 0.
    """
    transitions = materialize(_count_transitions_until_payment(actions), "page-moves")
    probabilities = compute_win_probabilities(
        transitions.toDF("state", "next", "weight", "wins"), tolerance
    )
    visit_counts = transitions.groupBy("page_id").agg(F.sum("visits").alias("visits"))
    return visit_counts.join(
        probabilities.toDF("page_id", "pay_probability"), "page_id"
    )
