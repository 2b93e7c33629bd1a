"""Next-page prediction with a first-order Markov model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.predicates import has
from shoptrail.models.holdout import TEST_DAYS, with_test_day
from shoptrail.operators.combining import join_lookup
from shoptrail.operators.ordering import with_lag_lead
from shoptrail.operators.paths import (
    PREVIOUS_PAGE,
    SESSION,
    VISIT_ORDER,
    extract_page_visits,
)
from shoptrail.operators.ranking import top_per_group
from shoptrail.operators.shaping import count_copies
from shoptrail.workspace import materialize

TOP_K = 3


def _get_top_pages(counts: DataFrame, by: list[str], k: int) -> DataFrame:
    ranked = top_per_group(counts, by, [desc("weight"), "page_id"], k)
    pages = sort_array(collect_list(struct("rank", "page_id")))["page_id"]
    return ranked.groupBy(*by).agg(pages.alias("pages"))


def compute_transition_weights(visits: DataFrame) -> DataFrame:
    """Compute the ``weight`` of each transition from ``prev_page`` to ``page_id``.

    A null ``prev_page`` marks the start of a session. Weights count distinct sessions, so a kiosk
    or crawler that repeats a transition contributes no more than any other session.
    """
    transitions = with_lag_lead(visits, SESSION, VISIT_ORDER, prev_page=PREVIOUS_PAGE)
    return transitions.groupBy("prev_page", "page_id").agg(
        count_distinct("session_id").alias("weight")
    )


def _get_last_transitions(visits: DataFrame) -> DataFrame:
    """Return the last page and its previous page for each session with at least two rows."""
    transitions = with_lag_lead(
        count_copies(visits), SESSION, VISIT_ORDER, prev_page=PREVIOUS_PAGE
    )
    prev_page = when(col("copies") > 1, col("page_id")).otherwise(col("prev_page"))
    last = F.max(struct(*VISIT_ORDER, prev_page.alias("prev_page"))).alias("last")
    return (
        transitions.groupBy(*SESSION)
        .agg(last)
        .select(*SESSION, "last.*")
        .filter(has("prev_page"))
    )


def next_page_model(
    actions: DataFrame, k: int = TOP_K, test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict the last page from the previous page for each session starting in the test period.

    If a page has fewer than ``k`` known successors, ``guesses`` is padded with the most popular
    pages.
    """
    visits = with_test_day(extract_page_visits(actions), "action_time", test_days)
    train_visits = visits.filter(col("day") < 0).drop("day")
    last_transitions = _get_last_transitions(visits.filter(col("day") >= 0).drop("day"))
    test_sessions = last_transitions.join(
        train_visits.select(*SESSION).distinct(), list(SESSION), "left_anti"
    )

    weights = materialize(compute_transition_weights(train_visits), "hop-votes")
    top_successors = _get_top_pages(weights, ["prev_page"], k)
    popular_pages = _get_top_pages(
        weights.groupBy("page_id").agg(F.sum("weight").alias("weight")), [], k
    )
    candidates = concat(coalesce("pages", array()), popular_pages.scalar())
    return join_lookup(test_sessions, top_successors, ["prev_page"], "left").select(
        *SESSION,
        col("page_id").alias("actual_page"),
        F.slice(array_distinct(candidates), 1, k).alias("guesses"),
    )
