"""Tests for graph algorithms against dense linear algebra solutions and known topologies."""

import itertools
import random
from unittest import mock

import numpy as np
import pytest

from shoptrail import schemas
from shoptrail.operators import absorption, browsing, combining, linking, page_value
from shoptrail.queries import navigation
from tests.support import make_actions_df, timestamp_at, make_df, rows, sql_rows

BROWSE_EDGES_SQL = """
SELECT before, product_id, count(DISTINCT user_session)
FROM (
    SELECT
        *, lag(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) before
    FROM {{clean_events}}
    WHERE event_type = 'view' AND COLUMNS(['user_session', 'product_id', 'event_time']) IS NOT NULL
)
WHERE before <> product_id
GROUP BY ALL
"""

TRANSITIONS_UNTIL_PAYMENT_SQL = """
SELECT page_id, pays, lead(page_id) OVER in_order
FROM (SELECT *, len(pay_product_ids) > 0 AS pays FROM {{clean_actions}})
WHERE session_id IS NOT NULL AND page_id IS NOT NULL
WINDOW in_order AS (
    PARTITION BY session_id ORDER BY action_time NULLS FIRST, page_id, pays
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY NOT coalesce(bool_or(pays) OVER in_order, FALSE)
"""


def exact_page_rank(edges: list[tuple]) -> dict[int, float]:
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(node_index, scores, strict=True))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_browse_rank_matches_exact_page_rank_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = dict(rows(navigation.product_browse_rank(spark, data_dir)))
    assert scores == pytest.approx(
        exact_page_rank(sql_rows(data_dir, BROWSE_EDGES_SQL)), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_with_cycle_dangling_nodes_and_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(combining, "BROADCAST_ROWS", 0)
    edges = [(0, 1, 1), (1, 0, 1), (2, 0, 5), *((2, leaf, 1) for leaf in range(3, 20))]
    records = ({"source": a, "target": b, "weight": w} for a, b, w in edges)
    graph = make_df(spark, records, "source long, target long, weight long")
    scores = browsing.page_rank(graph, "weight")
    assert dict(rows(scores)) == pytest.approx(exact_page_rank(edges), rel=1e-3)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_payment_probability_is_mean_of_next_state_probabilities(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = rows(navigation.page_payment_probability(spark, data_dir))
    probabilities = {page: probability for page, _, probability in result} | {None: 0.0}
    outcomes_by_page = {}
    for page, is_payment, next_page in sql_rows(
        data_dir, TRANSITIONS_UNTIL_PAYMENT_SQL
    ):
        outcomes_by_page.setdefault(page, []).append(
            1.0 if is_payment else probabilities[next_page]
        )
    assert result == [
        (page, len(outcomes), pytest.approx(np.mean(outcomes), abs=1e-12))
        for page, outcomes in sorted(outcomes_by_page.items())
    ]


def test_path_ends_at_first_payment_and_dead_ends_have_zero_probability(spark):
    page_paths = {"a": [1, 2, 9], "b": [1, 3], "c": [1], "d": [2], "e": [4, 1, 2]}
    records = (
        {
            "session_id": session,
            "action_time": timestamp_at(second),
            "page_id": page,
            "pay_product_ids": ["x"] if (session, page) == ("a", 2) else [],
        }
        for session, pages in page_paths.items()
        for second, page in enumerate(pages)
    )
    result = page_value.page_payment_probability(make_actions_df(spark, records))
    one_sixth = pytest.approx(1 / 6)
    one_third = pytest.approx(1 / 3)
    assert rows(result) == [
        (1, 4, one_sixth),
        (2, 3, one_third),
        (3, 1, 0.0),
        (4, 1, one_sixth),
    ]


def make_edge_case_paths() -> dict[str, list[list[int]]]:
    """Return each scenario's sessions as lists of page IDs, where page 0 is the payment page."""
    rng = random.Random(1)
    visitor_paths = [
        rng.choices(range(1, 1001), k=8) + [0] * (n % 3 == 0) for n in range(1500)
    ]
    crawler_path = rng.choices(range(-300, 0), k=50_000)
    random_walk = itertools.accumulate(rng.choices([-1, 1], k=20_000), initial=5000)
    return {
        "a corridor of 1,001 pages": [
            list(range(1000, -1, -1)),
            [500],
            [2000, 2001, 2000],
        ],
        "a page seen 100,000 times": [
            [1] * 100_000 + [0],
            [1],
            *([n] for n in range(2, 1001)),
        ],
        "a long cycle of two pages": [[1, 2] * 20_000 + [0], [2, 3]],
        "leafing to and fro": [[*random_walk, 0], [5000]],
        "a crawler among visitors": [*visitor_paths, [*crawler_path, 0]],
    }


@pytest.mark.parametrize("shape", make_edge_case_paths())
def test_solver_iterations_are_bounded_regardless_of_path_length(
    spark, monkeypatch, shape
):
    page_paths = make_edge_case_paths()[shape]
    page_index = {
        page: n for n, page in enumerate(sorted(set(itertools.chain(*page_paths))))
    }
    visit_counts = np.bincount(
        [page_index[page] for page in itertools.chain(*page_paths)]
    )
    coefficients = np.diag(visit_counts.astype(float))
    for page, next_page in itertools.chain(*map(itertools.pairwise, page_paths)):
        coefficients[page_index[page], page_index[next_page]] -= 1
    expected = np.linalg.solve(
        coefficients, visit_counts * (np.array(list(page_index)) == 0)
    )

    records = (
        {"session_id": str(n), "action_time": timestamp_at(t), "page_id": page}
        | {"pay_product_ids": [] if page else ["x"]}
        for n, path in enumerate(page_paths)
        for t, (page, duplicates) in enumerate(itertools.groupby(path))
        for _ in duplicates
    )
    materialize_spy = mock.Mock(wraps=absorption.materialize)
    monkeypatch.setattr(absorption, "materialize", materialize_spy)
    result = page_value.page_payment_probability(make_actions_df(spark, records))
    actual = [probability for _, _, probability in rows(result)]
    assert actual == pytest.approx(expected, abs=1e-9)
    assert [probability == 0 for probability in actual] == list(expected == 0)
    assert materialize_spy.call_count < 50


def test_long_chain_and_shared_session_each_form_one_connected_component(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    user_sessions = [
        *(
            (user, f"link{n}")
            for n, pair in enumerate(itertools.pairwise(chain))
            for user in pair
        ),
        *((user, "kiosk") for user in range(1000, 1200)),
        (7, None),
        (8, None),
    ]
    events = make_df(
        spark,
        ({"user_id": u, "user_session": s} for u, s in user_sessions),
        schemas.EVENTS,
    )
    assert rows(linking.linked_users(events)) == [
        (7, 7, 1),
        (8, 8, 1),
        *((user, 100, 300) for user in range(100, 400)),
        *((user, 1000, 200) for user in range(1000, 1200)),
    ]
