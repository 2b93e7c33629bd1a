"""Tests evaluating the models against a holdout period and simple baselines."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shoptrail import schemas
from shoptrail.models import anomalies, propensity, recommendations
from shoptrail.models.holdout import with_test_day
from shoptrail.queries import predictions
from shoptrail.sources.tables import read_clean_events
from tests.support import timestamp_at, make_df, rows, sql_rows

parametrize_data_dirs = pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])


def group_by_key(records) -> dict:
    groups = defaultdict(list)
    for key, *values in records:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def assert_ranked(entries: list[tuple], candidates: set, k: int) -> None:
    """Assert ``(rank, item, score)`` entries are up to ``k`` distinct candidates, best first."""
    scores = [score for _, _, score in entries]
    assert [rank for rank, _, _ in entries] == list(
        range(1, min(k, len(candidates)) + 1)
    )
    assert len({item for _, item, _ in entries} & candidates) == len(entries)
    assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_segments_are_compact_and_report_distance_to_centroid(spark, sample_dir):
    features = sorted(sql_rows(sample_dir, "FROM {{user_features}}"))
    log_features = np.log1p(np.array([row[1:7] for row in features], float).clip(0))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    result = rows(predictions.user_segments(spark, sample_dir))
    assert [row[:2] for row in result] == [(row[0], row[7]) for row in features]
    labels = np.array([row[2] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    distances = np.linalg.norm(scaled_features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(scaled_features)), labels]
    assert [row[3] for row in result] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.4 * (scaled_features**2).sum()


def test_propensity_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    labels_sql = """
        WITH known AS (
            SELECT *, event_time::DATE > max(event_time) OVER ()::DATE - 14 AS held_out
            FROM {{clean_events}} WHERE user_id IS NOT NULL AND event_time IS NOT NULL
        )
        SELECT user_id, count(*) FILTER (held_out AND event_type = 'purchase') > 0
        FROM known GROUP BY user_id HAVING NOT bool_and(held_out)
    """
    result = rows(predictions.purchase_propensity(spark, sample_dir))
    assert [(user, purchased) for user, _, purchased in result] == sorted(
        sql_rows(sample_dir, labels_sql)
    )
    probabilities = np.array([row[1] for row in result])
    purchased = np.array([row[2] for row in result])
    concordance = np.sign(probabilities[purchased, None] - probabilities[~purchased])
    assert (concordance.mean() + 1) / 2 >= 0.72
    assert 1 / 1.5 <= probabilities.mean() / purchased.mean() <= 1.5


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (propensity.purchase_propensity, ("user_id", "probability")),
        (recommendations.product_recommendations, ()),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward_dir, model, columns
):
    events = read_clean_events(spark, awkward_dir)
    altered_type = when(col("day") >= 0, "purchase").otherwise(col("event_type"))
    altered_events = (
        with_test_day(events, "event_time")
        .withColumn("event_type", altered_type)
        .drop("day")
    )
    assert rows(model(altered_events), *columns) == rows(model(events), *columns)


def get_interacted_products(data_dir: str) -> tuple[dict, dict]:
    interactions = sql_rows(
        data_dir,
        """
        SELECT DISTINCT event_time::DATE > max(event_time) OVER ()::DATE - 14, user_id, product_id
        FROM {{clean_events}}
        WHERE event_type IN ('view', 'cart', 'purchase')
            AND COLUMNS(['user_id', 'product_id', 'event_time']) IS NOT NULL
        """,
    )
    return group_by_key(row[1:] for row in interactions if not row[0]), group_by_key(
        row[1:] for row in interactions if row[0]
    )


@parametrize_data_dirs
def test_every_user_gets_ten_unseen_products_or_all_remaining(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training, _ = get_interacted_products(data_dir)
    catalogue = {product for products in training.values() for product in products}
    recs_by_user = group_by_key(
        rows(predictions.product_recommendations(spark, data_dir))
    )
    assert recs_by_user.keys() <= training.keys()
    for user, seen in training.items():
        assert_ranked(recs_by_user[user], catalogue - set(seen), 10)


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    training, holdout = get_interacted_products(sample_dir)
    user_counts = Counter(
        product for products in training.values() for product in products
    )
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    baseline = {
        user: [p for p in popular if p not in seen][:10]
        for user, seen in training.items()
    }
    recs_df = predictions.product_recommendations(spark, sample_dir)
    recs_by_user = group_by_key(rows(recs_df, "user_id", "product_id"))

    def count_hits(recs: dict) -> int:
        return sum(
            bool(set(products) & set(holdout[user])) for user, products in recs.items()
        )

    assert count_hits(recs_by_user) > 1.3 * count_hits(baseline)


@pytest.mark.parametrize(("folder", "gain"), [("sample_dir", 1.5), ("awkward_dir", 0)])
def test_next_page_predictions_beat_popularity_baseline(spark, request, folder, gain):
    data_dir = request.getfixturevalue(folder)
    visits_sql = """(
        SELECT *, action_time::DATE > max(action_time) OVER ()::DATE - 14 AS held_out
        FROM {{page_visits}} WHERE action_time IS NOT NULL
    )"""
    exit_pages_sql = f"""
        SELECT session_id, last(page_id ORDER BY action_time, page_id) FROM {visits_sql}
        GROUP BY session_id HAVING bool_and(held_out) AND count(*) > 1
    """
    popular_pages_sql = f"""
        SELECT page_id FROM {visits_sql} WHERE NOT held_out
        GROUP BY page_id ORDER BY count(*) DESC, page_id
    """
    pages = [page for (page,) in sql_rows(data_dir, popular_pages_sql)]
    result = rows(predictions.next_page_model(spark, data_dir))
    assert [row[:2] for row in result] == sorted(sql_rows(data_dir, exit_pages_sql))
    assert all(
        len(predicted) == len(set(predicted) & set(pages)) == 3
        for _, _, predicted in result
    )
    hits = sum(actual in predicted for _, actual, predicted in result)
    assert hits >= gain * sum(actual in pages[:3] for _, actual, _ in result)


@pytest.mark.parametrize(("folder", "gain"), [("sample_dir", 20), ("awkward_dir", 0)])
def test_similar_products_tend_to_share_a_category(spark, request, folder, gain):
    data_dir = request.getfixturevalue(folder)
    eligible_products_sql = """
        SELECT product_id, mode(category) FROM {{clean_events}}
        WHERE event_type = 'view' AND product_id IS NOT NULL
        GROUP BY product_id HAVING count(DISTINCT user_id) >= 5
    """
    categories = dict(sql_rows(data_dir, eligible_products_sql))
    result = rows(predictions.similar_products(spark, data_dir))
    neighbours = group_by_key(result)
    assert neighbours.keys() == categories.keys()
    for product, entries in neighbours.items():
        assert_ranked(entries, categories.keys() - {product}, 5)
    random_baseline = (
        sum(n * (n - 1) for n in Counter(categories.values()).values())
        / len(categories) ** 2
    )
    assert (
        np.mean([categories[a] == categories[b] for a, _, b, _ in result])
        >= gain * random_baseline
    )


def test_crawler_has_highest_anomaly_score_and_few_sessions_are_flagged(
    spark, sample_dir
):
    scored = rows(
        predictions.unusual_sessions(spark, sample_dir), "events", "is_unusual", "score"
    )
    assert scored[-1][1:] == (True, max(score for _, _, score in scored))
    assert sum(flagged for _, flagged, _ in scored) < len(scored) / 200


def test_short_bot_session_is_flagged_for_event_rate(spark):
    human_clicks = [
        (f"person{n}", minute * 60) for n in range(300) for minute in range(n % 20 + 1)
    ]
    clicks = human_clicks + [("script", second) for second in range(30)]
    records = (
        {"user_session": s, "event_time": timestamp_at(t), "product_id": 1}
        for s, t in clicks
    )
    flagged = anomalies.detect_session_anomalies(
        make_df(spark, records, schemas.EVENTS)
    ).filter("is_unusual")
    assert rows(flagged, "session_id", "reason") == [("script", "events_per_minute")]
