"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.llm import near_dedup
from shoptrail.llm.minhash import Banding, compute_signatures
from shoptrail.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import rows, sort_rows


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicate_groups(docs: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {doc[0]: get_shingles(doc[1]) for doc in docs if doc[0] is not None}
    components = {n: n for n in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                n: low if root == high else root for n, root in components.items()
            }
    records = (
        (doc[0], len(get_shingles(doc[1])), components.get(doc[0])) for doc in docs
    )
    return sort_rows((n, size, root, n == root) for n, size, root in records)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicates() -> list[tuple]:
    """Generate documents with near-threshold edits, truncations and a chain of cumulative edits."""
    rng = random.Random(3)
    texts = [
        apply_random_edits(generate_text(seed, 120), n % 5, rng)
        for seed in range(20, 24)
        for n in range(40)
    ]
    texts += [
        " ".join(generate_text(30, 150).split()[:length])
        for length in (*range(60, 150, 9), 5, 4, 6)
    ]
    texts.append(generate_text(31, 200))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        "One Two",
        "one  two\n",
        "one two three",
        "ÉTÉ",
        "été",
        generate_text(20, 120).upper(),
    ]
    rng.shuffle(texts)
    return [*EDGE_CASE_DOCS, *enumerate(texts, 100)]


@pytest.mark.parametrize("percent", [80, 85])
def test_duplicate_groups_match_brute_force(spark, percent):
    docs = generate_near_duplicates()
    result_df = find_near_duplicates(make_documents_df(spark, docs), percent / 100)
    assert rows(result_df) == brute_force_duplicate_groups(docs, percent)


def test_finds_pairs_not_covered_by_star_edges(spark, monkeypatch):
    star_edges = near_dedup._star_edges
    monkeypatch.setattr(
        near_dedup, "_star_edges", lambda members: star_edges(members).limit(0)
    )
    docs = generate_near_duplicates()
    assert rows(
        find_near_duplicates(make_documents_df(spark, docs), 0.85)
    ) == brute_force_duplicate_groups(docs, 85)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(seed: int, num_shingles: int) -> str:
        return " ".join(generate_text(seed, 200).split()[: num_shingles + 4])

    docs = enumerate(
        [make_text(1, 100), make_text(1, 85), make_text(2, 100), make_text(2, 84)], 1
    )
    result_df = find_near_duplicates(make_documents_df(spark, docs), 0.85)
    assert rows(result_df, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3), (4, 4)]


@pytest.fixture
def candidates(monkeypatch) -> list[int]:
    """Record the candidate pair count per ``_confirm`` call: star edges, then remaining pairs."""
    original_confirm, counts = near_dedup._confirm, []

    def confirm_spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    return counts


def test_prunes_candidates_just_below_threshold(spark, candidates):
    rng = random.Random(7)
    docs = [(n, apply_random_edits(generate_text(1, 150), 2, rng)) for n in range(500)]
    docs = [
        doc
        for doc in docs
        if len(get_shingles(doc[1]) - get_shingles(generate_text(1, 150))) == 10
    ]
    assert rows(
        find_near_duplicates(make_documents_df(spark, docs), 0.85)
    ) == brute_force_duplicate_groups(docs, 85)
    assert candidates[1] < len(docs)


def test_candidate_count_scales_linearly_with_cluster_size(spark, candidates):
    rng = random.Random(5)
    for size in (500, 2000):
        docs = [
            (n, apply_random_edits(generate_text(1, 150), n % 7, rng))
            for n in range(size)
        ]
        result_df = find_near_duplicates(make_documents_df(spark, docs), 0.85)
        assert result_df.filter(col("component_id") == 0).count() > 3 * size / 7
    assert sum(candidates[2:]) < 5 * sum(candidates[:2])


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCS,
            (0, generate_text(4, 60) + " more"),
            (7, "same id, other text"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.schema == docs_df.schema
    expected = [None, None, -(2**63), 0, 1, 2, 3, 7, 7, 8, 10]
    assert rows(deduped_df, "doc_id") == [(n,) for n in expected]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(1)
    match_rates = []
    for _ in range(100):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        left, right = compute_signatures(
            [np.sort(union[: size * 2 // 3]), np.sort(union[size // 3 :])]
        )
        assert np.isin(left, union).all()
        match_rates.append(np.mean(left == right))
    assert np.mean(match_rates) == pytest.approx(1 / 3, abs=0.02)


def test_chooses_most_selective_banding_within_miss_probability():
    banding = Banding.choose(0.85, 1e-4)
    assert banding == Banding(32, 8)
    assert (
        banding.miss_probability(0.85) <= 1e-4 < Banding(28, 9).miss_probability(0.85)
    )


def test_empty_input(spark):
    assert rows(drop_near_duplicates(make_documents_df(spark, []))) == []
