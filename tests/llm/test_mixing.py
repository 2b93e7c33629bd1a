"""Tests for source mixing against iterative budget redistribution and hash-ordered sampling."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import sqrt

from shoptrail.llm import mixing
from shoptrail.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    collect_records,
    split_words,
)
from tests.support import rows

RNG = random.Random(2)
SOURCES = ["hot"] * 40 + ["b"] * 12 + ["Z"] * 6 + ["é", None]
DOCS = [(n, "w " * RNG.randrange(30), RNG.choice(SOURCES)) for n in range(4000)]
DOCS += [(4000, "tiny", "tiny"), (4001, None, "wordless")]
WEIGHTS = {"Z": 1, "b": 2, "hot": 3, "tiny": 1, "wordless": 2, "é": 3, None: 1}


def expected_redistributed_targets(weights: dict, budget: float) -> dict:
    sizes = Counter()
    for _, text, source in DOCS:
        sizes[source] += len(split_words(text))
    targets, remaining_words = {}, budget * sizes.total()
    while pending := [source for source in sizes if source not in targets]:
        total_weight = sum(weights.get(source, 0) for source in pending) or 1
        shares = {
            source: remaining_words * weights.get(source, 0) / total_weight
            for source in pending
        }
        capped_targets = {
            name: 3 * sizes[name] for name in pending if shares[name] > 3 * sizes[name]
        }
        targets |= capped_targets or shares
        remaining_words -= sum(capped_targets.values())
    return targets


@pytest.fixture(scope="module")
def plan(spark):
    return collect_records(
        plan_mix(
            make_documents_df(spark, DOCS),
            cyclic_weights([1, 2, 3]),
            [0, 0.2, 1, 2.5, 9],
        )
    )


def test_redistributes_targets_until_none_exceeds_its_cap(plan):
    for budget in (0, 0.2, 1, 2.5, 9):
        targets = {
            row["source"]: row["target"] for row in plan if row["budget"] == budget
        }
        assert targets == pytest.approx(expected_redistributed_targets(WEIGHTS, budget))
    assert max(row["copies"] for row in plan) == 3


def test_samples_hash_ordered_prefix_closest_to_each_source_target(spark, plan):
    hashes = dict(
        rows(make_documents_df(spark, DOCS).select("doc_id", mixing._sampling_hash(0)))
    )
    for key in {(row["source"], row["budget"]) for row in plan}:
        group_rows = [row for row in plan if (row["source"], row["budget"]) == key]
        group_rows.sort(key=lambda row: hashes[row["doc_id"]])
        copies, target = [row["copies"] for row in group_rows], int(
            group_rows[0]["target"] + 0.5
        )
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
        prefix_sums = accumulate([row["size"] for row in group_rows] * 3, initial=0)
        sampled_words = sum(row["taken"] for row in group_rows)
        assert abs(sampled_words - target) == min(
            abs(words - target) for words in prefix_sums
        )


def test_smaller_budget_samples_are_subsets_of_larger_ones(plan):
    copies = {(row["doc_id"], row["budget"]): row["copies"] for row in plan}
    for n, *_ in DOCS:
        assert 0 == copies[n, 0] <= copies[n, 0.2] <= copies[n, 1] <= copies[n, 2.5]


def test_mix_matches_plan_regardless_of_partitioning(spark, plan):
    docs_df = make_documents_df(spark, reversed(DOCS), parts=7)
    mixed_df = mix_sources(docs_df, WEIGHTS)
    assert mixed_df.schema == docs_df.schema
    expected_copies = Counter(
        {(row["doc_id"],): row["copies"] for row in plan if row["budget"] == 1}
    )
    assert Counter(rows(mixed_df, "doc_id")) == expected_copies


def test_source_without_positive_weight_has_zero_target(spark):
    plan_df = plan_mix(make_documents_df(spark, DOCS), {"b": 1, "tiny": 5, "hot": -1})
    targets = dict(rows(plan_df, "source", "target"))
    assert targets == pytest.approx(
        expected_redistributed_targets({"b": 1, "tiny": 5}, 1)
    )


def test_handles_edge_case_rows(spark):
    plan_rows = collect_records(
        plan_mix(make_documents_df(spark, EDGE_CASE_DOCS), sqrt("source_size"))
    )
    expected = Counter((doc[0], len(split_words(doc[1]))) for doc in EDGE_CASE_DOCS)
    assert Counter((row["doc_id"], row["size"]) for row in plan_rows) == expected
    assert [row["copies"] for row in plan_rows if row["doc_id"] == 4] == [3, 3]


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        rows(plan_mix(empty_df, WEIGHTS)) == rows(mix_sources(empty_df, WEIGHTS)) == []
    )
