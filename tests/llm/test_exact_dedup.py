"""Tests for tree-merge deduplication against a reference that groups by text."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2

from shoptrail.llm import exact_dedup
from shoptrail.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, get_executed_plan
from tests.support import rows, sort_rows

DOCS = [
    *EDGE_CASE_DOCS,
    (7, "another text under the same id"),
    *((n, text) for n, text in enumerate(["Same", "same", "same ", "é", "é"], 20)),
    *((n, "hot" if n % 3 else f"text {n % 40}") for n in range(100, 400)),
]


def expected_groups(choose) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc in DOCS:
        ids_by_text[doc[1] or ""].append(doc[0])
    expected = []
    for text, ids in ids_by_text.items():
        keep_id = choose((n for n in ids if n is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(n, keep_id, len(ids), n == keep_id, digest) for n in ids]
    return sort_rows(expected)


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in", "parts"),
    [("smallest", min, 2, 13), ("largest", max, 3, 10), ("largest", max, 8, 1)],
)
def test_groups_documents_with_identical_text(spark, keep, choose, fan_in, parts):
    result_df = find_exact_duplicates(
        make_documents_df(spark, DOCS, parts), keep, fan_in
    )
    assert rows(result_df) == expected_groups(choose)


def test_keeps_one_full_row_per_text(spark):
    docs_df = make_documents_df(spark, DOCS)
    deduplicated_df = drop_exact_duplicates(docs_df, "largest")
    assert deduplicated_df.schema == docs_df.schema
    expected = {(row[1], row[4]) for row in expected_groups(max)}
    digest = sha2(coalesce("text", lit("")), 256)
    assert rows(deduplicated_df.select("doc_id", digest)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("runs", "fan_in", "rounds"), [(1, 2, 1), (8, 2, 3), (65, 8, 3)]
)
def test_merge_uses_logarithmic_rounds_of_sort_aggregation(spark, runs, fan_in, rounds):
    fingerprints_df = exact_dedup._compute_fingerprints(
        make_documents_df(spark, DOCS[:3])
    )
    plan = get_executed_plan(merge_runs(fingerprints_df, runs, "smallest", fan_in))
    assert plan.count("Exchange") == rounds
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_raises_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: lit("00"))
    monkeypatch.setattr(F, "xxhash64", lambda *values: lit(0))
    with pytest.raises(ValueError, match="different texts"):
        find_exact_duplicates(make_documents_df(spark, [(1, "ab"), (2, "ba")]))


def test_sha256_collision_alone_does_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: lit("00"))
    result_df = find_exact_duplicates(
        make_documents_df(spark, [(1, "ab"), (2, "ba"), (3, "ab")])
    )
    assert rows(result_df, "doc_id", "keep_id") == [(1, 1), (2, 2), (3, 1)]


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        rows(find_exact_duplicates(empty_df))
        == rows(drop_exact_duplicates(empty_df))
        == []
    )
