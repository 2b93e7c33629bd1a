"""Tests for sequence packing: round trips and equivalence of parallel and sequential packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoptrail.llm.packing import pack_sequences, explode_pieces
from shoptrail.llm.round_robin import RoundRobin, order_by_exhaustion
from shoptrail.llm.tokenizing import Vocabulary, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    collect_records,
)
from tests.support import rows

DOCS = [
    (n, generate_text(n, n % 50), ["hot", "hot", "b", None][n % 4]) for n in range(200)
]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


@pytest.mark.parametrize("parts", [3, None])
def test_documents_round_trip_through_full_sequences(spark, vocabulary, parts):
    docs = [*EDGE_CASE_DOCS, *DOCS]
    sequences_df = pack_sequences(
        make_documents_df(spark, docs, parts), vocabulary, 1024, lane_sequences=7
    )
    pieces = collect_records(explode_pieces(sequences_df))
    token_counts = Counter()
    docs_by_source = defaultdict(list)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
        if piece["start"] == 0:
            docs_by_source[piece["source"]].append(
                (piece["doc_id"], piece["doc_tokens"], [])
            )
        doc_id, _, ids = docs_by_source[piece["source"]][-1]
        assert (piece["doc_id"], piece["start"]) == (doc_id, len(ids))
        ids += np.frombuffer(piece["ids"], "<u4").tolist()

    assert [token_counts[n] for n in range(len(token_counts) - 1)] == [1024] * (
        len(token_counts) - 1
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    encoded = [
        (*tokenizer.encode(doc[1] or "", add_special_tokens=False).ids, 0)
        for doc in docs
    ]
    expected = Counter(
        (d[0], d[2], len(ids), ids) for d, ids in zip(docs, encoded, strict=True)
    )
    actual = (
        (n, source, size, tuple(ids))
        for source in docs_by_source
        for n, size, ids in docs_by_source[source]
    )
    assert Counter(actual) == expected


@pytest.mark.parametrize("pad_id", [None, 70_000])
def test_last_sequence_padding_is_excluded_from_pieces(spark, vocabulary, pad_id):
    sequences_df = pack_sequences(
        make_documents_df(spark, [(1, "a b c d e")]), vocabulary, 4, pad_id=pad_id
    )
    first, last = sorted(
        collect_records(sequences_df), key=lambda sequence: sequence["sequence_id"]
    )
    assert len(first["ids"]) == len(last["ids"]) == 4 * 4
    assert [piece["length"] for piece in last["pieces"]] == [2]
    assert np.frombuffer(last["ids"], "<u4")[1:].tolist() == [
        0,
        pad_id or 0,
        pad_id or 0,
    ]


def test_parallel_packing_matches_sequential(spark, vocabulary):
    docs_df = make_documents_df(spark, DOCS)
    sequential_df = pack_sequences(docs_df, vocabulary, 50, lane_sequences=10**6)
    parallel_df = pack_sequences(docs_df, vocabulary, 50, lane_sequences=1)
    assert rows(parallel_df, "sequence_id", "ids") == rows(
        sequential_df, "sequence_id", "ids"
    )


def test_sequences_match_target_mixture_until_a_source_is_exhausted(spark, vocabulary):
    weights = {"hot": 0.2, "b": 0.35, None: 0.45}
    sequences_df = pack_sequences(
        make_documents_df(spark, DOCS), vocabulary, 64, weights
    )
    pieces = collect_records(explode_pieces(sequences_df))
    exhausted_at = max(
        piece["sequence_id"] for piece in pieces if piece["source"] is None
    )
    for source, weight in weights.items():
        source_pieces = [piece for piece in pieces if piece["source"] == source]
        token_counts = np.bincount(
            [p["sequence_id"] for p in source_pieces],
            [p["length"] for p in source_pieces],
        )
        deviation = token_counts[:exhausted_at] - 64 * weight
        assert (
            exhausted_at > 50
            and abs(deviation).max() < 2
            and abs(deviation.cumsum()).max() < 2
        )


@pytest.mark.parametrize("seed", range(30))
def test_round_robin_state_matches_cumulative_rounds(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 7, 40, 200]) for _ in range(rng.randint(1, 9))]
    weights = sizes if seed % 2 else [rng.choice([0.01, 0.3, 1, 5]) for _ in sizes]
    order = order_by_exhaustion(weights, sizes)
    schedule = RoundRobin([weights[q] for q in order], [sizes[q] for q in order])
    allocated = np.cumsum(schedule.rounds(0, schedule.total, 1), axis=0)
    assert allocated[-1].tolist() == [sizes[q] for q in order]
    assert allocated.tolist() == [
        schedule.state(n + 1)[0] for n in range(schedule.total)
    ]
    for queue, column in enumerate(allocated.T):
        slots = [schedule.slots_until(queue, n + 1) for n in range(column[-1])]
        assert slots == (np.flatnonzero(np.diff(column, prepend=0)) + 1).tolist()


def test_rejects_invalid_mixtures(spark, vocabulary):
    docs_df = make_documents_df(spark, DOCS[:8])
    with pytest.raises(ValueError, match="positive weight"):
        pack_sequences(docs_df, vocabulary, weights={"hot": 1})
    with pytest.raises(ValueError, match="at most 2 sources"):
        pack_sequences(docs_df, vocabulary, max_sources=2)


def test_empty_input(spark, vocabulary):
    assert (
        rows(explode_pieces(pack_sequences(make_documents_df(spark, []), vocabulary)))
        == []
    )
