"""Tests that cached per-word encoding produces the same token IDs as full-text encoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from shoptrail.llm import tokenizing
from shoptrail.llm.tokenizing import Vocabulary, get_tokenizer_path
from tests.llm.support import generate_text

PARTS = [*"aZ7'.,!? \n\t\r\x0b\x1c\x85\xa0   　́éΣİ字😀", "'s", "<|endoftext|>"]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS)).map("".join) | st.text(), max_size=6)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(spark, request):
    path = get_tokenizer_path(request.param)
    vocabulary = Vocabulary.load(spark, path, end_id=3)
    assert vocabulary.by_word
    return vocabulary.encoder(), Tokenizer.from_file(path)


def assert_same_ids(encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [3] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:])[:-1]
    ] == expected


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_encoder_matches_tokenizer_on_arbitrary_text(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_word_cache_is_evicted_when_over_size_limit(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    for seed in range(5):
        assert_same_ids(
            *encoders, [generate_text(seed, 100), "", generate_text(0, 100)]
        )
    assert len(encoders[0]._numbers) < 200


def test_falls_back_to_full_text_encoding_for_cross_word_merges(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"d": 0, " ": 1, "d ": 70_000}, [("d", " ")]))
    tokenizer.save(str(tmp_path / "merging.json"))
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path("merging.json", str(tmp_path)), end_id=3
    )
    assert not vocabulary.by_word
    assert_same_ids(vocabulary.encoder(), tokenizer, ["d d  dd", ""])
