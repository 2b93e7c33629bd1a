"""Tests for language identification on held-out texts in three synthetic languages."""

import random

import numpy as np
import pytest

from shoptrail.llm.language import identify_languages, train_language_model
from shoptrail.llm.mixtures import Observations, estimate_shares
from tests.llm.support import EDGE_CASE_DOCS, collect_by_doc_id, make_documents_df
from tests.support import rows, sort_rows

SYLLABLES = {
    "aa": "ka ri to mu sen la an".split(),
    "bb": "sch ü ber ung ei la an".split(),
    "cc": "ка ри то му сен ла".split(),
}


def generate_language_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_language_text(lang, 80, n), None, lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    edge_cases = [
        (None, None, None, "aa"),
        (1, generate_language_text("bb", 999, 0)),
        (2, "12 ...", None, "dd"),
        docs[0],
    ]
    return train_language_model(make_documents_df(spark, docs + edge_cases))


def test_identifies_held_out_monolingual_texts(spark, model):
    assert model.languages == list(SYLLABLES)
    languages = [*SYLLABLES] * 30
    docs = [
        (n, generate_language_text(lang, 3 + n, 1000 + n).title())
        for n, lang in enumerate(languages)
    ]
    predictions = collect_by_doc_id(
        identify_languages(make_documents_df(spark, docs), model)
    )
    for n, language in enumerate(languages):
        assert predictions[n]["languages"] == [{"lang": language, "share": 1}]
        assert (
            predictions[n]["lang_pred"] == language
            and 0.9 < predictions[n]["score"] <= 1
        )


def test_estimates_language_shares_of_multilingual_texts(spark, model):
    docs = [
        (
            1,
            f"{generate_language_text('aa', 30_000, 1)} {generate_language_text('bb', 70_000, 2)}",
        ),
        (
            2,
            f"{generate_language_text('aa', 60, 1)} {generate_language_text('bb', 40, 2)} {generate_language_text('cc', 100, 3)}",
        ),
        (
            3,
            f"{generate_language_text('aa', 2000, 1)} {generate_language_text('cc', 1, 2)}",
        ),
    ]
    predictions = collect_by_doc_id(
        identify_languages(make_documents_df(spark, docs), model)
    )
    shares = {
        n: {entry["lang"]: entry["share"] for entry in predictions[n]["languages"]}
        for n in predictions
    }
    assert shares[1] == pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.02)
    assert shares[2] == pytest.approx({"cc": 0.5, "aa": 0.3, "bb": 0.2}, abs=0.02)
    assert list(shares[2]) == ["cc", "aa", "bb"] and shares[3] == {"aa": 1}
    assert (predictions[1]["lang_pred"], predictions[1]["score"]) == (
        "bb",
        pytest.approx(0.7, abs=0.02),
    )


def test_estimated_shares_match_grid_search_maximum_likelihood():
    rng = np.random.default_rng(1)
    lengths = np.array([40, 1, 200])
    observed = Observations(
        rng.random((2, 241)) ** 4 + 1e-6, rng.integers(1, 4, 241), lengths
    )
    shares = estimate_shares(observed, np.ones((2, 3), bool))
    grid_scores = [
        observed.log_likelihood(np.tile([[p], [1 - p]], 3))
        for p in np.linspace(0, 1, 201)
    ]
    assert observed.log_likelihood(shares) == pytest.approx(
        np.max(grid_scores, axis=0), abs=0.02
    )


def test_handles_edge_case_rows(spark, model):
    docs = [*EDGE_CASE_DOCS, (20, "12 + ½ = 😀 ́"), (21, "ภาษา")]
    result_df = identify_languages(make_documents_df(spark, docs), model)
    assert rows(result_df, "doc_id") == sort_rows(doc[:1] for doc in docs)
    undetermined = rows(result_df.filter("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == [(None, 0), (1, 0), (2, 0), (3, 0), (20, 0)]
    assert 0 < collect_by_doc_id(result_df)[21]["score"] < 0.5
    assert rows(
        identify_languages(make_documents_df(spark, [(1, None)]), model), "lang_pred"
    ) == [("und",)]


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    empty_df = make_documents_df(spark, [])
    assert rows(identify_languages(empty_df, model)) == []
    untrained_result_df = identify_languages(
        make_documents_df(spark, [(1, "word")]), train_language_model(empty_df)
    )
    assert rows(untrained_result_df, "lang_pred", "score") == [("und", 0)]
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(
            make_documents_df(spark, [(1, "a", None, "x"), (2, "b", None, "y")]), 1
        )
