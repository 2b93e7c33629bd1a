"""Tests for quality rules against a pure Python reference and at threshold boundaries."""

import random
from collections import Counter

from shoptrail.llm.quality import Rule, drop_low_quality, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_DOCS,
    collect_by_doc_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.support import rows, sort_rows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "#", " ", "\r", "😀", "\xa0"]
    random_docs = [
        (n, "".join(rng.choices(fragments, k=n % 70))) for n in range(100, 400)
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *random_docs,
        (11, "a a a a a"),
        (12, "a a a a a a"),
        (13, "x y " * 30_000),
    ]
    expected = sort_rows((doc[0], *expected_quality_counts(doc[1])) for doc in docs)
    assert (
        rows(evaluate_quality(make_documents_df(spark, docs)), "doc_id", *COUNTS)
        == expected
    )


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    lines = [generate_text(seed, 12) for seed in range(10)]
    text_by_rule = {
        "too_short": generate_text(1, 9),
        "repeated_passages": f"{generate_text(1, 20)} {generate_text(1, 20)}",
        "word_length": " ".join(word * 4 for word in generate_text(1, 20).split()),
        "symbols": generate_text(1, 20) + "###",
        "few_stop_words": " ".join(
            word for word in generate_text(1, 80).split() if len(word) > 3
        ),
        "stutter": " ".join(
            f"{word} {word} {word}" for word in generate_text(1, 10).split()
        ),
        "repeated_lines": "\n".join(f"{line}\nmore" for line in lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    results = collect_by_doc_id(
        evaluate_quality(make_documents_df(spark, enumerate(text_by_rule.values())))
    )
    assert [results[n]["failed_rules"] for n in range(len(text_by_rule))] == [
        [name] for name in text_by_rule
    ]


def test_thresholds_are_inclusive(spark):
    repeated = generate_text(1, 5)
    docs = [
        (1, generate_text(2, 10) + "#"),
        (2, f"{repeated} {generate_text(2, 40)} {repeated}"),
        (3, f"{repeated} {generate_text(2, 39)} {repeated}"),
    ]
    quality_df = evaluate_quality(make_documents_df(spark, docs))
    assert rows(quality_df, "doc_id", "kept") == [(1, True), (2, True), (3, False)]


def test_supports_custom_rules(spark):
    docs_df = make_documents_df(spark, [(1, "foo bar"), (2, "Foo foo baz"), (3, None)])
    rules = [Rule("foos", "n_stop_words", per="n_words", high=0.5)]
    assert rows(drop_low_quality(docs_df, rules, ["foo"]), "doc_id") == [(1,), (3,)]
    assert drop_low_quality(docs_df, []).count() == 3


def test_filter_keeps_full_rows_without_shuffle_or_python_udf(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.schema == docs_df.schema
    assert rows(filtered_df, "doc_id") == rows(
        evaluate_quality(docs_df).filter("kept"), "doc_id"
    )
    assert rows(filtered_df, "doc_id").count((4,)) == 2
    assert get_executed_plan(filtered_df).count("Exchange") == get_executed_plan(
        docs_df
    ).count("Exchange")
    assert "Python" not in get_executed_plan(filtered_df)


def test_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert rows(evaluate_quality(empty_df)) == rows(drop_low_quality(empty_df)) == []
