"""Tests for fuzzy matching against edit distance, and toxicity scoring on synthetic insults."""

import random

import numpy as np
import pytest

from shoptrail.llm.fuzzy import LexiconTrie
from shoptrail.llm.lexicon import SEED_TERMS, learn_lexicon, build_lexicon
from shoptrail.llm.toxicity import Lexicon, score_toxicity
from tests.llm.support import (
    EDGE_CASE_DOCS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import make_df, rows, sort_rows

LEXICON = build_lexicon({"idiot": 0.9, "worthless": 0.9, "scum": 0.9})


def edit_distance(source: str, target: str) -> int:
    prev_row, row = [], list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
            if i > 1 and j and (a, b) == (target[j - 1], source[i - 2]):
                row[-1] = min(row[-1], prev_prev_row[j - 1] + 1)
    return row[-1]


def labelled(spark, labels):
    records = ({"doc_id": n, "toxic": toxic} for n, toxic in labels)
    return add_conflicting_columns(make_df(spark, records, "doc_id long, toxic int"))


def score_texts(spark, texts: list[str], lexicon: Lexicon = LEXICON) -> list[float]:
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(texts), parts=1), lexicon
    )
    return [score for _, score in rows(scored_df, "doc_id", "score")]


@pytest.mark.parametrize("seed", range(5))
def test_trie_search_matches_brute_force_edit_distance(seed):
    rng = random.Random(seed)

    def generate_word(min_length: int) -> str:
        return "".join(rng.choices("abé字", k=rng.randint(min_length, 8)))

    terms = [*dict.fromkeys(generate_word(1) for _ in range(25)), "a" * 29]
    max_edits = [rng.randint(0, 2) for _ in terms]
    words = [
        *(generate_word(0) for _ in range(400)),
        "z",
        *("a" * n for n in range(26, 40)),
    ]
    matches = LexiconTrie(terms, max_edits).nearest(np.array(words, object))
    for word, term_index, edits in zip(words, *matches, strict=True):
        distances = ((edit_distance(word, t), n) for n, t in enumerate(terms))
        candidates = [
            (distance, n) for distance, n in distances if distance <= max_edits[n]
        ]
        assert (
            (edits, term_index) == min(candidates) if candidates else term_index == -1
        )


def test_detects_misspellings_without_false_positives(spark):
    abusive = ["IDIOT!", "what an idiiot", "1d10t", "so,wurthles…", "$cum"]
    abusive.append(f"{generate_text(1, 50_000)} idiot")
    benign = ["the sum of it", "a scam", "idiomatic", "worth less", "10107"]
    scores = score_texts(spark, abusive + benign)
    assert min(scores[: len(abusive)]) >= 0.3
    assert scores[len(abusive) :] == [0] * len(benign)


def test_detects_obfuscated_terms(spark):
    obfuscated = ["idoit", "idiooooot", "id*ot", "**idiot**", "idiót", "id\u200biot"]
    obfuscated += ["ＩＤＩＯＴ", "𝐈𝐝𝐢𝐨𝐭"]
    assert min(score_texts(spark, obfuscated)) >= 0.3


def test_lexicon_is_normalized_like_text_and_accent_sensitive(spark):
    lexicon = Lexicon(
        {"grrrob": (0.9, 0.7), "blö": (0.9,)}, innocent=frozenset({"grrrab"})
    )
    scores = score_texts(spark, ["grrrob", "grrrrrob", "blö", "grrrab", "blo"], lexicon)
    assert scores[0] == scores[1] == scores[2] > scores[3] == scores[4] == 0


def test_quote_detection_handles_single_quotes_replies_and_apostrophes(spark):
    quoted = ["an 'idiot' here", "‘idiot’", "> you idiot\nhow rude", "so\n> idiot"]
    unquoted = ["it's the idiot's fault", "> hello\nidiot", "2 > 1, idiot"]
    scores = score_texts(spark, quoted + unquoted)
    assert all(0 < score < 0.3 for score in scores[: len(quoted)])
    assert min(scores[len(quoted) :]) >= 0.3


def test_quoted_terms_score_lower_than_direct_abuse(spark):
    texts = [
        "you idiot",
        "an idiot",
        "they said idiot",
        'an "idiot"',
        "they wrote “you idiot”",
    ]
    targeted, plain, reported, quoted, cited = score_texts(spark, texts)
    assert targeted > plain > reported > 0.3 > quoted > cited > 0


def test_context_is_limited_to_window_line_and_document(spark):
    texts = [
        "idiot",
        'you said "',
        "idiot",
        '" said',
        '"so" idiot "so"',
        '"\nidiot "',
        '5" idiot',
    ]
    scores = score_texts(spark, [*texts, "said a b c d e idiot"])
    assert {score for score in scores if score} == {scores[0]}


def test_matches_include_position_term_and_edit_distance(spark):
    (match,) = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, [(1, "Oh, Id1ots.")]), LEXICON)
    )[1]["matches"]
    assert (
        match.items()
        >= {"word_no": 1, "word": "id1ots", "term": "idiot", "edits": 1}.items()
    )


def test_learned_lexicon_classifies_held_out_texts(spark):
    insults = ["grobnik", "zarfling", "moron"]

    def make_text(n: int) -> str:
        return f"{generate_text(n, 30)} crown trash {insults[n % 3] if n % 5 == 0 else ''} {generate_text(-n, 9)}"

    docs = [
        *((n, make_text(n)) for n in range(400)),
        *((n, make_text(0)) for n in range(400, 420)),
    ]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in (*range(300), *range(400, 420))]
    lexicon = learn_lexicon(make_documents_df(spark, docs), labelled(spark, labels))
    assert lexicon.weights.keys() - set(SEED_TERMS) == {"grobnik", "zarfling"}
    assert "crown" in lexicon.innocent
    scores = score_texts(
        spark, [*map(make_text, range(300, 400)), "zarfflin", "cl0wwn"], lexicon
    )
    assert [score >= 0.3 for score in scores] == [
        *(n % 5 == 0 for n in range(100)),
        True,
        True,
    ]


def test_stems_match_unseen_forms_and_ambiguous_terms_need_multiple_matches(spark):
    forms = [f"snarg{suffix}" for suffix in ("a", "el", "ig", "ot", "ung", "ix")]
    toxic = [f"{generate_text(n, 20)} {forms[n % 6]} blorp blorp" for n in range(30)]
    clean = [
        f"{generate_text(n, 20)} snarg {'blorp' * (n % 25 == 0)}"
        for n in range(100, 200)
    ]
    labels_df = labelled(spark, ((n, int(n < 30)) for n in range(130)))
    lexicon = learn_lexicon(
        make_documents_df(spark, enumerate(toxic + clean)), labels_df
    )
    scores = score_texts(
        spark, ["snarg" + "o" * 40, "blorp blorp", "snarg", "blorp"], lexicon
    )
    assert [score >= 0.3 for score in scores] == [True, True, False, False]


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    labels = [(1, 1), (2, 0), (4, 0), (4, 1), (None, 1), (5, None), (8, 0), (99, 1)]
    lexicon = learn_lexicon(docs_df, labelled(spark, labels), seeds=["scum"])
    expected = sort_rows((doc[0], 0.0) for doc in EDGE_CASE_DOCS)
    assert rows(score_toxicity(docs_df, lexicon), "doc_id", "score") == expected


def test_empty_input_and_empty_lexicon(spark):
    empty_df = make_documents_df(spark, [])
    lexicon = learn_lexicon(empty_df, labelled(spark, []))
    assert lexicon.weights.keys() == set(SEED_TERMS)
    assert rows(score_toxicity(empty_df, lexicon)) == []
    assert score_texts(spark, ["idiot", ""], Lexicon({})) == [0, 0]
    assert score_texts(spark, [None, "..."]) == [0, 0]
