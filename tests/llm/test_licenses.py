"""Tests for license scanning against brute-force shingle containment on synthetic texts."""

import random
import re

import pytest

from shoptrail.llm.license_templates import TEMPLATES, Template
from shoptrail.llm.licenses import BAND_ROWS, Layout, find_notices, scan_licenses
from tests.llm.support import (
    EDGE_CASE_DOCS,
    collect_by_doc_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
)
from tests.support import rows, sort_rows

MIT = "Released under the MIT License."


def get_shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[start : start + 3]) for start in range(len(words) - 2)}


def expected_license_matches(text: str, threshold: float) -> set[tuple[str, float]]:
    doc_shingles = get_shingles(text)
    scores = [
        (t, len(get_shingles(t.text) & doc_shingles) / len(get_shingles(t.text)))
        for t in TEMPLATES
    ]
    scores = [(template, score) for template, score in scores if score >= threshold]
    best_by_family = {
        template.family: score
        for template, score in sorted(scores, key=lambda pair: pair[1])
    }
    return {
        (template.license, score)
        for template, score in scores
        if score == best_by_family[template.family]
    }


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_notices_match_brute_force_containment(spark, threshold):
    rng, texts = random.Random(1), []
    for n, template in enumerate(TEMPLATES * 4):
        words = template.text.split()
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
        texts.append(
            f"{generate_text(n, n % 7)} {' '.join(words)}\n{generate_text(-n, n % 3)}"
        )
    expected = [
        (n, *match)
        for n, t in enumerate(texts)
        for match in expected_license_matches(t, threshold)
    ]
    notices_df = find_notices(
        make_documents_df(spark, enumerate(texts)), containment=threshold
    )
    assert rows(notices_df, "doc_id", "license", "containment") == sort_rows(expected)
    assert any(score < 1 for *_, score in expected)


def test_each_template_matches_its_own_license(spark):
    docs_df = make_documents_df(
        spark, enumerate(template.text.upper() for template in TEMPLATES)
    )
    expected = [(n, template.license) for n, template in enumerate(TEMPLATES)]
    assert rows(scan_licenses(docs_df), "doc_id", "licenses") == expected


def test_distinguishes_related_licenses_by_tag_version_and_clause(spark):
    second_clause = (
        "in the documentation and/or other materials provided with the distribution.\n"
    )
    third_clause = (
        "3. Neither the name of the holder nor the names of its contributors may be used to endorse"
        " or promote products derived from this software without specific prior written permission."
    )
    warranty = (
        '\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    )
    notices = {
        "# SPDX-License-Identifier: MIT\nimport os": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        "Add an SPDX-License-Identifier to each file.": "",
        "Photo licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0",
        second_clause + warranty: "BSD-2-Clause",
        second_clause + third_clause + warranty: "BSD-3-Clause",
    }
    result_df = scan_licenses(make_documents_df(spark, enumerate(notices)))
    assert rows(result_df, "doc_id", "licenses") == list(enumerate(notices.values()))


def test_most_restrictive_license_takes_precedence(spark):
    row = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, [(1, f"{MIT} All rights reserved.")]))
    )[1]
    assert (row["license"], row["terms"]) == ("All-Rights-Reserved", "proprietary")
    assert row["licenses"] == "All-Rights-Reserved,MIT"


def test_scattered_shingles_do_not_match(spark):
    text = f" {generate_text(1, 40)} ".join(
        ["released under the", "under the MIT", "the MIT License"]
    )
    assert rows(find_notices(make_documents_df(spark, [(1, text)]))) == []


def test_band_count_satisfies_false_negative_bound():
    assert Layout.for_template(1, 0.8, 1e-4) == Layout(width=1, stride=1, bands=1)
    bands = (
        Layout.for_template(20, 0.8, 1e-4).bands,
        Layout.for_template(10, 0.8, 1e-4).bands,
    )
    assert bands[0] == 1 and (1 - 0.6**BAND_ROWS) ** bands[1] <= 1e-4


def test_handles_edge_case_rows(spark):
    licensed_docs = [
        (20, f"{generate_text(1, 60_000)} {MIT}"),
        *[(21, MIT * 10_000)] * 2,
        (None, MIT),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, [*EDGE_CASE_DOCS, *licensed_docs])
    )
    expected = (
        (d[0], "MIT" if d[0] in (20, 21, None) else "")
        for d in [*EDGE_CASE_DOCS, *licensed_docs]
    )
    assert rows(result_df, "doc_id", "licenses") == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_handles_empty_input_and_rejects_short_templates(spark):
    empty_df = make_documents_df(spark, [])
    assert rows(scan_licenses(empty_df)) == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(empty_df, [Template("X", "X", "permissive", "too short")])
