"""Integration tests for the corpus pipeline stages."""

from collections import Counter

import corpus_pipeline
from shoptrail.workspace import materialize
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, generate_text
from tests.support import rows

CLEAN_DOCS = [(n, generate_text(n, 80), "abc"[n % 3]) for n in range(100, 160)]
BAD_DOCS = [
    (200, "buy $$$ " * 40, "a"),
    (201, generate_text(100, 80), "a"),
    (202, generate_text(101, 80) + " more", "b"),
]


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_DOCS, *CLEAN_DOCS, *BAD_DOCS])
    columns = docs_df.columns
    ids = {"input": Counter(n for (n,) in rows(docs_df, "doc_id"))}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""), name)
        per_doc_df = docs_df.filter("start = 0") if name == "packing" else docs_df
        ids[name] = Counter(n for (n,) in rows(per_doc_df, "doc_id"))

    assert ids["input"] - ids["quality_rules"] == Counter([1, 2, 3, None, 7, 8, 200])
    assert ids["quality_rules"] - ids["exact_dedup"] == Counter([4, 4, -(2**63), 100])
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([202])
    assert ids["source_mixing"].keys() <= ids["near_dedup"].keys()
    assert max(ids["source_mixing"].values()) == 3
    assert ids["packing"] == ids["source_mixing"]


def test_runs_end_to_end_on_populated_and_empty_input(spark, tmp_path):
    for name, docs in {"some": [*CLEAN_DOCS, *BAD_DOCS], "none": []}.items():
        make_documents_df(spark, docs).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    packed_ids = {
        n for (n,) in rows(corpus_pipeline.run(spark, f"{tmp_path}/some"), "doc_id")
    }
    assert len(packed_ids) > 40 and not packed_ids & {100, 200, 202}
    assert rows(corpus_pipeline.run(spark, f"{tmp_path}/none")) == []
