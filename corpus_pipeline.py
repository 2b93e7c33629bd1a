"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. Results are materialized as Parquet in shared
storage, so losing an executor recomputes at most part of one stage. Every stage processes full
texts and returns no rows for empty input, and all but the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.exact_dedup import drop_exact_duplicates
from shoptrail.llm.mixing import cyclic_weights, mix_sources
from shoptrail.llm.near_dedup import drop_near_duplicates
from shoptrail.llm.quality import drop_low_quality
from shoptrail.llm.queries import SOURCE_WEIGHTS, packed_pieces, read_corpus
from shoptrail.session import build_session
from shoptrail.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule. Null and empty texts fail as too short."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text (null equals empty), keeping the largest id; null ids rank last."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, 0.8 similarity).

    Rows with no words or a null id are kept without clustering. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input word count, weighting sources 1, 2, 3, 1, ... (null source last).

    A document appears up to three times, always in full and with its original id.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the pieces with their ids.

    Every row is packed, including repeats from mixing. A null text yields only an end token id.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
