"""Predefined queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    octet_length,
    size,
)

from shoptrail.llm.exact_dedup import find_exact_duplicates
from shoptrail.llm.extraction import extract_articles
from shoptrail.llm.language import identify_languages, train_language_model
from shoptrail.llm.lexicon import learn_lexicon
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.mixing import cyclic_weights, plan_mix
from shoptrail.llm.near_dedup import find_near_duplicates
from shoptrail.llm.packing import pack_sequences, explode_pieces
from shoptrail.llm.quality import BASE_RULES, evaluate_quality
from shoptrail.llm.records import read_records, write_records
from shoptrail.llm.tokenizing import Vocabulary, get_tokenizer_path
from shoptrail.llm.toxicity import score_toxicity
from shoptrail.workspace import new_scratch_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the 25% of documents that are held out from model training."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    base_rules = lit([rule.name for rule in BASE_RULES])
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    return extract_articles(read_corpus(spark, data_dir, "pages"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack byte-level BPE ids into 1,024-token sequences and return each piece with a checksum."""
    vocabulary = Vocabulary.load(
        docs.sparkSession, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    return explode_pieces(pack_sequences(docs, vocabulary)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map document tokens to positions in packed sequences that each preserve the source mix."""
    return packed_pieces(read_corpus(spark, data_dir)).drop("ids")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir), keep="largest")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return find_near_duplicates(read_corpus(spark, data_dir), threshold=0.85)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's allocation in a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    return plan_mix(read_corpus(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)).drop(
        "budget"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the training split's labels."""
    docs = read_corpus(spark, data_dir)
    lexicon = learn_lexicon(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out(),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("matches").alias("n_matches"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and the most restrictive one."""
    return scan_licenses(read_corpus(spark, data_dir))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each document's token ids as a framed record, then read back and checksum the ids."""
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    path = new_scratch_path(spark, "token-records")
    write_records(read_corpus(spark, data_dir), vocabulary, path)
    return read_records(spark, path).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language using a model fitted on the training split."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out(),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )
