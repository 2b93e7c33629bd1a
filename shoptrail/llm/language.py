"""Language identification for multilingual documents, based on Lui, Lau and Baldwin (2014).

Each language is modelled as a distribution over hashed byte n-grams, which assigns every word a
likelihood. A document is a mixture in which each word comes from one language, and the language
shares are estimated by expectation-maximisation. Languages are then added in order of share while
each improves the likelihood by more than a penalty, so that a few foreign-looking words do not make
a document multilingual.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.blocks import (
    BLOCK_BYTES,
    TokenizedBlock,
    lengths_to_offsets,
    build_byte_mask,
    count_words,
    flatten_bytes,
    offsets_to_segment_ids,
    split_words,
    iter_text_blocks,
)
from shoptrail.llm.documents import doc_id, valid_utf8_text
from shoptrail.llm.mixtures import Observations, select_mixtures

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
MAX_LANGUAGES = 128
BACKOFF = 0.02
PENALTY_PER_WORD = 0.05

_LETTER_BYTES = build_byte_mask(
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
)
# Fibonacci hashing multiplier: 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "bucket": pa.int64(), "count": pa.int64()}
)
_SHARE_TYPE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "lang_pred": pa.string(), "score": pa.float64()}
    | {"languages": pa.list_(_SHARE_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and n-gram bucket, relative to the mean over languages."""

    languages: list[str]
    log_ratios: np.ndarray


def _split_letter_runs(texts: pa.Array) -> TokenizedBlock:
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}]", " "
    )
    return split_words(
        *flatten_bytes(pc.if_else(has_letter, normalized, "")), _LETTER_BYTES
    )


def _iter_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the word indices and hash buckets of the space-padded words' n-grams."""
    data, offsets = flatten_bytes(vocabulary)
    padded = np.insert(data, np.repeat(offsets, 2)[1:-1], ord(" ")).astype(np.uint32)
    word_ids = offsets_to_segment_ids(offsets + 2 * np.arange(len(offsets)))
    ngrams = padded
    for shift in range(MAX_NGRAM_LENGTH):
        if shift:
            ngrams = ngrams[:-1] << 8 | padded[shift:]
        valid_starts = np.flatnonzero(word_ids[: len(ngrams)] == word_ids[shift:])
        yield word_ids[valid_starts], (
            ngrams[valid_starts] * _HASH_MULTIPLIER >> (32 - BUCKET_BITS)
        ).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for block in iter_text_blocks(batches):
        for language in block["lang"].unique():
            words = _split_letter_runs(
                block["text"].filter(pc.equal(block["lang"], language))
            )
            word_counts = np.bincount(words.codes).astype(float)
            for word_ids, bucket_ids in _iter_ngrams(words.vocabulary):
                bucket_counts = np.bincount(
                    bucket_ids, word_counts[word_ids], 2**BUCKET_BITS
                )
                counts[language.as_py()] += bucket_counts.astype(np.int64)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            [labels, buckets, bucket_counts[buckets]], schema=_COUNTS_SCHEMA
        )


def train_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train an n-gram model on the full text of every document with a non-null ``lang``.

    Rows are not deduplicated. Languages whose texts contain no letters are skipped. The model uses
    1 MB per language regardless of corpus size. Raises ``ValueError`` if there are more than
    ``max_languages`` languages.
    """
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"), valid_utf8_text()
    ).dropna()
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    counts = labelled_df.mapInArrow(_count_ngrams, from_arrow_schema(_COUNTS_SCHEMA))
    counts = (
        counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    languages = counts["lang"].unique().sort()
    rows = pc.index_in(counts["lang"], languages).to_numpy()
    freqs = np.zeros((len(languages), 2**BUCKET_BITS), np.float32)
    freqs[rows, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    freqs /= freqs.sum(axis=1, keepdims=True)
    mean_freqs = freqs.sum(axis=0) / max(len(languages), 1)
    ratios = np.divide(freqs, mean_freqs, out=np.ones_like(freqs), where=mean_freqs > 0)
    return LanguageModel(
        languages.to_pylist(), np.log((1 - BACKOFF) * ratios + BACKOFF)
    )


def _compute_likelihoods(
    vocabulary: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-word likelihood matrix and each word's fraction of known n-grams.

    Likelihoods are relative to each word's most likely language.
    """
    tables = [*log_ratios, log_ratios.any(axis=0)]
    sums = np.zeros((len(tables), len(vocabulary)), np.float32)
    ngram_counts = 0
    for word_ids, bucket_ids in _iter_ngrams(vocabulary):
        ngram_counts += np.bincount(word_ids, minlength=len(vocabulary))
        for row, table in enumerate(tables):
            sums[row] += np.bincount(word_ids, table[bucket_ids], len(vocabulary))
    # N-grams of different lengths cover the same letters, so average their log-likelihoods.
    log_likelihoods = sums[:-1] / MAX_NGRAM_LENGTH
    return (
        np.exp(np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -30)),
        sums[-1] / ngram_counts,
    )


def _predict_block(
    block: pa.RecordBatch, model: LanguageModel, penalty: float
) -> pa.RecordBatch:
    words = _split_letter_runs(block["text"])
    text_ids, codes, counts = count_words(words)
    shares = np.zeros((block.num_rows, len(model.languages)))
    scores = np.zeros(block.num_rows)
    predicted_ids = np.full(block.num_rows, len(model.languages))
    if model.languages and len(text_ids):
        nonempty_rows, lengths = np.unique(text_ids, return_counts=True)
        likelihoods, word_coverage = _compute_likelihoods(
            words.vocabulary, model.log_ratios
        )
        observations = Observations(
            likelihoods.take(codes, axis=1), counts.astype(np.float32), lengths
        )
        mixtures, confidence = select_mixtures(observations, penalty)
        shares[nonempty_rows], predicted_ids[nonempty_rows] = (
            mixtures.T,
            mixtures.argmax(axis=0),
        )
        text_coverage = observations.total(word_coverage[codes]) / observations.total(
            np.ones(len(codes))
        )
        scores[nonempty_rows] = mixtures.max(axis=0) * confidence * text_coverage

    labels = pa.array([*model.languages, UNDETERMINED])
    rows, language_ids = np.nonzero(shares)
    order = np.lexsort((-shares[rows, language_ids], rows))
    fields = [
        labels.take(language_ids[order]),
        pa.array(shares[rows, language_ids][order]),
    ]
    offsets = lengths_to_offsets(np.count_nonzero(shares, axis=1)).astype(np.int32)
    language_shares = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, type=_SHARE_TYPE)
    )
    return pa.record_batch(
        [block["doc_id"], labels.take(predicted_ids), scores, language_shares],
        schema=_PREDICTIONS_SCHEMA,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty_per_word: float = PENALTY_PER_WORD
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``languages`` (with word shares) per row.

    ``lang_pred`` is the language with the largest share, with ties broken alphabetically. ``score``
    is the product of that share, the confidence that no excluded language fits better, and the
    fraction of the text's n-grams seen in training. Predictions depend only on the text, which is
    read in full in a single scan with no shuffle. Null texts and texts without letters get ``und``
    and a score of 0, as do all texts if the model has no languages. Duplicate rows and null IDs are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    languages = model.languages
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(model.log_ratios)
    block_bytes = min(BLOCK_BYTES, 4 * BLOCK_BYTES // max(len(languages), 1))

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(languages, log_ratios_bc.value)
        for block in iter_text_blocks(batches, block_bytes):
            yield _predict_block(block, local_model, penalty_per_word)

    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        predict_partition, from_arrow_schema(_PREDICTIONS_SCHEMA)
    )
