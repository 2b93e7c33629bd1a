"""Supervised learning of a lexicon of abusive terms and weights for their misspellings."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    left,
    length,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.blocks import count_words, iter_text_blocks
from shoptrail.llm.documents import doc_id, text_hash, valid_utf8_text
from shoptrail.llm.fuzzy import STEM_WILDCARD, MAX_WORD_LENGTH
from shoptrail.llm.toxicity import Lexicon, ReadBlock, normalize_terms
from shoptrail.workspace import materialize

MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000
MAX_ALLOWLIST_WORDS = 100_000
SEED_WEIGHT = 0.9
# Ignore lower weights so that weak matches do not accumulate in long texts.
MIN_WEIGHT = 0.15

# Minimum credit for a word to become a term. Each toxic example contributes one unit.
MIN_CREDIT = 0.5
CREDIT_ROUNDS = 30

STEM_LENGTHS = (5, 6, 7, 8)
MIN_STEM_WORDS = 5
MIN_STEM_WEIGHT = 0.75

# Prior weight multipliers for misspellings at edit distances 1 and 2, and the minimum term length
# required for each distance.
MISSPELLING_WEIGHTS = (0.75, 0.5)
MISSPELLING_LENGTHS = (5, 8)
# Strength of that prior, as a pseudocount of observed spellings.
PRIOR_SPELLINGS = 3

# Common English insults, used to bootstrap corpora with few or no labels.
SEED_TERMS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron "
    "pathetic scum scumbag stupid trash worthless"
).split()

_WORD_COUNTS_SCHEMA = pa.schema(
    {"word": pa.string(), "example": pa.int64(), "count": pa.int64()}
)


def build_lexicon(terms: Mapping[str, float]) -> Lexicon:
    """Build a lexicon from weighted terms using the default misspelling weights."""
    tiers = list(zip(MISSPELLING_WEIGHTS, MISSPELLING_LENGTHS, strict=True))
    return Lexicon(
        {
            term: (
                weight,
                *(
                    weight * factor
                    for factor, min_length in tiers
                    if len(term) >= min_length
                ),
            )
            for term, weight in terms.items()
        }
    )


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_df = labels.select(doc_id(), col("toxic").cast("int").alias("toxic")).dropna()
    deduped_df = valid_df.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    return materialize(
        deduped_df.orderBy(xxhash64("doc_id")).limit(max_examples), "drawn-labels"
    )


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield word counts per toxic example and document frequencies over the clean examples.

    Document frequency rows have a null ``example``.
    """
    for block in iter_text_blocks(batches):
        tokenized = ReadBlock.of(block["text"])
        text_ids, codes, counts = count_words(tokenized.words)
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        example_hashes = block["text_hash"].take(text_ids[is_toxic])
        columns = [
            tokenized.spellings.take(codes[is_toxic]),
            example_hashes,
            counts[is_toxic],
        ]
        yield pa.record_batch(columns, schema=_WORD_COUNTS_SCHEMA)
        clean_codes, doc_freqs = np.unique(codes[~is_toxic], return_counts=True)
        columns = [
            tokenized.spellings.take(clean_codes),
            pa.nulls(len(clean_codes), pa.int64()),
            doc_freqs,
        ]
        yield pa.record_batch(columns, schema=_WORD_COUNTS_SCHEMA)


def _assign_credits(occurrences: pd.DataFrame) -> pd.Series:
    """Distribute one unit of credit per toxic example among the candidate terms it contains.

    Each term's share is proportional to the square root of its total credit. A rare word that only
    co-occurs with real insults therefore gets almost no credit, even in a text with many near
    duplicates, while insults that usually co-occur do not suppress each other.
    """
    term_ids, words = pd.factorize(occurrences["word"])
    example_ids, _ = pd.factorize(occurrences["example"])
    credits = np.bincount(term_ids, occurrences["count"])
    for _ in range(CREDIT_ROUNDS):
        weights = np.sqrt(credits[term_ids])
        credits = np.bincount(
            term_ids, weights / np.bincount(example_ids, weights)[example_ids]
        )
    return pd.Series(credits, words)


def _select_candidates(
    occurrences_df: DataFrame,
    vocabulary_df: DataFrame,
    toxic_rate: float,
    seeds: list[str],
    max_terms: int,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return counts for seeds and mostly toxic words, and the latter's occurrences in toxic examples."""
    is_mostly_toxic = (
        col("toxic") / (col("toxic") + col("clean")) >= (1 + toxic_rate) / 2
    )
    has_valid_length = length("word").between(
        1, MAX_WORD_LENGTH - len(MISSPELLING_WEIGHTS)
    )
    is_seed = col("word").isin(seeds)
    candidates_df = vocabulary_df.where(
        is_seed | ((col("toxic") > 1) & is_mostly_toxic & has_valid_length)
    )
    candidates_df = candidates_df.orderBy(~is_seed, desc("toxic"), "word").limit(
        len(seeds) + max_terms
    )
    matched_df = (
        occurrences_df.dropna()
        .join(broadcast(candidates_df.where(is_mostly_toxic)), "word", "left_semi")
        .distinct()
    )
    term_counts = candidates_df.toArrow().to_pandas().set_index("word")
    term_counts = term_counts.reindex(term_counts.index.union(seeds), fill_value=0)
    return term_counts, matched_df.toArrow().to_pandas().sort_values(
        ["word", "example"]
    )


def _build_word_lexicon(
    term_counts: pd.DataFrame, occurrences: pd.DataFrame, seeds: list[str]
) -> Lexicon:
    """Build a lexicon from the seeds and the words with enough credit, weighted by precision."""
    is_seed = term_counts.index.isin(seeds)
    is_selected = is_seed | (
        _assign_credits(occurrences).reindex(term_counts.index) >= MIN_CREDIT
    )
    # For a learned word, discount the one example that caused it to be selected.
    true_positives = term_counts["toxic"] + np.where(is_seed, SEED_WEIGHT, -1)
    weights = is_selected * true_positives / (term_counts.sum(axis=1) + 1)
    weights = weights[weights >= MIN_WEIGHT].sort_values(ascending=False, kind="stable")
    standalone_weights = _estimate_standalone_weights(
        term_counts.loc[weights.index],
        occurrences[occurrences["word"].isin(weights.index)],
        seeds,
    )
    return Lexicon(
        build_lexicon(weights.to_dict()).weights, alone=standalone_weights.to_dict()
    )


def _estimate_standalone_weights(
    term_counts: pd.DataFrame, occurrences: pd.DataFrame, seeds: list[str]
) -> pd.Series:
    """Estimate each term's precision when it is the only match in a text.

    Learned terms use their pooled precision as the prior; seeds use ``SEED_WEIGHT``.
    """
    single_matches = occurrences[
        occurrences.groupby("example")["count"].transform("sum") == 1
    ]
    toxic_counts = (
        single_matches["word"].value_counts().reindex(term_counts.index, fill_value=0)
    )
    total_counts = toxic_counts + term_counts["clean"]
    is_seed = term_counts.index.isin(seeds)
    learned_prior = (toxic_counts[~is_seed].sum() + SEED_WEIGHT) / (
        total_counts[~is_seed].sum() + 1
    )
    return (toxic_counts + np.where(is_seed, SEED_WEIGHT, learned_prior)) / (
        total_counts + 1
    )


def _learn_stems(vocabulary_df: DataFrame, max_terms: int) -> Lexicon:
    """Learn prefixes whose words are nearly all associated with toxicity, to cover unseen forms."""
    stem_length = explode(lit(list(STEM_LENGTHS))).alias("length")
    toxic_word_count = count_if(col("toxic") > col("clean"))
    stems = (
        vocabulary_df.select("*", stem_length)
        .where(length("word") > col("length"))
        .groupBy(left("word", "length").alias("stem"))
        .agg(
            toxic_word_count.alias("words"),
            (toxic_word_count / (count("*") + 1)).alias("weight"),
            F.sum("clean"),
        )
        .where((col("words") >= MIN_STEM_WORDS) & (col("weight") >= MIN_STEM_WEIGHT))
        .orderBy(desc("words"), "stem")
        .take(max_terms)
    )
    return Lexicon(
        {stem + STEM_WILDCARD: (weight,) for stem, _, weight, _ in stems},
        alone={
            stem + STEM_WILDCARD: weight / (clean_count + 1)
            for stem, _, weight, clean_count in stems
        },
    )


def _find_fuzzy_matches(vocabulary_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the words that match the lexicon, with the ``term`` index and number of ``edits``."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = lexicon.trie()
        for batch in batches:
            term_ids, edits = trie.nearest(batch["word"].to_numpy(zero_copy_only=False))
            batch = batch.append_column("term", pa.array(term_ids))
            yield batch.append_column("edits", pa.array(edits)).filter(term_ids >= 0)

    schema = "word string, toxic long, clean long, term long, edits long"
    return materialize(vocabulary_df.mapInArrow(match_partition, schema), "near-terms")


def _estimate_misspelling_weights(
    base_lexicon: Lexicon, matches_df: DataFrame, toxic_rate: float, seeds: list[str]
) -> dict[str, list[float]]:
    """Estimate weights for unseen spellings from those that occur exactly once (Good, 1953).

    Seeds use the default misspelling weights as their prior. Learned terms use a prior pooled
    across all learned terms.
    """
    singletons = matches_df.where(col("toxic") + col("clean") == 1).groupBy(
        "term", "edits"
    )
    weights = [list(row) for row in base_lexicon.weights.values()]
    total_counts, toxic_counts = np.zeros(
        (2, len(weights), len(MISSPELLING_WEIGHTS) + 1)
    )
    for term_id, edits, *counts in singletons.agg(count("*"), F.sum("toxic")).collect():
        total_counts[term_id, edits], toxic_counts[term_id, edits] = counts
    excess_toxic = np.maximum(toxic_counts - toxic_rate * total_counts, 0) / (
        1 - toxic_rate
    )
    is_learned = ~np.isin(list(base_lexicon.weights), seeds)
    pooled_rates = (excess_toxic[is_learned].sum(axis=0) + 1) / (
        total_counts[is_learned].sum(axis=0) + 1
    )
    for term_id, row in enumerate(weights):
        for edits in range(1, len(row)):
            prior = row[edits] * (pooled_rates[edits] if is_learned[term_id] else 1)
            weighted_sum = (
                row[0] * excess_toxic[term_id, edits] + PRIOR_SPELLINGS * prior
            )
            weight = float(
                weighted_sum / (total_counts[term_id, edits] + PRIOR_SPELLINGS)
            )
            row[edits] = weight if weight >= MIN_WEIGHT else 0.0
    return dict(zip(base_lexicon.weights, weights, strict=True))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seeds: Sequence[str] = SEED_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_allowlist_words: int = MAX_ALLOWLIST_WORDS,
) -> Lexicon:
    """Extend and reweight ``seeds`` using documents and their ``toxic`` flags from ``labels``.

    Training uses the full texts of a deterministic sample of at most ``max_examples`` labelled IDs.
    It adds up to ``max_terms`` words and ``max_terms`` stems, and allowlists the
    ``max_allowlist_words`` most frequent benign words that fuzzy-match them. Labels containing
    nulls are ignored, and an ID with conflicting labels is treated as toxic. Duplicate toxic texts
    count once. With no examples, the lexicon contains only the seeds.
    """
    sample_df = _sample_labels(labels, max_examples)
    toxic_count, total_count = sample_df.agg(count_if("toxic"), count("*")).first()
    examples_df = docs.select(doc_id(), text_hash(), valid_utf8_text()).join(
        broadcast(sample_df), "doc_id"
    )
    occurrences_df = materialize(
        examples_df.mapInArrow(
            _count_word_occurrences, from_arrow_schema(_WORD_COUNTS_SCHEMA)
        ),
        "word-uses",
    )
    clean_count = F.sum(when(isnull("example"), col("count")).otherwise(0)).alias(
        "clean"
    )
    vocabulary_df = occurrences_df.groupBy("word").agg(
        count_distinct("example").alias("toxic"), clean_count
    )
    vocabulary_df = materialize(vocabulary_df, "labelled-vocabulary")

    toxic_rate = (toxic_count + 1) / (total_count + 2)
    seeds = sorted(set(normalize_terms(seeds)))
    word_lexicon = _build_word_lexicon(
        *_select_candidates(
            occurrences_df, vocabulary_df, toxic_rate, seeds, max_terms
        ),
        seeds,
    )
    stem_lexicon = _learn_stems(vocabulary_df, max_terms)
    base_lexicon = Lexicon({**word_lexicon.weights, **stem_lexicon.weights})
    matches_df = _find_fuzzy_matches(vocabulary_df, base_lexicon)
    benign_df = matches_df.where(col("clean") >= col("toxic")).orderBy(
        desc("clean"), "word"
    )
    return Lexicon(
        _estimate_misspelling_weights(base_lexicon, matches_df, toxic_rate, seeds),
        frozenset(
            {row["word"] for row in benign_df.take(max_allowlist_words)}
            - set(base_lexicon.weights)
        ),
        {**word_lexicon.alone, **stem_lexicon.alone},
    )
