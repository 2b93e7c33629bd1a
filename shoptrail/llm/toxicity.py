"""Document toxicity scoring based on fuzzy lexicon matches and their context.

Each match contributes the term's weight at that edit distance, multiplied by a context score.
Insults directed at the reader get full weight, while quoted or reported ones are down-weighted.
The document score is the probability that at least one match is abusive.
"""

import string
import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.blocks import (
    TokenizedBlock,
    binary_slices,
    lengths_to_offsets,
    build_byte_mask,
    flatten_bytes,
    offsets_to_segment_ids,
    split_words,
    iter_text_blocks,
)
from shoptrail.llm.documents import doc_id, valid_utf8_text
from shoptrail.llm.fuzzy import LexiconTrie

CONTEXT_WORDS = 5

# Second-person and reported-speech cues in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself dich dir dein deine toi vous votre eres usted".split()
)
REPORTING_WORDS = (
    "said says wrote called calling quote quoted word term insult slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra"
).split()

# Baseline log-odds that a match is abusive, followed by the adjustment for each context type.
PLAIN_ODDS = 1.8
ADDRESSED_ODDS = 1.5
REPORTED_ODDS = -1.5
QUOTED_ODDS = -3.0

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)
_LETTERS = build_byte_mask(string.ascii_lowercase.encode())
_WORD_BYTES = build_byte_mask((string.ascii_lowercase + string.digits + "@$*").encode())
_WORD_BYTES[0x80:] = True
# Full-width Latin letters and mathematical bold, italic and script letters.
_STYLED_LETTER = r"[\x{FF21}-\x{FF5A}\x{1D400}-\x{1D6A3}]"

# Applied in order: strip invisible characters, normalize quotation marks, then replace other
# non-ASCII symbols with spaces.
_REWRITES = (
    (r"\p{Cf}", ""),
    ("[“”„«»]", '"'),
    (r"(^|[\s(])['‘]([^'‘’\x22\n]+)['’]", r'\1"\2"'),
    (r"[^\x00-\x7F\p{L}\p{M}]", " "),
)

_MATCH_TYPE = pa.struct(
    {"word_no": pa.int64(), "word": pa.string(), "term": pa.string()}
    | {"edits": pa.int64(), "context": pa.float64()}
)
_SCORES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "score": pa.float64(), "matches": pa.list_(_MATCH_TYPE)}
)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize styled letters and collapse runs of the same letter to at most two.

    Accents are preserved because they distinguish words. An accent change counts as a normal edit.
    """
    is_styled = pc.match_substring_regex(words, _STYLED_LETTER)
    normalized = (
        unicodedata.normalize("NFKC", w).lower()
        for w in words.filter(is_styled).to_pylist()
    )
    words = pc.replace_with_mask(words, is_styled, pa.array(normalized, words.type))
    letters, bounds = flatten_bytes(words)
    is_repeat = (
        (np.diff(letters) == 0)
        & (np.diff(offsets_to_segment_ids(bounds)) == 0)
        & _LETTERS[letters[1:]]
    )
    keep_mask = np.ones(len(letters), bool)
    keep_mask[2:] = ~(is_repeat[:-1] & is_repeat[1:])
    return binary_slices(
        letters[keep_mask], lengths_to_offsets(keep_mask)[bounds]
    ).cast(pa.large_string())


def normalize_terms(terms: Iterable[str]) -> list[str]:
    """Normalize lexicon terms for comparison with normalized document words."""
    return _normalize_words(pa.array(terms, pa.large_string())).to_pylist()


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with weights indexed by edit distance; larger distances do not match.

    A term ending in ``*`` is a stem. ``innocent`` is an allowlist of legitimate words that never
    match. For terms that occasionally appear in clean text, ``alone`` caps the weight when the term
    is the document's only match.
    """

    weights: Mapping[str, Sequence[float]]
    innocent: frozenset[str] = frozenset()
    alone: Mapping[str, float] = field(default_factory=dict)

    def trie(self) -> LexiconTrie:
        """Build a trie of the terms, indexed by their order in ``weights``."""
        max_edits = [len(term_weights) - 1 for term_weights in self.weights.values()]
        return LexiconTrie(normalize_terms(self.weights), max_edits)


@dataclass(frozen=True)
class ReadBlock:
    """A block of lowercased, tokenized texts with the normalized form of each distinct word."""

    data: np.ndarray
    text_bounds: np.ndarray
    words: TokenizedBlock
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "ReadBlock":
        """Normalize texts and split them into words on whitespace and punctuation.

        ``@`` and ``$`` count as letters except at the end of a word, and ``*`` except at either end.
        """
        texts = pc.utf8_lower(texts)
        for pattern, replacement in _REWRITES:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        data, text_bounds = flatten_bytes(texts)
        words = split_words(data, text_bounds, _WORD_BYTES)
        trimmed = pc.ascii_rtrim(words.vocabulary.cast(pa.large_string()), "@$*")
        trimmed = pc.ascii_ltrim(trimmed, "*")
        letters, bounds = flatten_bytes(trimmed)
        normalized = _normalize_words(
            binary_slices(_LEETSPEAK_TABLE[letters], bounds).cast(pa.large_string())
        )
        normalized = pc.if_else(pc.ascii_is_decimal(trimmed), trimmed, normalized)
        return cls(data, text_bounds, words, normalized)

    def is_one_of(self, words: Sequence[str]) -> np.ndarray:
        """Return a mask of the block's distinct words that appear in ``words``."""
        mask = pc.is_in(
            self.spellings, _normalize_words(pa.array(words, pa.large_string()))
        )
        return mask.to_numpy(zero_copy_only=False)

    def _near(
        self, cues: Sequence[str], positions: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        window = positions[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
        window = window.clip(
            self.words.bounds[doc_indices, None],
            self.words.bounds[doc_indices + 1, None] - 1,
        )
        return self.is_one_of(cues)[self.words.codes[window]].any(axis=1)

    def _quoted(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each word is inside quotes on its line, or on a line starting with ``>``."""
        offsets = self.words.first_bytes[positions]
        quotes = np.flatnonzero(self.data == ord('"'))
        line_bounds = np.union1d(
            np.flatnonzero(self.data == ord("\n")), self.text_bounds
        )
        line = np.searchsorted(line_bounds, offsets, "right")
        start, current, end = (
            np.searchsorted(quotes, x)
            for x in (line_bounds[line - 1], offsets, line_bounds[line])
        )
        line_start = line_bounds[line - 1] + (
            self.data[line_bounds[line - 1]] == ord("\n")
        )
        return ((current - start) % 2 == 1) & (end > current) | (
            self.data[line_start] == ord(">")
        )

    def context_scores(
        self, positions: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Return the probability, based on context, that each word at ``positions`` is abusive.

        ``doc_indices`` gives the index of each word's document within the block.
        """
        addressed = ADDRESSED_ODDS * self._near(
            SECOND_PERSON_WORDS, positions, doc_indices
        )
        reported = REPORTED_ODDS * self._near(REPORTING_WORDS, positions, doc_indices)
        log_odds = (
            PLAIN_ODDS
            + reported
            + np.where(self._quoted(positions), QUOTED_ODDS, addressed)
        )
        return 1 / (1 + np.exp(-log_odds))


def _score_block(
    block: pa.RecordBatch, lexicon: Lexicon, trie: LexiconTrie
) -> pa.RecordBatch:
    parsed = ReadBlock.of(block["text"])
    terms = list(lexicon.weights)
    normalized_words = parsed.spellings.to_numpy(zero_copy_only=False)
    term_ids, edits = trie.nearest(normalized_words)
    weights = np.zeros(len(term_ids))
    for code in np.flatnonzero(term_ids >= 0):
        if normalized_words[code] not in lexicon.innocent:
            weights[code] = lexicon.weights[terms[term_ids[code]]][edits[code]]

    positions = np.flatnonzero((weights > 0)[parsed.words.codes])
    doc_indices = np.searchsorted(parsed.words.bounds, positions, "right") - 1
    codes = parsed.words.codes[positions]
    context = parsed.context_scores(positions, doc_indices)
    counts = np.bincount(doc_indices, minlength=len(block))
    single_match_caps = np.array([lexicon.alone.get(term, 1) for term in terms])[
        term_ids[codes]
    ]
    abuse_probs = (
        np.minimum(
            weights[codes], np.where(counts[doc_indices] == 1, single_match_caps, 1)
        )
        * context
    )
    clean_log_probs = np.bincount(doc_indices, np.log1p(-abuse_probs), len(block))
    fields = [
        pa.array(positions - parsed.words.bounds[doc_indices]),
        parsed.words.vocabulary.take(codes).cast(pa.string()),
        pa.array(terms, pa.string()).take(term_ids[codes]),
        pa.array(edits[codes]),
        pa.array(context),
    ]
    bounds = lengths_to_offsets(counts).astype(np.int32)
    matches = pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, type=_MATCH_TYPE)
    )
    return pa.record_batch(
        [block["doc_id"], 1 - np.exp(clean_log_probs), matches], schema=_SCORES_SCHEMA
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the ``matches`` in text order for each row.

    Scoring depends only on the text, which is read in full in one scan with no shuffle. Null, empty
    or unmatched text scores 0. Ties in edit distance resolve to the first term. Duplicate rows and
    null ids are preserved. Other columns are ignored, and empty input produces empty output.
    """
    lexicon = replace(lexicon, innocent=frozenset(normalize_terms(lexicon.innocent)))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = lexicon.trie()
        return (
            _score_block(block, lexicon, trie) for block in iter_text_blocks(batches)
        )

    return docs.select(doc_id(), valid_utf8_text()).mapInArrow(
        score_partition, from_arrow_schema(_SCORES_SCHEMA)
    )
