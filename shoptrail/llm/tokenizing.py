"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from itertools import product, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptrail.llm.blocks import (
    binary_slices,
    lengths_to_offsets,
    flatten_bytes,
    gather_slices,
)

REMEMBERED_BYTES = 128 << 20
_BYTES_PER_ENTRY = 120
_WORDS_PER_CALL = 256
_PROBE_PARTS = (
    "Word",
    "it's",
    "é",
    "42",
    ".",
    ",!",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "字",
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(directory, name)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that start a whitespace run or are punctuation following a letter.

    Non-ASCII whitespace has a UTF-8 lead byte of 0xC2 or 0xE1 to 0xE3. No boundary is placed after
    a character with one of these lead bytes, so whitespace runs are never split.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    is_space = (current == ord(" ")) | ((current >= ord("\t")) & (current <= ord("\r")))
    is_punct = (
        (current == ord("."))
        | (current == ord(","))
        | (current == ord("!"))
        | (current == ord("?"))
    )
    follows_letter = (previous | 0x20) - ord("a") < 26
    is_boundary[1:-1] = (is_space & (previous > ord(" "))) | (is_punct & follows_letter)
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary


class Encoder:
    """Text encoder that caches token ids per word and calls the tokenizer only on cache misses."""

    def __init__(
        self, tokenizer: Tokenizer, end_id: int, dtype: np.dtype, by_word: bool
    ):
        self._tokenizer, self._end_id = tokenizer, end_id
        self._dtype, self._by_word = dtype, by_word
        self._numbers: dict[bytes, int] = {}
        self._ids = np.empty(0, self._dtype)
        self._spans = np.empty((2, 0), np.int32)
        self._word_bytes = 0

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since words seen first tend to be the most frequent."""
        n_retained = len(self._numbers) // 2
        while len(self._numbers) > n_retained:
            self._word_bytes -= len(self._numbers.popitem()[0]) + _BYTES_PER_ENTRY
        self._spans = self._spans[:, :n_retained]
        self._ids = self._ids[: self._spans.sum(axis=0).max(initial=0)]

    def _ask(
        self, words: list[str], as_one_text: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words and return their concatenated token ids and per-word token counts."""
        if as_one_text:
            encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        else:
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        if as_one_text and not (len(lengths) == len(words) and lengths.all()):
            return self._ask(words, as_one_text=False)
        return np.array(encoding.ids, self._dtype), lengths

    def _learn(self, new_words: pa.Array) -> None:
        """Tokenize new words and append their token ids to the cache.

        Tokenizing one string is twice as fast as tokenizing a list of its words, so plain words (a
        space followed by letters) are concatenated. If the tokenizer splits that string into
        different words, fall back to pre-tokenized input.
        """
        is_plain = pc.match_substring_regex(new_words, r"^ \p{L}+$").to_numpy(
            zero_copy_only=False
        )
        word_values = new_words.to_numpy(zero_copy_only=False)
        batch_size = _WORDS_PER_CALL if self._by_word else 1
        id_chunks = [self._ids]
        next_offset = len(self._ids)
        starts, lengths = spans = np.zeros((2, len(new_words)), np.int32)
        for plain in (True, False):
            indices = np.flatnonzero(is_plain == plain)
            for batch in (
                indices[i : i + batch_size] for i in range(0, len(indices), batch_size)
            ):
                token_ids, lengths[batch] = self._ask(
                    word_values[batch].tolist(), plain
                )
                starts[batch] = next_offset + lengths_to_offsets(lengths[batch])[:-1]
                id_chunks.append(token_ids)
                next_offset += len(token_ids)
        self._ids, self._spans = np.concatenate(id_chunks), np.hstack(
            [self._spans, spans]
        )
        self._word_bytes += len(flatten_bytes(new_words)[0]) + _BYTES_PER_ENTRY * len(
            new_words
        )

    def _spans_of(self, words: pa.Array) -> np.ndarray:
        """Return cache offsets and token counts for distinct ``words``, caching any new ones."""
        cache_keys = words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, cache_keys, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_indices < 0)
        self._learn(words.take(misses).cast(pa.large_string()))
        cache_indices[misses] = len(self._numbers) + np.arange(len(misses))
        self._numbers.update(
            zip(cache_keys[misses], cache_indices[misses].tolist(), strict=True)
        )
        return self._spans.take(cache_indices, axis=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, appending ``end_id`` to each text."""
        while self._word_bytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget_newer_half()
        data, text_bounds = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary_slices(data, word_bounds).dictionary_encode()
        starts, lengths = self._spans_of(words.dictionary).take(
            words.indices.to_numpy(), axis=1
        )
        ids = gather_slices(self._ids, starts, lengths)
        bounds = lengths_to_offsets(lengths)[np.searchsorted(word_bounds, text_bounds)]
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that per-word and full-text encoding agree on probes covering each boundary type."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probes = ["".join(parts) for parts in product(_PROBE_PARTS, repeat=3)]
    probes += [f"of the {token} in a{token}." for token in ("", *added_tokens)]
    full_text_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids + [0] for text in probes
    ]
    per_word_ids, _ = Encoder(tokenizer, 0, np.dtype("<u4"), by_word=True).encode(
        pa.array(probes)
    )
    return np.array_equal(per_word_ids, np.concatenate(full_text_ids))


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition, so executors do not need access to the tokenizer file."""

    shared: Broadcast
    end_id: int
    dtype: np.dtype
    by_word: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer file. ``end_id`` terminates each document; no other token is added.

        The file's truncation and padding settings are ignored. If tokens can span word boundaries,
        texts are encoded whole instead of per word.
        """
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        broadcast = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})
        return cls(broadcast, end_id, dtype, _supports_wordwise_encoding(tokenizer))

    def encoder(self) -> Encoder:
        """Return this process's encoder, creating it on first use.

        Python workers retain broadcast values across tasks, so the encoder and its word cache are
        reused as well.
        """
        worker_state = self.shared.value
        if "encoder" not in worker_state:
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            worker_state["encoder"] = Encoder(
                tokenizer, self.end_id, self.dtype, self.by_word
            )
        return worker_state["encoder"]
