"""Process a partition's texts block by block as flat NumPy and Arrow arrays.

Each block's words are dictionary-encoded, so expensive steps run once per distinct word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``block_bytes`` of ``text``, plus one full document."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            split_indices = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
            for start, end in pairwise([0, *split_indices, batch.num_rows]):
                yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``values[offsets[i]:offsets[i + 1]]`` for each i."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the slices ``values[start:start + length]``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return values[indices]


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


SPACE = build_byte_mask(b" \t\n\v\f\r")


@dataclass(frozen=True)
class TokenizedBlock:
    """Dictionary-encoded words. Text i contains ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray


def split_words(
    data: np.ndarray, text_offsets: np.ndarray, word_byte_mask: np.ndarray
) -> TokenizedBlock:
    """Tokenize each text from :func:`flatten_bytes` into runs of bytes in ``word_byte_mask``."""
    is_word_byte = word_byte_mask[data]
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = text_offsets[text_offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_data = data[is_word_byte]
    words = binary_slices(
        word_data,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
    )
    encoded = words.dictionary_encode()
    word_starts = np.flatnonzero(is_word_start)
    code_offsets = np.searchsorted(word_starts, text_offsets)
    return TokenizedBlock(
        encoded.dictionary, encoded.indices.to_numpy(), code_offsets, word_starts
    )


def count_words(block: TokenizedBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word code and count of each distinct word per text, in text order."""
    vocab_size = max(len(block.vocabulary), 1)
    pair_keys, counts = np.unique(
        offsets_to_segment_ids(block.bounds) * vocab_size + block.codes,
        return_counts=True,
    )
    return pair_keys // vocab_size, pair_keys % vocab_size, counts
