"""Vectorized 64-bit hashing of words and shingles (word n-grams) over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventlens.llm.ragged import RaggedArray, gather

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Words up to this length are hashed in vectorized 8-byte blocks; longer words one at a time.
SHORT_WORD_BYTES = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Hash the tokens delimited by ASCII whitespace, lowercasing only A to Z."""
    text = RaggedArray.of_bytes(pc.ascii_lower(texts))
    return _words(
        text, (text.values != 0x20) & ~_in_char_range(text.values, "\t", "\r")
    )


def hash_alphanumeric_tokens(texts: pa.Array) -> RaggedArray:
    """Hash the Unicode alphanumeric tokens, ignoring case."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    text = RaggedArray.of_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    data = text.values
    return _words(
        text,
        _in_char_range(data, "a", "z")
        | _in_char_range(data, "0", "9")
        | (data >= 0x80),
    )


def shingles(
    words: RaggedArray, width: int, *, keep_short: bool = False
) -> RaggedArray:
    """Return the hashes of each text's ``width``-word shingles, in text order.

    With ``keep_short``, a text with at least one word but fewer than ``width`` yields one shingle.
    """
    n_words, padding = words.lengths(), width - 1
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    n_windows = max(len(padded) - padding, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for position in range(width):
        hashes = hashes * GOLDEN_RATIO + padded[position : position + n_windows]
    starts = words.offsets[:-1] + padding * np.arange(len(words))
    return gather(
        mix(hashes), starts, np.maximum(n_words - padding, (n_words > 0) & keep_short)
    )


def sorted_unique_per_row(rows: RaggedArray) -> RaggedArray:
    """Return each row's distinct values in ascending order."""
    rows = RaggedArray(rows.values.copy(), rows.offsets)
    for row in rows:
        row.sort()
    return rows.keep(run_start_mask(rows))


def run_start_mask(rows: RaggedArray) -> np.ndarray:
    """Return a mask of the values that start a row or differ from the previous value."""
    mask = np.ones(len(rows.values), bool)
    mask[1:] = rows.values[1:] != rows.values[:-1]
    mask[rows.first_positions()] = True
    return mask


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _words(text: RaggedArray, word_mask: np.ndarray) -> RaggedArray:
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[text.offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    lengths = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - starts
    return RaggedArray(
        _hash_spans(text.values, starts, lengths), np.searchsorted(starts, text.offsets)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO
    pending = np.arange(len(starts))
    for offset in range(0, SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        block = uint64_view[starts[pending] + offset] << excess_bits
        hashes[pending] = mix(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
