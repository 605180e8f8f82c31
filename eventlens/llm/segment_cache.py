"""Per-task cache that avoids re-tokenizing repeated text segments."""

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from eventlens.llm.ragged import RaggedArray

# The cache is cleared once it exceeds either limit.
MAX_SEGMENTS = 600_000
MAX_BYTES = 16 << 20


class SegmentCache:
    """Encodes texts by concatenating their segments' token ids, caching the ids per segment.

    ``encode`` maps an array of binary segments to one row of token ids per segment.
    """

    def __init__(self, encode: Callable[[pa.Array], RaggedArray]):
        self._encode = encode
        self._forget()

    def encode(self, texts: RaggedArray, split_mask: np.ndarray) -> RaggedArray:
        """Return each text's token ids, splitting before every byte set in ``split_mask``.

        No token may span a split.
        """
        split_mask[texts.first_positions()] = True
        starts = np.flatnonzero(split_mask)
        segments = RaggedArray(texts.values, np.append(starts, len(texts.values)))
        dict_encoded = segments.to_binary().dictionary_encode()
        rows = self._rows_of(dict_encoded.dictionary)
        ids = self._ids.take(rows[dict_encoded.indices.to_numpy()])
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)]
        )

    def _rows_of(self, segments: pa.Array) -> np.ndarray:
        if len(self._rows) > MAX_SEGMENTS or self._bytes > MAX_BYTES:
            self._forget()
        keys = segments.to_numpy(zero_copy_only=False)
        rows = np.fromiter(map(self._rows.get, keys, repeat(-1)), np.int64, len(keys))
        misses = np.flatnonzero(rows < 0)
        if len(misses):
            rows[misses] = len(self._rows) + np.arange(len(misses))
            self._rows.update(zip(keys[misses], rows[misses].tolist()))
            uncached_segments = segments.take(misses)
            cached_ids = self._ids
            new_ids = self._encode(uncached_segments)
            self._bytes += uncached_segments.nbytes
            self._ids = RaggedArray(
                np.concatenate([cached_ids.values, new_ids.values], dtype=np.int32),
                np.concatenate(
                    [cached_ids.offsets, cached_ids.offsets[-1] + new_ids.offsets[1:]]
                ),
            )
        return rows

    def _forget(self) -> None:
        self._rows: dict[bytes, int] = {}
        self._ids = RaggedArray.of_lengths(np.empty(0, np.int32), [])
        self._bytes = 0
