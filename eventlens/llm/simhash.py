"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012)."""

from itertools import combinations, pairwise

import numpy as np

from eventlens.llm.ragged import gather

BITS = 64


def cumulative_votes(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return prefix sums of weighted bit votes: row ``i`` sums the first ``i`` 64-bit features."""
    bits = np.unpackbits(features.view(np.uint8), bitorder="little").reshape(-1, BITS)
    votes = np.zeros((len(features) + 1, BITS), np.int32)
    np.cumsum(
        (2 * bits.view(np.int8) - 1) * weights[:, None], 0, np.int32, out=votes[1:]
    )
    return votes


def fingerprints(votes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each feature range in constant time per range."""
    return (
        np.packbits(votes[ends] > votes[starts], axis=1, bitorder="little")
        .view("<u8")
        .ravel()
    )


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into blocks. A matching pair differs by at most ``radius // n_blocks``
    bits in at least one block, so each block is indexed under every value within that distance.
    """

    def __init__(self, hashes: np.ndarray, radius: int, n_blocks: int):
        if not 2 <= n_blocks <= BITS or radius < 0:
            raise ValueError("the index needs 2 to 64 blocks and a radius of 0 or more")
        self._stored, self._radius = hashes, radius
        self._blocks = list(
            pairwise(BITS * block // n_blocks for block in range(n_blocks + 1))
        )
        self._tables = []
        for low, high in self._blocks:
            flip_masks = _bit_patterns(high - low, radius // n_blocks)
            keys = (_block(hashes, low, high)[:, None] ^ flip_masks).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored fingerprint index and Hamming distance of each match."""
        matches = []
        for (low, high), (keys, postings) in zip(self._blocks, self._tables):
            query_keys = _block(queries, low, high)
            starts = np.searchsorted(keys, query_keys)
            candidates = gather(
                postings, starts, np.searchsorted(keys, query_keys, "right") - starts
            )
            query_idx = candidates.row_numbers()
            is_match = (
                self._distance(queries[query_idx], candidates.values) <= self._radius
            )
            matches.append(
                query_idx[is_match] * len(self._stored) + candidates.values[is_match]
            )
        query_idx, stored_idx = np.divmod(
            np.unique(np.concatenate(matches)), len(self._stored)
        )
        return query_idx, stored_idx, self._distance(queries[query_idx], stored_idx)

    def _distance(self, queries: np.ndarray, stored_idx: np.ndarray) -> np.ndarray:
        return np.bitwise_count(queries ^ self._stored[stored_idx])


def _block(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >> low & (1 << high - low) - 1).astype(np.uint32)


def _bit_patterns(width: int, max_set_bits: int) -> np.ndarray:
    bit_sets = (
        bits for n in range(max_set_bits + 1) for bits in combinations(range(width), n)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint32)
