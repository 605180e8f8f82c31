"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in floating-point notation.

The top bits of a hash select its bucket. Each bucket has a 16-bit register that encodes its minimum
hash as the number of leading zeros plus one, followed by the ten bits after the first set bit. An
empty bucket's register is 0.
"""

import math

import numpy as np
import pyarrow as pa

from eventlens.llm.ragged import RaggedArray
from eventlens.llm.shingles import GOLDEN_RATIO, run_start_mask, mix

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of remaining hash bits that a double can represent exactly.
FRACTION_BITS = 53

# Probability that a pair exactly at the threshold shares no LSH band, and the standard errors an
# estimate may fall below the threshold before pruning. Both give similar false-negative rates.
BAND_MISS_PROBABILITY = 1e-6
MAX_STANDARD_ERRORS = 5.5


def compute_registers(hash_sets: RaggedArray) -> np.ndarray:
    """Compute one row of registers per row of hashes. Each row must be sorted in ascending order."""
    buckets = RaggedArray(hash_sets.values >> (64 - BUCKET_BITS), hash_sets.offsets)
    minima = hash_sets.keep(run_start_mask(buckets))
    fractions = (minima.values << BUCKET_BITS) >> (64 - FRACTION_BITS)
    significands, exponents = np.frexp(fractions.astype(np.float64))
    mantissas = (significands * (2 << MANTISSA_BITS)).astype(np.int64) % (
        1 << MANTISSA_BITS
    )
    registers = np.zeros((len(hash_sets), BUCKETS), "<u2")
    registers[minima.row_numbers(), minima.values >> (64 - BUCKET_BITS)] = (
        FRACTION_BITS - exponents + 1
    ) << MANTISSA_BITS | mantissas
    return registers


def unpack_registers(packed: pa.Array) -> np.ndarray:
    return RaggedArray.of_bytes(packed).values.view("<u2").reshape(-1, BUCKETS)


def band_layout(threshold: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands within the miss probability at ``threshold``."""
    for width in range(16, 0, -1):
        p_miss = max(1 - threshold**width, BAND_MISS_PROBABILITY)
        n_bands = (
            math.ceil(math.log(BAND_MISS_PROBABILITY) / math.log(p_miss))
            if p_miss < 1
            else math.inf
        )
        if n_bands * width <= BUCKETS:
            return n_bands, width
    raise ValueError(f"{BUCKETS} registers cannot find pairs of similarity {threshold}")


def band_keys(registers: np.ndarray, n_bands: int, width: int) -> np.ndarray:
    """Return a signed 64-bit key for each LSH band of each sketch."""
    bands = _densify(registers)[:, : n_bands * width].reshape(-1, n_bands, width)
    keys = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_RATIO
    for position in range(width):
        keys = mix(keys ^ bands[:, :, position])
    return keys.view(np.int64)


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. The mantissa divides each power of
    two into equal intervals, and two minima collide if they fall into the same interval.
    """
    rate_a = size_a / BUCKETS
    rate_b = size_b / BUCKETS
    rate = rate_a + rate_b
    interval_sum = sum(
        low * (np.exp(-rate * low) - np.exp(-2 * rate * low))
        for low in 0.5 ** np.arange(1, 33)
    )
    return BUCKETS * rate_a * rate_b / rate * interval_sum / (1 << MANTISSA_BITS)


def estimate_jaccard(n_matching, n_occupied, size_a, size_b) -> np.ndarray:
    """Estimate Jaccard similarity as the number of matching registers, minus expected collisions,
    divided by the number of buckets occupied in either sketch."""
    return (n_matching - expected_collisions(size_a, size_b)) / n_occupied


def may_reach_threshold(
    threshold: float, n_matching, n_occupied, size_a, size_b
) -> np.ndarray:
    """Return a mask of pairs whose set sizes and estimated similarity do not rule out ``threshold``."""
    size_a, size_b = np.broadcast_arrays(size_a, size_b)
    lower_bound = threshold - MAX_STANDARD_ERRORS * np.sqrt(
        threshold * (1 - threshold) / n_occupied
    )
    mask = np.minimum(size_a, size_b) + 1 > threshold * np.maximum(size_a, size_b)
    mask &= n_matching >= lower_bound * n_occupied
    estimate = estimate_jaccard(
        n_matching[mask], n_occupied[mask], size_a[mask], size_b[mask]
    )
    mask[mask.copy()] = estimate >= lower_bound[mask]
    return mask


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first occupied one in its fixed probe sequence (Shrivastava,
    2017). Otherwise short texts would collide on bands of empty buckets."""
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = registers[rows, source_buckets[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return dense


_DENSIFICATION_ORDER = (
    mix(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64) * GOLDEN_RATIO)
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)
