"""Detect documents that contain an exact or near-exact copy of a benchmark item.

Texts are compared as word shingles, ignoring case and punctuation. Shingles that occur in many items
are down-weighted, so shared instructions contribute little. The similarity of two passages is their
shared weight divided by the larger of their total weights.

An item-length window slides over each document one word at a time and is truncated at the end of the
document. Each item is indexed by its *anchors* (prefix filtering): enough of its rarest shingles that
the rest cannot reach the threshold on their own. Windows containing an anchor are verified by exact
similarity, so there are no false negatives. SimHash distance is reported but not used for matching,
since a few high-weight shingles can give similar passages very different fingerprints.

The search never shuffles documents. Items are broadcast in size-bounded blocks, and the documents
are scanned once per block.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from eventlens.folders import materialize
from eventlens.llm.columns import document_key, text_or_empty, sliced_udf
from eventlens.llm.lookup import Lookup, build_lookup_entries
from eventlens.llm.offsets import with_offsets
from eventlens.llm.ragged import RaggedArray
from eventlens.llm.shingles import hash_alphanumeric_tokens, shingles
from eventlens.llm.simhash import fingerprints, cumulative_votes

MATCHES_SCHEMA = "array<struct<item_id long, first_word long, n_words long, distance int, similarity double>>"
ARROW_MATCH_TYPE = pa.struct(
    {
        **dict.fromkeys(["item_id", "first_word", "n_words"], pa.int64()),
        "distance": pa.int32(),
        "similarity": pa.float64(),
    }
)

# Weight of a shingle that occurs in at most one item.
FULL_WEIGHT = 256

# Per-item index overhead, measured in shingles, that counts toward the block size.
ITEM_OVERHEAD = 128

# Number of window start positions scanned at a time.
SCAN_CHUNK_SIZE = 1 << 13

FILTER_BITS = 22


@dataclass(frozen=True)
class MatchRule:
    """Match settings. A window matches an item if their similarity is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 2_000_000


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the most similar window for each matching pair of document row and benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, and the
    window's zero-based ``first_word``, ``n_words``, Hamming ``distance`` and ``similarity``. Ties go
    to the earliest window. On either side, null texts and texts shorter than one shingle never
    match. Ids may be null, and items with the same id are treated as versions of one item.
    """
    return _find_block_matches(documents, benchmark, rule).select(
        "document.doc_id", inline("matches")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return one row per document row: ``doc_id``, ``contaminated``, the sorted ``item_ids`` it
    matches, and the highest ``similarity`` (0 if none). See :func:`find_benchmark_matches`.
    """
    item_ids = array_distinct(flatten(collect_set("matches.item_id")))
    entries = build_lookup_entries(
        _find_block_matches(documents, benchmark, rule),
        "document",
        sort_array(item_ids).alias("item_ids"),
        F.max(array_max("matches.similarity")).alias("similarity"),
    )
    lookup = Lookup(
        entries,
        8 * F.size("item_ids"),
        demand=build_lookup_entries(documents, document_key()),
    )
    joined = lookup.attach(documents.select("doc_id", "text"), document_key(), "found")
    return joined.select(
        "doc_id",
        col("found").isNotNull().alias("contaminated"),
        coalesce("found.item_ids", array()).alias("item_ids"),
        coalesce("found.similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that match any item, keeping all columns. See :func:`find_benchmark_matches`."""
    entries = build_lookup_entries(
        _find_block_matches(documents, benchmark, rule), "document"
    )
    lookup = Lookup(entries, demand=build_lookup_entries(documents, document_key()))
    return lookup.others(documents, document_key())


def _find_block_matches(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the ``document`` key and ``matches`` of each matching row, once per item block."""
    if rule.shingle_words < 1 or not 0 < rule.threshold <= 1:
        raise ValueError("shingles need a word, and the threshold must lie in (0, 1]")

    def search_block(items: DataFrame) -> DataFrame:
        index = _ItemIndex(items.toArrow(), rule)
        matches = sliced_udf(MATCHES_SCHEMA, lambda: index.search)(
            text_or_empty("text")
        )
        matches_df = documents.select(
            document_key().alias("document"), explode(array(matches)).alias("matches")
        )
        return materialize(matches_df.filter(F.size("matches") > 0))

    return reduce(DataFrame.union, map(search_block, _item_blocks(benchmark, rule)))


def _item_blocks(benchmark: DataFrame, rule: MatchRule) -> list[DataFrame]:
    items = _weighted_items(benchmark, rule.shingle_words)
    size = F.size("shingles") + ITEM_OVERHEAD
    n_blocks = math.ceil((items.agg(F.sum(size)).first()[0] or 0) / rule.block_shingles)
    if n_blocks <= 1:
        return [items]
    items = materialize(with_offsets(items, ["number"], {"before": size}))
    return [
        items.filter(f"before div {rule.block_shingles} = {n}") for n in range(n_blocks)
    ]


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's shingles, weighted by the inverse square root of their item frequency."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes = shingles(hash_alphanumeric_tokens(texts), shingle_words)
        return RaggedArray(hashes.values.view(np.int64), hashes.offsets).to_lists()

    items = benchmark.select(
        monotonically_increasing_id().alias("number"),
        col("item_id").cast("long"),
        sliced_udf("array<long>", lambda: hash_shingles)(text_or_empty("text")).alias(
            "shingles"
        ),
    )
    postings = materialize(items).withColumn("content", xxhash64("shingles"))
    postings = postings.select(
        "number", "item_id", "content", explode("shingles").alias("shingle")
    )
    frequencies = build_lookup_entries(
        postings, "shingle", count_distinct("content").alias("n_items")
    )
    postings = Lookup(frequencies.filter(col("load") > 1)).attach(
        postings, col("shingle"), "common"
    )
    weight = ceil(FULL_WEIGHT / sqrt(coalesce("common.n_items", lit(1))))
    features = collect_list(struct("shingle", weight.cast("int").alias("weight")))
    return materialize(
        postings.groupBy("number", "item_id").agg(
            features["shingle"].alias("shingles"), features["weight"].alias("weights")
        )
    )


class _ItemIndex:
    """An inverted index from anchor shingles to the benchmark items in one block."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        self._width = rule.shingle_words
        self._threshold = rule.threshold
        self._ids = items["item_id"].to_pylist()
        signed_hashes = RaggedArray.of_lists(items["shingles"].combine_chunks())
        self._shingles = RaggedArray(
            signed_hashes.values.view(np.uint64), signed_hashes.offsets
        )
        self._weights = RaggedArray.of_lists(items["weights"].combine_chunks())

        self._known, first_indices, shingle_ids, counts = np.unique_all(
            self._shingles.values
        )
        self._known_weights = self._weights.values[first_indices]
        self._may_be_known = np.zeros(1 << FILTER_BITS, bool)
        self._may_be_known[self._known >> (64 - FILTER_BITS)] = True

        self._prints = np.zeros(len(self._ids), np.uint64)
        is_anchor = RaggedArray(np.zeros(len(shingle_ids), bool), signed_hashes.offsets)
        for item, frequencies in enumerate(
            RaggedArray(counts[shingle_ids], signed_hashes.offsets)
        ):
            weights = self._weights[item]
            most_frequent_first = np.argsort(-frequencies)
            self._prints[item] = _fingerprint(self._shingles[item], weights)
            cumulative_fractions = weights[most_frequent_first].cumsum() / weights.sum()
            is_anchor[item][most_frequent_first] = (
                cumulative_fractions >= rule.threshold
            )
        anchors = shingle_ids[is_anchor.values]
        item_rows = signed_hashes.row_numbers()[is_anchor.values]
        self._anchored_items = RaggedArray.of_lengths(
            item_rows[np.argsort(anchors)],
            np.bincount(anchors, minlength=len(self._known)),
        )
        self._is_anchor = self._anchored_items.lengths() > 0

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the best match per item id for each text."""
        best: list[dict] = [{} for _ in range(len(texts))]
        for row, start, length, item, distance, similarity in self._verified(texts):
            match = (-similarity, start, length + self._width - 1, distance)
            item_id = self._ids[item]
            best[row][item_id] = min(match, best[row].get(item_id, match))
        rows = [
            [(id_, *rest, -neg_sim) for id_, (neg_sim, *rest) in by_id.items()]
            for by_id in best
        ]
        return pa.array(rows, pa.list_(ARROW_MATCH_TYPE))

    def _verified(self, texts: pa.Array) -> Iterator[tuple]:
        if not self._ids:
            return
        max_item_length = self._shingles.lengths().max()
        hashes = shingles(hash_alphanumeric_tokens(texts), self._width)
        positions, shingle_ids = self._look_up(hashes.values)
        rows = np.unique(
            hashes.offsets.searchsorted(
                positions[self._is_anchor[shingle_ids]], "right"
            )
            - 1
        )
        hashes = hashes.take(rows)
        doc_indices = hashes.row_numbers()
        remaining = hashes.offsets[doc_indices + 1] - np.arange(len(doc_indices))
        for chunk_start in range(0, len(doc_indices), SCAN_CHUNK_SIZE):
            chunk = slice(chunk_start, chunk_start + SCAN_CHUNK_SIZE + max_item_length)
            for start, *match in self._windows(
                hashes.values[chunk], remaining[chunk][:SCAN_CHUNK_SIZE]
            ):
                doc_index = doc_indices[chunk_start + start]
                yield rows[doc_index], int(
                    chunk_start + start - hashes.offsets[doc_index]
                ), *match

    def _windows(self, hashes: np.ndarray, remaining: np.ndarray) -> Iterator[tuple]:
        """Yield ``(start, length, item, distance, similarity)`` for each matching window.
        ``remaining`` holds the number of shingles left in the document at each start position.
        """
        positions, shingle_ids = self._look_up(hashes)
        weights = np.full(len(hashes), FULL_WEIGHT, np.int32)
        weights[positions] = self._known_weights[shingle_ids]
        weight_cumsum = _prefix_sums(weights)
        for item, first, last in self._anchor_ranges(positions, shingle_ids):
            item_shingles = self._shingles[item]
            low = max(first - len(item_shingles) + 1, 0)
            high = last + len(item_shingles)
            starts = np.arange(low, min(last + 1, len(remaining)))
            ends = starts + np.minimum(remaining[starts], len(item_shingles))
            # Upper bound on the overlap, since every repeat of a shingle in the window is counted.
            overlap_cumsum = _prefix_sums(
                weights[low:high] * np.isin(hashes[low:high], item_shingles)
            )
            overlap = overlap_cumsum[ends - low] - overlap_cumsum[starts - low]
            window_weights = weight_cumsum[ends] - weight_cumsum[starts]
            may_match = (
                overlap / np.maximum(window_weights, self._weights[item].sum())
                >= self._threshold
            )
            for start, end in zip(starts[may_match].tolist(), ends[may_match].tolist()):
                window = hashes[start:end], weights[start:end]
                similarity = self._similarity(item, *window)
                if similarity >= self._threshold:
                    distance = int(
                        _fingerprint(*window) ^ self._prints[item]
                    ).bit_count()
                    yield start, end - start, item, distance, similarity

    def _anchor_ranges(
        self, positions: np.ndarray, shingle_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Return each item with an anchor in ``shingle_ids``, and its first and last anchor position."""
        shingle_ids, lows, highs = _merge_ranges_by_key(
            shingle_ids, positions, positions
        )
        items = self._anchored_items.take(shingle_ids)
        anchor_indices = items.row_numbers()
        return zip(
            *_merge_ranges_by_key(
                items.values, lows[anchor_indices], highs[anchor_indices]
            )
        )

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of hashes that occur in any item, and their indices in ``_known``."""
        candidates = np.flatnonzero(self._may_be_known[hashes >> (64 - FILTER_BITS)])
        shingle_ids = np.searchsorted(self._known, hashes[candidates]) % len(
            self._known
        )
        is_known = self._known[shingle_ids] == hashes[candidates]
        return candidates[is_known], shingle_ids[is_known]

    def _similarity(self, item: int, hashes: np.ndarray, weights: np.ndarray) -> float:
        window_counts = Counter(zip(hashes.tolist(), weights.tolist()))
        item_counts = Counter(
            zip(self._shingles[item].tolist(), self._weights[item].tolist())
        )
        overlap = sum(
            weight * count
            for (_, weight), count in (window_counts & item_counts).items()
        )
        return overlap / int(max(weights.sum(), self._weights[item].sum()))


def _fingerprint(hashes: np.ndarray, weights: np.ndarray) -> np.uint64:
    return fingerprints(cumulative_votes(hashes, weights), [0], [-1])[0]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _merge_ranges_by_key(
    keys: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys with the minimum of ``lows`` and maximum of ``highs`` for each."""
    order = np.argsort(keys)
    keys, starts = np.unique(keys[order], return_index=True)
    return (
        keys,
        np.minimum.reduceat(lows[order], starts),
        np.maximum.reduceat(highs[order], starts),
    )
