"""Near-duplicate detection using HyperMinHash LSH, verified against the full shingle sets.

1. Each text is sketched once, and texts with identical shingle sets collapse into one node.
2. Nodes with a matching band share a bucket, and each is compared with the bucket's pivot: the node
   with the most collisions across all its buckets, typically the original among its variants. This
   resolves duplicate clusters of any size in linear time.
3. In buckets that still span several components, nodes from different components are compared in
   tiles. No bucket is capped or skipped, and tasks emit only edges that merge components. Buckets
   skewed by a common passage are first pruned of nodes with too many unique shingles to match.

Both comparison stages prefilter on sketches and fetch texts only for the remaining candidate pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    every,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventlens.folders import materialize
from eventlens.llm.columns import (
    bounded_slices,
    document_key,
    text_or_empty,
    sliced_udf,
    temp_column_name,
    struct_array,
    with_struct_fields,
)
from eventlens.llm.components import connected_components
from eventlens.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    band_layout,
    may_reach_threshold,
    compute_registers,
    unpack_registers,
)
from eventlens.llm.lookup import Lookup, broadcast_if_small, build_lookup_entries
from eventlens.llm.ragged import RaggedArray, matrix_to_ragged
from eventlens.llm.shingles import (
    sorted_unique_per_row,
    shingles,
    hash_whitespace_tokens,
)
from eventlens.llm.tables import materialize_compacted
from eventlens.llm.tiles import (
    min_reachable_labels,
    plan_mixed_group_chunks,
    pairwise_intersection_sizes,
    same_group_matrix,
    tiles,
)

SKETCH_SCHEMA = (
    "n_shingles bigint, set_hash binary, registers binary, bands array<bigint>"
)
PAIR_COLUMNS = ["node", "pivot", "chunk"]

# Approximate maximum number of nodes and shingles per chunk (half a tile).
CHUNK_NODES = 512
CHUNK_SHINGLES = 1 << 19

# Above this many chunks per bucket, replicating sketches costs more than counting shingles.
CROWDED_CHUNKS = 16


def near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text's shingle set contains its
    distinct n-grams of ``shingle_words`` words, or a single shingle if the text is shorter. Texts
    match if the Jaccard similarity of their sets is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and ``kept`` is true if that is the row's own id.

    There are no false positives, and a pair exactly at the threshold is missed about once in a
    million times. Rows with no words or no id match nothing and are kept. Rows that share an id are
    each evaluated on their own text, and duplicate rows get the same result. Other columns are
    ignored.
    """
    groups = _find_duplicate_groups(
        documents, SimilarityMatcher(shingle_words, threshold)
    )
    return groups.select("document.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all their columns.

    Kept rows are also deduplicated on id and text.
    """
    groups = _find_duplicate_groups(
        documents, SimilarityMatcher(shingle_words, threshold)
    )
    keep_flags = build_lookup_entries(groups, "document", every("kept").alias("kept"))
    duplicates = Lookup(keep_flags.filter(~col("kept") | (col("load") > 1)))
    unique_rows = duplicates.others(documents, document_key())
    if duplicates.entries.filter("kept").isEmpty():
        return unique_rows
    temp_col = temp_column_name()
    repeated_rows = duplicates.attach(documents, document_key(), temp_col).filter(
        col(temp_col)["kept"]
    )
    return unique_rows.union(
        repeated_rows.withColumn(temp_col, document_key())
        .dropDuplicates([temp_col])
        .drop(temp_col)
    )


class SimilarityMatcher:
    """Executor-side logic for sketching texts and comparing them in pairs or tiles."""

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        self.shingle_words = shingle_words
        self.threshold = threshold
        self._fraction = Fraction(threshold).limit_denominator(1_000_000)
        self._bands = band_layout(threshold)

    def sketch(self, texts: pa.Array) -> pa.Array:
        sets = self._sets(texts)
        registers = compute_registers(sets)
        return struct_array(
            n_shingles=sets.lengths(),
            set_hash=pa.array(
                [xxhash.xxh3_128_digest(row) for row in sets], pa.binary()
            ),
            registers=matrix_to_ragged(registers).to_binary().cast(pa.binary()),
            bands=matrix_to_ragged(band_keys(registers, *self._bands)).to_lists(),
        )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        sets = self._sets(texts)
        return RaggedArray(sets.values.view(np.int64), sets.offsets).to_lists()

    def plausible_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            a = unpack_registers(pairs["registers"])
            b = unpack_registers(pairs["pivot_registers"])
            sizes = pairs["n_shingles"].to_numpy(), pairs["pivot_n_shingles"].to_numpy()
            n_matching = ((a == b) & (a > 0)).sum(axis=1)
            n_occupied = ((a | b) > 0).sum(axis=1)
            is_candidate = may_reach_threshold(
                self.threshold, n_matching, n_occupied, *sizes
            )
            yield pairs.select(PAIR_COLUMNS).filter(is_candidate)

    def linked_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], batch["pivot_text"]):
                pairs = batch[row_slice]
                a, b = self._sets(pairs["text"]), self._sets(pairs["pivot_text"])
                intersection_sizes = [
                    len(np.intersect1d(*sets, assume_unique=True)) for sets in zip(a, b)
                ]
                is_match = self._reaches(
                    np.array(intersection_sizes), a.lengths(), b.lengths()
                )
                yield pairs.select(PAIR_COLUMNS).filter(is_match)

    def plausible_groups(self, tile: pa.Table) -> pa.Table:
        """Regroup a tile's nodes by the cross-component edges that pass the sketch prefilter.

        Each new group's id is its minimum label, so different bands usually give it the same id.
        """
        registers = unpack_registers(tile["registers"].combine_chunks())
        labels = tile["label"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        indexed_registers = matrix_to_ragged(np.arange(BUCKETS) << 16 | registers).keep(
            registers.ravel() > 0
        )
        empty = (registers == 0).astype(np.float32)
        n_occupied = BUCKETS - empty @ empty.T
        pair_mask = same_group_matrix(tile) & (labels[:, None] != labels)
        n_matching = np.where(
            pair_mask, pairwise_intersection_sizes(indexed_registers), 0
        )
        is_candidate = pair_mask & may_reach_threshold(
            self.threshold, n_matching, n_occupied, sizes[:, None], sizes
        )
        nodes = tile.select(["node", "label", "n_shingles"])
        groups = pa.array(min_reachable_labels(is_candidate, labels))
        return nodes.append_column("group", groups).filter(is_candidate.any(axis=1))

    def linked_labels(self, tile: pa.Table) -> pa.Table:
        """Return at most one edge per node, preserving the connectivity of the tile's matches."""
        sets = self._sets(tile["text"].combine_chunks())
        labels = tile["label"].to_numpy()
        is_match = self._reaches(
            pairwise_intersection_sizes(sets), sets.lengths()[:, None], sets.lengths()
        )
        min_labels = min_reachable_labels(is_match & same_group_matrix(tile), labels)
        return pa.table({"label": labels, "lowest": min_labels}).filter(
            labels != min_labels
        )

    def _sets(self, texts: pa.Array) -> RaggedArray:
        return sorted_unique_per_row(
            shingles(hash_whitespace_tokens(texts), self.shingle_words, keep_short=True)
        )

    def _reaches(
        self, intersection_size: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ) -> np.ndarray:
        union_size = size_a + size_b - intersection_size
        return (
            intersection_size * self._fraction.denominator
            >= union_size * self._fraction.numerator
        )


def _find_duplicate_groups(documents: DataFrame, rule: SimilarityMatcher) -> DataFrame:
    texts = documents.select(
        document_key().alias("document"), text_or_empty("text").alias("text")
    )
    sketches = _compute_sketches(texts, rule)
    members = _bucket_members(_select_nodes(sketches))
    candidates = _get_candidates(members, sketches, texts, rule)

    roots = connected_components(_links_to_pivots(members, candidates, rule))
    members = members.join(roots, "node", "left").select(
        "group", "node", coalesce("root", "node").alias("label")
    )
    cross_component_edges = _links_between_labels(members, candidates, rule)
    if cross_component_edges is not None:
        roots = connected_components(roots.union(cross_component_edges))
    return _assign_component_ids(sketches, roots)


def _compute_sketches(texts: DataFrame, rule: SimilarityMatcher) -> DataFrame:
    """Compute each row's sketch, id and, if matchable, ``node``: the first row with the same set."""
    sketches = with_struct_fields(
        texts, sliced_udf(SKETCH_SCHEMA, lambda: rule.sketch)("text")
    ).drop("text")
    sketches = materialize(sketches.withColumn("row", monotonically_increasing_id()))
    is_matchable = col("document.doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = build_lookup_entries(
        sketches.filter(is_matchable), "set_hash", F.min("row").alias("row")
    )
    duplicate_sets = Lookup(distinct_sets.filter(col("load") > 1))
    sketches = duplicate_sets.attach(
        sketches, when(is_matchable, col("set_hash")), "first"
    )
    return sketches.withColumn("node", when(is_matchable, coalesce("first.row", "row")))


def _select_nodes(sketches: DataFrame) -> DataFrame:
    return sketches.filter(col("row") == col("node"))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``group``, ``node`` and ``pivot`` for each non-pivot member of each LSH bucket."""
    entries = nodes.select("node", explode("bands").alias("group"))
    shared_buckets = Lookup(
        build_lookup_entries(entries, "group").filter(col("load") > 1)
    )
    by_node = shared_buckets.matching(entries, col("group"), "bucket").groupBy("node")
    node_buckets = sort_array(collect_list("group")).alias("own")
    collisions = by_node.agg(node_buckets, F.sum("bucket.load").alias("mates"))
    members = materialize_compacted(collisions).select(
        "node", "mates", explode("own").alias("group")
    )
    pivot = F.max(struct("mates", "node"))["node"].alias("pivot")
    members = Lookup(build_lookup_entries(members, "group", pivot)).attach(
        members, col("group"), "bucket"
    )
    return materialize_compacted(
        members.select("group", "node", "bucket.pivot").filter("node != pivot")
    )


def _get_candidates(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, rule: SimilarityMatcher
):
    """Return the text, shingle count and registers of each node that shares a bucket."""
    candidate_ids = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    nodes = _select_nodes(sketches).join(candidate_ids, "node")
    keys = nodes.select(
        col("document").alias("key"),
        "node",
        coalesce("first.load", lit(1)).alias("load"),
    )
    by_document = Lookup(keys, demand=build_lookup_entries(sketches, "document"))
    candidate_texts = by_document.matching(texts, col("document"), "wanted")
    sketched = with_struct_fields(
        candidate_texts, sliced_udf(SKETCH_SCHEMA, lambda: rule.sketch)("text")
    )
    candidates = materialize(
        sketched.select("wanted.*", "text", "n_shingles", "registers")
    )
    if candidates.count() > by_document.count:
        # Rows with the same id and text matched one key. Only multi-row nodes need deduplicating.
        has_duplicates = col("load") > 1
        deduplicated = materialize(
            candidates.filter(has_duplicates).dropDuplicates(["node"])
        )
        candidates = candidates.filter(~has_duplicates).unionByName(deduplicated)
    return candidates.drop("load")


def _links_to_pivots(
    members: DataFrame, candidates: DataFrame, rule: SimilarityMatcher
) -> DataFrame:
    def filter_pairs(pairs: DataFrame, columns: list[str], filter_fn) -> DataFrame:
        pairs = broadcast_if_small(pairs)
        features = candidates.select("node", *columns)
        chunks = pairs.select(col("pivot").alias("node"), "chunk").distinct()
        renames = {"node": "pivot"} | {name: f"pivot_{name}" for name in columns}
        pivots = features.join(chunks, "node").withColumnsRenamed(renames)
        joined = features.join(pairs, "node").join(pivots, ["pivot", "chunk"])
        return joined.mapInArrow(filter_fn, pairs.schema)

    candidate_pairs = filter_pairs(
        _pivot_pairs(members), ["registers", "n_shingles"], rule.plausible_pairs
    )
    return filter_pairs(candidate_pairs, ["text"], rule.linked_pairs).drop("chunk")


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Return distinct (``node``, ``pivot``) pairs, salting skewed pivots with ``chunk``."""
    pairs = members.select("node", "pivot").distinct()
    skewed_pivots = Lookup(
        build_lookup_entries(pairs, "pivot").filter(col("load") > CHUNK_NODES)
    )
    n_chunks = coalesce(ceil(col("busy.load") / CHUNK_NODES), lit(1))
    pairs = skewed_pivots.attach(pairs, col("pivot"), "busy")
    return pairs.withColumn("chunk", pmod(xxhash64("node"), n_chunks)).select(
        PAIR_COLUMNS
    )


def _links_between_labels(
    members: DataFrame, candidates: DataFrame, rule: SimilarityMatcher
) -> DataFrame | None:
    """Find edges between bucket members not connected via the pivot, or None if none can exist."""
    buckets = plan_mixed_group_chunks(members, lit(1), CHUNK_NODES)
    if not buckets.count:
        return None
    skewed_entries = buckets.entries.filter(col("minor_chunks") > CROWDED_CHUNKS)
    if not skewed_entries.isEmpty():
        skewed_buckets = Lookup(
            skewed_entries, demand=build_lookup_entries(members, "group")
        )
        members = _prune_unmatchable_nodes(members, skewed_buckets, candidates, rule)
        buckets = plan_mixed_group_chunks(members, lit(1), CHUNK_NODES)
    candidate_members = tiles(members, buckets, candidates.drop("text")).applyInArrow(
        lambda tile: rule.plausible_groups(tile),
        "node long, label long, n_shingles long, group long",
    )
    candidate_members = materialize_compacted(candidate_members.distinct())
    weight = greatest("n_shingles", lit(CHUNK_SHINGLES // CHUNK_NODES))
    groups = plan_mixed_group_chunks(candidate_members, weight, CHUNK_SHINGLES)
    if not groups.count:
        return None
    return tiles(
        candidate_members, groups, candidates.select("node", "text")
    ).applyInArrow(lambda tile: rule.linked_labels(tile), "label long, lowest long")


def _prune_unmatchable_nodes(
    members: DataFrame,
    skewed_buckets: Lookup,
    candidates: DataFrame,
    rule: SimilarityMatcher,
) -> DataFrame:
    """Remove nodes from skewed buckets if they cannot reach the threshold, even against a single
    node containing every shingle they share with any other node in a skewed bucket."""
    members = skewed_buckets.attach(members, col("group"), "crowd")
    nodes = (
        members.filter("crowd is not null")
        .select("node")
        .distinct()
        .join(candidates, "node")
    )
    hashes = sliced_udf("array<long>", lambda: rule.shingle_sets)("text")
    node_shingles = nodes.select("node", "n_shingles", explode(hashes).alias("shingle"))
    shingle_counts = build_lookup_entries(
        node_shingles,
        "shingle",
        F.min("node").alias("node"),
        F.min("n_shingles").alias("n"),
    )
    unique_counts = shingle_counts.filter(col("load") == 1).groupBy("node", "n").count()
    unmatchable = unique_counts.filter(
        col("n") - col("count") + 1 < rule.threshold * col("n")
    )
    remaining = members.join(unmatchable, "node", "left").filter(
        "crowd is null or n is null"
    )
    return materialize_compacted(remaining.select("group", "node", "label"))


def _assign_component_ids(sketches: DataFrame, roots: DataFrame) -> DataFrame:
    doc_id = col("document.doc_id")
    nodes = build_lookup_entries(
        sketches.filter("node is not null"), "node", F.min(doc_id).alias("id")
    )
    nodes = nodes.join(roots.withColumnRenamed("node", "key"), "key", "left")
    nodes = nodes.withColumn("root", coalesce("root", "key"))
    components = nodes.groupBy(col("root").alias("key")).agg(
        F.sum("load").alias("load"), F.min("id").alias("id")
    )
    labeled_nodes = Lookup(components.filter(col("load") > 1)).matching(
        nodes, col("root"), "name"
    )
    rows = Lookup(labeled_nodes.select("key", "load", "name.id")).attach(
        sketches, col("node"), "name"
    )
    component_id = coalesce("name.id", doc_id)
    return rows.select(
        "document",
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )
