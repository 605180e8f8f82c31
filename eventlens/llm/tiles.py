"""Tiled pairwise comparison within groups, with bounded task size and no row per pair."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventlens.llm.lookup import Lookup, broadcast_if_small
from eventlens.llm.ragged import RaggedArray

MATRIX_COLUMNS = 2048

# Approximate number of small groups packed into a tile to amortize the per-tile Python call.
GROUPS_PER_TILE = 16


def plan_mixed_group_chunks(
    members: DataFrame, weight: Column, capacity: int
) -> Lookup:
    """Plan the chunks for each ``group`` with more than one distinct ``label``.

    Each chunk has a total weight of about ``capacity``. The major (highest-weight) label gets
    dedicated chunks. A group ``is_small`` if ``GROUPS_PER_TILE`` such groups fit in half a chunk.
    """
    label_stats = members.groupBy("group", "label").agg(
        F.sum(weight).alias("weight"), count("*").alias("load")
    )
    chunk_plan = label_stats.groupBy(col("group").alias("key")).agg(
        F.sum("load").alias("load"),
        F.max(struct("weight", "label"))["label"].alias("major"),
        ceil(F.max("weight") / capacity).alias("major_chunks"),
        ceil((F.sum("weight") - F.max("weight")) / capacity).alias("minor_chunks"),
        (F.sum("weight") * GROUPS_PER_TILE <= capacity / 2).alias("is_small"),
    )
    return Lookup(chunk_plan.filter(col("minor_chunks") > 0), demand=chunk_plan)


def tiles(members: DataFrame, chunk_plan: Lookup, payload: DataFrame) -> GroupedData:
    """Join members to ``payload`` on ``node`` and group them into tiles of two chunks.

    Any two members of a group with different labels share a tile. Major-label chunks are never
    paired with each other, so cost is linear for a large group dominated by one label. Small
    groups are packed into shared tiles; :func:`same_group_matrix` masks out cross-group pairs.
    """
    n_minor = col("plan.minor_chunks")
    n_major = col("plan.major_chunks")
    is_major = col("label") == col("plan.major")
    salt = xxhash64("node")
    chunk = when(is_major, n_minor + pmod(salt, n_major)).otherwise(pmod(salt, n_minor))
    partners = sequence(
        lit(0), when(is_major, n_minor).otherwise(n_minor + n_major) - 1
    )
    with_plan = broadcast_if_small(chunk_plan.matching(members, col("group"), "plan"))
    tile_rows = with_plan.join(payload, "node")
    tile_rows = tile_rows.withColumn("partner", explode(array_remove(partners, chunk)))
    group_hash = xxhash64("group")
    n_packs = chunk_plan.count // GROUPS_PER_TILE + 1
    pack = when(col("plan.is_small"), pmod(group_hash, n_packs)).otherwise(group_hash)
    tile_key = {
        "pack": pack,
        "low": least(chunk, "partner"),
        "high": greatest(chunk, "partner"),
    }
    return tile_rows.withColumns(tile_key).drop("plan", "partner").groupBy(*tile_key)


def same_group_matrix(tile: pa.Table) -> np.ndarray:
    """Return a boolean matrix marking the row pairs in a tile that belong to the same group."""
    groups = tile["group"].to_numpy()
    return groups[:, None] == groups


def pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return the matrix of intersection sizes for all pairs of rows.

    Values must be distinct within each row. Only off-diagonal entries are meaningful.
    """
    order = np.argsort(sets.values)
    _, value_counts = np.unique(sets.values[order], return_counts=True)
    rows_by_value = RaggedArray.of_lengths(sets.row_numbers()[order], value_counts)
    shared_idx = np.flatnonzero(value_counts > 1)
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(shared_idx), MATRIX_COLUMNS):
        block = rows_by_value.take(shared_idx[start : start + MATRIX_COLUMNS])
        incidence = np.zeros((len(sets), len(block)), np.float32)
        incidence[block.values, block.row_numbers()] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes


def min_reachable_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's connected component. ``adjacency`` is symmetric."""
    min_labels = labels.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(labels):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_labels[frontier], unvisited[frontier] = labels[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_labels
