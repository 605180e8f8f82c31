import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list

from eventlens.llm import hyperminhash, near_duplicates, queries
from eventlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from eventlens.llm.ragged import matrix_to_ragged
from eventlens.llm.shingles import sorted_unique_per_row
from eventlens.llm.tiles import tiles
from eventlens.plans import get_query_sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, replace_words, words_of

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(
    texts: dict[int, str], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(text.translate(ASCII_LOWERCASE_TABLE))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        n_common = len(shingles[a] & shingles[b])
        if n_common and 100 * n_common >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted((n, len(shingles[n]), labels[n], labels[n] == n) for n in texts)


def sketch_pairs(n_pairs: int, n_common: int, n_unique: int) -> list[np.ndarray]:
    hashes = np.random.default_rng(1).integers(
        0, 2**64, (n_pairs, n_common + 2 * n_unique), np.uint64
    )
    sides = hashes[:, : n_common + n_unique], hashes[:, n_unique:]
    return [
        hyperminhash.compute_registers(sorted_unique_per_row(matrix_to_ragged(side)))
        for side in sides
    ]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b0001_1000000001 << 42
    hashes = np.array([[min_hash, min_hash + (1 << 54)]], np.uint64)
    registers = hyperminhash.compute_registers(matrix_to_ragged(hashes))[0]
    assert registers[3] == (3 + 1) << 10 | 0b1000000001
    assert np.count_nonzero(registers) == 1


def test_expected_collisions_match_observed_for_disjoint_sets():
    a, b = sketch_pairs(4000, 0, 1000)
    expected = hyperminhash.expected_collisions(np.array(1000), np.array(1000))
    assert ((a == b) & (a > 0)).sum(axis=1).mean() == pytest.approx(expected, rel=0.2)


@pytest.mark.parametrize("common, own", [(8, 1), (80, 10), (2400, 300)])
def test_pairs_at_threshold_share_a_band_and_pass_jaccard_prefilter(common, own):
    a, b = sketch_pairs(1000, common, own)
    layout = hyperminhash.band_layout(0.8)
    sizes = np.full(1000, common + own)
    counts = ((a == b) & (a > 0)).sum(axis=1), ((a | b) > 0).sum(axis=1), sizes, sizes
    assert (
        (hyperminhash.band_keys(a, *layout) == hyperminhash.band_keys(b, *layout))
        .any(1)
        .all()
    )
    assert hyperminhash.estimate_jaccard(*counts).mean() == pytest.approx(0.8, abs=0.01)
    assert hyperminhash.may_reach_threshold(0.8, *counts).all()


def test_duplicate_groups_query_matches_brute_force_and_sql(
    spark, sample_dir, sample_texts
):
    expected = brute_force_near_duplicates(sample_texts, 3, 85)
    groups_df = queries.duplicate_groups(spark, sample_dir)
    assert sorted(groups_df.collect()) == expected
    assert_same_rows(
        groups_df.toArrow(),
        run_sql(get_query_sql(queries.duplicate_groups), sample_dir),
    )
    assert not all(is_kept for *_, is_kept in expected)


def test_finds_all_matches_in_skewed_buckets(documents, monkeypatch, tiny_broadcasts):
    monkeypatch.setattr(near_duplicates, "CHUNK_NODES", 16)
    monkeypatch.setattr(near_duplicates, "CHUNK_SHINGLES", 3200)
    rng, base = random.Random(1), prose(1, 120)
    # These variants share many LSH bands with the base text and each other, but each one
    # reaches the similarity threshold only with its partner.
    variants = [
        replace_words(base, *rng.sample(range(120), 4), tag=f"v{n}") for n in range(40)
    ]
    partners = [replace_words(text, rng.randrange(120), tag="p") for text in variants]
    near_copies = [replace_words(base, n, tag="c") for n in range(0, 120, 3)]
    chain = [
        replace_words(prose(2, 120), *range(0, 10 * n, 10)) for n in range(0, 12, 2)
    ]
    texts = [base, *variants, *partners, *near_copies, *chain]

    actual = sorted(near_duplicate_groups(documents(*texts)).collect())
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 5, 80)
    assert 20 < sum(row.kept for row in actual) < 50


def test_variants_and_texts_with_shared_passage_skip_tiling(documents, monkeypatch):
    def tiles_spy(members, groups, payload):
        tiles_df = tiles(members, groups, payload)
        tiled_rows.append(tiles_df.agg(collect_list("node").alias("nodes")).collect())
        return tiles_df

    tiled_rows = []
    for name, value in {
        "tiles": tiles_spy,
        "CHUNK_NODES": 2,
        "CROWDED_CHUNKS": 0,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    original, passage = prose(1, 200), prose(2, 70)
    # Each variant is a near-duplicate of the original, but not of the other variants.
    variants = [replace_words(original, n, n + 60, n + 120) for n in range(5, 60, 2)]
    overlapping = [f"{passage} {prose(10 + n, 25)}" for n in range(60)]
    texts = [
        *variants[:9],
        original,
        *variants[9:],
        *overlapping,
        replace_words(overlapping[0], 94),
    ]

    actual = sorted(near_duplicate_groups(documents(*texts)).collect())
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 5, 80)
    assert sum(row.kept for row in actual) == 61
    assert len({node for rows in tiled_rows for row in rows for node in row.nodes}) <= 2


def test_groups_in_same_tile_are_evaluated_independently():
    matcher = near_duplicates.SimilarityMatcher(5, 0.8)
    text = prose(1, 200)
    texts = pa.array(
        [*(replace_words(text, n) for n in (10, 20, 20, 30)), prose(2, 9), text]
    )
    nodes = [1, 2, 2, 3, 4, 5]
    sketches = matcher.sketch(texts)
    columns = {name: sketches.field(name) for name in ("n_shingles", "registers")}
    columns |= {
        "group": [7, 7, 8, 8, 9, 9],
        "node": nodes,
        "label": nodes,
        "text": texts,
    }
    tile = pa.table(columns)

    for evaluate in (matcher.plausible_groups, matcher.linked_labels):
        assert evaluate(tile) == pa.concat_tables(
            evaluate(tile[n : n + 2]) for n in (0, 2, 4)
        )
    assert matcher.linked_labels(tile).to_pydict() == {
        "label": [2, 3],
        "lowest": [1, 2],
    }


def test_text_column_is_shuffled_only_for_comparison(documents, planned_steps):
    texts = [prose(1, 200), replace_words(prose(1, 200), 7), prose(2, 200)]
    actual = sorted(near_duplicate_groups(documents(*texts)).collect())
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)), 5, 80)
    exchanges = [
        name
        for name, schema in planned_steps
        if "Exchange" in name and "text:string" in schema
    ]
    assert exchanges == ["Exchange", "Exchange"]


def test_skewed_pivot_pairs_are_split_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK_NODES", 50)
    members_df = spark.range(2, 412).selectExpr(
        "id as node", "if(id < 402, 0L, 1L) as pivot"
    )
    pairs = near_duplicates._pivot_pairs(members_df.union(members_df)).collect()
    assert sorted((pair.node, pair.pivot) for pair in pairs) == sorted(
        members_df.collect()
    )
    chunk_sizes = Counter((pair.pivot, pair.chunk) for pair in pairs)
    assert (
        chunk_sizes[1, 0] == 10
        and len(chunk_sizes) == 9
        and max(chunk_sizes.values()) < 100
    )


def test_grouping_handles_duplicate_rows_and_nulls(table):
    text, other = prose(1, 104), prose(2, 104)
    head_edit = replace_words(text, 0)
    tail_edit = replace_words(text, 103)
    rows = (
        [(5, text)] * 3
        + [(3, head_edit)] * 2
        + [(4, tail_edit), (4, other), (None, text), (1, None)]
    )
    groups_df = near_duplicate_groups(
        table(DOCUMENT_SCHEMA, *((*row, None, None) for row in rows))
    )
    assert Counter(map(tuple, groups_df.collect())) == {
        (5, 100, 3, False): 3,
        (3, 100, 3, True): 2,
        (4, 100, 3, False): 1,
        (4, 100, 4, True): 1,
        (None, 100, None, True): 1,
        (1, 0, 1, True): 1,
    }


def test_threshold_is_inclusive_and_only_ascii_case_is_ignored(documents):
    words = prose(1, 22).split()
    texts = [
        " ".join(words),
        " ".join(words[:19]),
        " ".join(words[4:]),
        "É b",
        "é b",
        "é \tB",
    ]
    groups_df = near_duplicate_groups(
        documents(*texts), shingle_words=3, threshold=0.85
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
    ]


def test_grouping_handles_edge_case_rows(odd_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    dropped = {row.doc_id: row.component_id for row in rows if not row.kept}
    assert dropped == {2: 1, 2**63 - 1: -(2**63)}
    assert {row.doc_id for row in rows if row.n_shingles == 0} == {3, 4, 5}


def test_drop_near_duplicates_keeps_one_row_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected = [1, 3, 4, 5, 6, 7, 8, 9, 9, None, -(2**63)]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_groups(documents):
    assert near_duplicate_groups(documents()).collect() == []
