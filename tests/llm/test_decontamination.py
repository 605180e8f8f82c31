import math
import re
from collections import Counter

import numpy as np
import pytest

from eventlens.llm import queries
from eventlens.llm.decontamination import (
    FULL_WEIGHT,
    SCAN_CHUNK_SIZE,
    MatchRule,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from eventlens.llm.simhash import HammingIndex, fingerprints, cumulative_votes
from eventlens.llm.tables import read_corpus_table
from tests.llm.corpus import prose, replace_words

ITEM_SCHEMA = "item_id long, text string"


def shingles_of(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def brute_force_best_windows(texts: list[str], items: list[str]) -> dict[tuple, tuple]:
    """Return the best window's start and similarity for each (text, item) pair scoring at least 0.8."""
    item_frequency = Counter(
        shingle for item in set(items) for shingle in set(shingles_of(item))
    )

    def sum_weights(counts: Counter) -> int:
        return sum(
            math.ceil(FULL_WEIGHT / max(item_frequency[s], 1) ** 0.5)
            for s in counts.elements()
        )

    best_windows = {}
    for doc_id, doc_shingles in enumerate(map(shingles_of, texts)):
        for item_id, item_shingles in enumerate(map(shingles_of, items)):
            for start in reversed(range(len(doc_shingles))):
                a = Counter(doc_shingles[start : start + len(item_shingles)])
                b = Counter(item_shingles)
                similarity = sum_weights(a & b) / max(sum_weights(a), sum_weights(b))
                if similarity >= best_windows.get((doc_id, item_id), (0, 0.8))[1]:
                    best_windows[doc_id, item_id] = start, similarity
    return best_windows


@pytest.mark.parametrize("radius, n_blocks", [(3, 4), (17, 6), (9, 3)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, n_blocks):
    rng = np.random.default_rng(1)
    indexed_hashes = rng.integers(0, 2**64, 300, np.uint64)
    bit_flips = [
        rng.choice(64, radius + n % 2, replace=False).tolist() for n in range(300)
    ]
    query_hashes = indexed_hashes ^ np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    matches = HammingIndex(indexed_hashes, radius, n_blocks).search(query_hashes)
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert np.array_equal(matches[:2], expected) and len(matches[0]) >= 150


def test_fingerprint_is_weighted_majority_of_each_bit():
    votes = cumulative_votes(
        np.array([0b111, 0b011, 0b110, 0b100], np.uint64), np.int32([9, 3, 1, 1])
    )
    assert fingerprints(votes, np.array([1, 2]), np.array([4, 4])).tolist() == [
        0b011,
        0b100,
    ]


@pytest.mark.parametrize("block_shingles", [MatchRule.block_shingles, 400])
def test_benchmark_matches_agree_with_brute_force(documents, table, block_shingles):
    instruction = prose(50, 25)
    items = [
        prose(1, 14),
        prose(2, 60),
        *(f"{instruction} {prose(n, 12)}" for n in (3, 4, 5, 6)),
    ]
    passages = [
        items[0],
        items[0].upper().replace(" ", "!! "),
        replace_words(items[1], 30),
        items[1].replace(" ", " 555 ", 1),
        replace_words(items[1], 10, 20, 30, 40),
        f"{items[2]}\n{items[0]} {items[2]}",
        f"{instruction} {prose(7, 12)}",
        "",
    ]
    texts = [
        f"{prose(100 + n, n * 5)} {text} {prose(200, 9)}"
        for n, text in enumerate(passages)
    ]
    texts.append(items[1].partition(" ")[2])
    rule = MatchRule(block_shingles=block_shingles)
    rows = find_benchmark_matches(
        documents(*texts), table(ITEM_SCHEMA, *enumerate(items)), rule
    ).collect()
    matches = {
        (row.doc_id, row.item_id): (row.first_word, row.similarity) for row in rows
    }
    assert matches == brute_force_best_windows(texts, items)
    assert {doc_id for doc_id, _ in matches} == {0, 1, 2, 3, 5, 8}


def collect_contamination_matches(
    documents, table, texts: list[str], items: list[str]
) -> dict[tuple, tuple]:
    rows = find_benchmark_matches(
        documents(*texts), table(ITEM_SCHEMA, *enumerate(items))
    ).collect()
    return {(row.doc_id, row.item_id): (row.first_word, row.similarity) for row in rows}


def test_matches_agree_with_brute_force_for_every_single_word_edit(documents, table):
    # The benchmark items and their edited copies are synthetic.
    items = [prose(n, 29 + n % 4) for n in range(20)]
    texts = []
    expected = {}
    for item_id, item in enumerate(items):
        edits = [replace_words(item, position) for position in range(len(item.split()))]
        edits = [f"{prose(100, 3)} {edit} {prose(101, 3)}" for edit in edits]
        for (edit_index, _), window in brute_force_best_windows(edits, [item]).items():
            expected[len(texts) + edit_index, item_id] = window
        texts += edits
    assert len(expected) == len(texts)
    assert collect_contamination_matches(documents, table, texts, items) == expected


def test_finds_matches_with_skewed_shingle_weights(documents, table):
    # Synthetic cases: one high-weight shingle is changed, or many low-weight shingles are omitted.
    items = [f"{prose(50, 30)} {prose(n, 1)}" for n in range(16)]
    items += [f"{prose(n, 40)} {prose(51, 20)}" for n in range(16, 32)]
    texts = [replace_words(items[0], 30), prose(16, 40)]
    matches = collect_contamination_matches(documents, table, texts, items)
    assert matches == brute_force_best_windows(texts, items)
    assert set(matches) == {*((0, n) for n in range(16)), (1, 16)}


def test_windows_cross_chunk_boundaries_but_not_document_boundaries(documents, table):
    item_words = prose(1, 40).split()
    head = " ".join(item_words[:20] * 3)
    tail = " ".join(item_words[20:] * 3)
    texts = [f"{prose(2, SCAN_CHUNK_SIZE - 10)} {' '.join(item_words)}", head, tail]
    matches_df = find_benchmark_matches(
        documents(*texts).coalesce(1), table(ITEM_SCHEMA, (7, " ".join(item_words)))
    )
    assert matches_df.collect() == [(0, 7, SCAN_CHUNK_SIZE - 10, 40, 0, 1.0)]


def test_handles_edge_cases_in_documents_and_benchmark(
    odd_documents, table, with_clashes, tiny_broadcasts
):
    excerpt = " ".join(prose(1, 40).split()[5:25])
    items = [
        (1, excerpt),
        (1, excerpt),
        (2, excerpt),
        (None, prose(4, 30)),
        (3, None),
        (4, "one"),
    ]
    benchmark_df = with_clashes(table(ITEM_SCHEMA, *items))

    rows = flag_contaminated(odd_documents, benchmark_df).collect()
    flagged = sorted((row.doc_id, row.item_ids) for row in rows if row.contaminated)
    assert flagged == [(1, [1, 2]), (1, [1, 2]), (2, [1, 2]), (9, [None])]
    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (
        odd_documents.columns,
        len(rows) - 4,
    )


def test_handles_empty_tables(documents, table):
    assert flag_contaminated(documents("a b"), table(ITEM_SCHEMA)).collect() == [
        (0, False, [], 0.0)
    ]
    assert (
        flag_contaminated(documents(), table(ITEM_SCHEMA, (1, prose(1, 20)))).collect()
        == []
    )


def test_benchmark_leaks_flags_only_contaminated_sample_documents(
    spark, sample_dir, sample_texts
):
    items = read_corpus_table(spark, sample_dir, "benchmark").collect()
    rows = queries.benchmark_leaks(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.contaminated for row in rows)
    for row in rows:
        doc_shingles = set(shingles_of(sample_texts[row.doc_id]))
        overlap_ratios = {
            item_id: np.mean([s in doc_shingles for s in shingles_of(text)])
            for item_id, text in items
        }
        assert {
            item_id for item_id, ratio in overlap_ratios.items() if ratio == 1
        } <= set(row.item_ids)
        assert all(overlap_ratios[item_id] >= 0.75 for item_id in row.item_ids)
