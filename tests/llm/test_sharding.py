import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import queries, sharding
from eventlens.llm.offsets import with_offsets
from eventlens.llm.sharding import Boundary, minimax_cuts, plan_shards, write_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS

GROUP_SIZES = st.integers(1, 9) | st.integers(1, 300)


def optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    offsets = [0, *accumulate(sizes)]

    @cache
    def solve(end: int, shards: int) -> int:
        if shards == 1 or end == 0:
            return offsets[end]
        return min(
            max(solve(cut, shards - 1), offsets[end] - offsets[cut])
            for cut in range(end)
        )

    return solve(len(sizes), n_shards)


def shard_sizes(
    sizes: list[int], n_shards: int, fetched: list | None = None
) -> list[int]:
    boundaries = [
        Boundary(n, offset, n) for n, offset in enumerate([0, *accumulate(sizes)])
    ]

    def fetch_boundaries(indices):
        (fetched if fetched is not None else []).extend(indices)
        return [boundaries[index] for index in indices]

    cuts = [*minimax_cuts(boundaries[-1], n_shards, fetch_boundaries), boundaries[-1]]
    return [end.bytes - start.bytes for start, end in pairwise(cuts)]


@settings(deadline=None, max_examples=400)
@given(st.lists(GROUP_SIZES, min_size=1, max_size=40), st.integers(1, 9))
def test_cuts_minimize_max_shard_size(sizes, n_shards):
    with patch.object(sharding, "FAN_OUT", 3):
        actual = shard_sizes(sizes, n_shards)
    assert max(actual) == optimal_max_shard_size(sizes, n_shards)
    assert (len(actual), sum(actual)) == (
        min(n_shards, len(sizes)),
        sum(sizes),
    ) and min(actual) > 0
    assert actual == shard_sizes(sizes, n_shards)


def test_equal_size_groups_are_distributed_evenly():
    assert set(shard_sizes([10] * 1001, 40)) == {250, 260}


def test_oversized_group_leaves_other_shards_balanced():
    assert (
        shard_sizes([1] * 300 + [5000] + [1] * 600, 10)
        == [100] * 3 + [5000] + [100] * 6
    )


def test_fetches_only_a_small_subset_of_boundaries():
    sizes = random.Random(1).choices(range(16, 5000), k=300_000)
    fetched = []
    actual = shard_sizes(sizes, 8, fetched)
    assert max(actual) - min(actual) < 2 * 5000 and len(fetched) < 6000


def test_shard_plan_query_colocates_duplicates_and_preserves_order(
    spark, sample_dir, sample_texts
):
    rows = sorted(
        queries.shard_plan(spark, sample_dir).collect(), key=lambda r: (r.shard, r.slot)
    )
    groups = defaultdict(list)
    shard_bytes = Counter()
    slots = defaultdict(list)
    for doc_id, text in sorted(sample_texts.items()):
        groups[text.encode()].append(doc_id)
    for row in rows:
        text = sample_texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(text) + 16, zlib.crc32(text))
        shard_bytes[row.shard] += row.size
        slots[row.shard].append(row.slot)

    assert [row.doc_id for row in rows] == sum(groups.values(), [])
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(groups)
    assert list(slots) == list(range(40)) and all(
        s == list(range(len(s))) for s in slots.values()
    )
    sizes = [(len(text) + 16) * len(ids) for text, ids in groups.items()]
    assert max(shard_bytes.values()) == optimal_max_shard_size(sizes, 40)


def test_plans_and_writes_all_edge_case_rows(
    spark, odd_documents, tmp_path, tiny_broadcasts
):
    plan_df = plan_shards(odd_documents, 4)
    assert {
        (r.size, r.text_crc32) for r in plan_df.collect() if r.doc_id in (3, 4)
    } == {(16, 0)}
    write_shards(odd_documents, plan_df, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(tuple(row[:4]) for row in written) == Counter(EDGE_CASE_ROWS)
    assert len({(row.shard, row.slot) for row in written}) == len(EDGE_CASE_ROWS)
    assert {row.shard for row in written} == {0, 1, 2, 3}


def test_second_sort_includes_only_duplicates(documents, monkeypatch):
    def with_offsets_spy(df, order, amounts):
        row_counts.append(df.count())
        return with_offsets(df, order, amounts)

    row_counts = []
    monkeypatch.setattr(sharding, "with_offsets", with_offsets_spy)
    plan_df = plan_shards(documents(*"abcbdefb"), 1)
    assert [row.doc_id for row in plan_df.orderBy("slot").collect()] == [
        0,
        1,
        3,
        7,
        2,
        4,
        5,
        6,
    ]
    assert row_counts == [6, 3]


@pytest.mark.parametrize("beyond_budget", [False, True])
def test_preserves_order_with_nulls_duplicates_and_skew(
    table, tiny_partitions, request, beyond_budget
):
    if beyond_budget:
        request.getfixturevalue("tiny_broadcasts")
    rows = [(n, "common" if n % 3 == 1 else f"text {n % 500}") for n in range(600)]
    rows += [
        (None, "alone"),
        (None, "pair"),
        (None, "pair"),
        (None, "text 30"),
        (9, "same id"),
    ]
    rows += [(700, None), (650, ""), (None, None), *[(12, "text 12")] * 40]
    plan_df = plan_shards(
        table(DOCUMENT_SCHEMA, *((*row, None, None) for row in rows)), 7
    )
    actual = plan_df.orderBy("shard", "slot").collect()

    def nulls_first(doc_id):
        return -1 if doc_id is None else doc_id

    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode()].append(doc_id)
    min_ids = {text: min(set(ids) - {None}, default=-1) for text, ids in groups.items()}
    expected = [
        (doc_id, sha256(text).digest()[:16], zlib.crc32(text), len(text) + 16)
        for text in sorted(
            groups, key=lambda text: (min_ids[text], sha256(text).digest())
        )
        for doc_id in sorted(groups[text], key=nulls_first)
    ]
    assert [tuple(row[:4]) for row in actual] == expected
    assert len({(row.text_crc32, row.shard) for row in actual}) == len(groups)
    counts = Counter(row.shard for row in actual)
    assert [row.slot for row in actual] == [
        n for shard in range(7) for n in range(counts[shard])
    ]


def test_empty_input_returns_empty_plan(documents):
    assert plan_shards(documents(), 3).collect() == []
