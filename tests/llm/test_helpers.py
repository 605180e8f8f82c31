import random
from itertools import accumulate, combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, expr, lit, spark_partition_id, when

from eventlens.llm import tables
from eventlens.llm.columns import SLICE_SIZE, bounded_slices
from eventlens.llm.components import connected_components
from eventlens.llm.lookup import (
    BROADCAST_CONFIG_KEY,
    Lookup,
    broadcast_if_small,
    build_lookup_entries,
)
from eventlens.llm.offsets import with_offsets
from eventlens.llm.shingles import shingles, hash_whitespace_tokens
from eventlens.llm.tiles import plan_mixed_group_chunks, tiles
from eventlens.operators.segments import MIN_ROWS_CONFIG_KEY
from tests.llm.corpus import words_of


def test_bounded_slices_cover_batch_without_splitting_rows():
    texts = pa.array(["a", None, "b" * (3 * SLICE_SIZE), "c", ""])
    assert list(bounded_slices(texts)) == [slice(0, 3), slice(3, 5)]
    assert list(bounded_slices(texts[:0])) == []


@given(st.lists(st.none() | st.text("ab \n\x00é", max_size=90), max_size=6))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts):
    actual = shingles(
        hash_whitespace_tokens(pa.array(["unused", *texts], pa.string())[1:]), 2
    )
    expected = [list(zip(words, words[1:])) for words in map(words_of, texts)]
    assert actual.lengths().tolist() == [len(bigrams) for bigrams in expected]
    bigrams = sum(expected, [])
    hashes = actual.values.tolist()
    assert len(set(zip(bigrams, hashes))) == len(set(bigrams)) == len(set(hashes))


def test_long_token_hashes_include_last_byte():
    words = [
        f"{'a' * length}{suffix}" for length in (7, 8, 63, 64, 500) for suffix in "xy"
    ]
    assert len(set(hash_whitespace_tokens(pa.array(words)).values)) == len(words)


def test_lookup_over_broadcast_limit_salts_hot_key(spark, tiny_broadcasts):
    join_key = when(col("id") % 2 == 0, -1).when(col("id") > 1, col("id"))
    df = spark.range(0, 400, 1, 8).withColumn("k", join_key)
    lookup = Lookup(build_lookup_entries(df.filter("k < 300"), "k"))
    joined_df = lookup.attach(df, col("k"), "entry")

    load_by_id = {row.id: row.entry and row.entry.load for row in joined_df.collect()}
    assert load_by_id == {
        n: 200 if n % 2 == 0 else 1 if 1 < n < 300 else None for n in range(400)
    }
    assert (
        "SPARK_PARTITION_ID"
        in joined_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_lookup_salts_unmatched_hot_key(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_CONFIG_KEY, "200")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 400, 1, 8).withColumn(
        "k", expr("if(id % 2 = 0, -1, id div 4)")
    )
    key_counts_df = build_lookup_entries(df, "k")

    def count_hot_key_partitions(**options) -> int:
        lookup = Lookup(key_counts_df.filter("key between 0 and 49"), **options)
        joined = lookup.attach(df, col("k"), "entry").withColumn(
            "task", spark_partition_id()
        )
        joined = joined.select("k", "entry.load", "task").collect()
        assert len(joined) == 400
        assert all(row.load == (2 if 0 <= row.k < 50 else None) for row in joined)
        return len({row.task for row in joined if row.k == -1})

    assert count_hot_key_partitions() == 1
    assert count_hot_key_partitions(demand=key_counts_df) > 2


def test_broadcast_hint_is_applied_only_within_size_limit(spark, tiny_broadcasts):
    def has_broadcast_hint(n_rows: int) -> bool:
        result_df = broadcast_if_small(spark.range(n_rows))
        assert result_df.count() == n_rows
        return "broadcast" in result_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(0) and has_broadcast_hint(3) and not has_broadcast_hint(4)


def test_narrow_table_with_many_partitions_is_compacted_into_few_files(
    spark, monkeypatch
):
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "shuffle_partitions", lambda _: 5 * parallelism)
    compacted_df = tables.materialize_compacted(
        spark.range(0, 1000, 1, 5 * parallelism)
    )
    assert sorted(row.id for row in compacted_df.collect()) == list(range(1000))
    assert len(compacted_df.inputFiles()) <= parallelism


def test_offsets_accumulate_across_range_partitions(spark, tiny_partitions):
    df = spark.range(100).select((99 - col("id")).alias("n"))
    offsets_df = with_offsets(df, ["n"], {"rank": lit(1), "before": col("n")})
    assert sorted(offsets_df.collect()) == list(
        zip(range(100), range(100), [0, *accumulate(range(99))])
    )


def test_range_partition_count_scales_with_table_size(spark, tiny_partitions):
    def count_range_partitions(n_rows: int) -> int:
        offsets_df = with_offsets(
            spark.range(0, n_rows, 1, 1), ["id"], {"rank": lit(1)}
        )
        assert sorted(offsets_df.collect()) == [(n, n) for n in range(n_rows)]
        return len(offsets_df.inputFiles())

    assert (
        count_range_partitions(32)
        < count_range_partitions(500)
        < count_range_partitions(5000)
        == 16
    )


def test_small_range_partitions_are_coalesced_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set(MIN_ROWS_CONFIG_KEY, "30")
    df = session.range(0, 100, 1, 1).selectExpr("nullif(id, 0) as n")
    offsets_df = with_offsets(df, ["n"], {"rank": lit(1)}).withColumn(
        "task", spark_partition_id()
    )
    assert offsets_df.collect() == [(n or None, n, n // 30) for n in range(100)]


def test_null_and_tied_sort_keys_get_distinct_offsets(table, tiny_partitions):
    values = [None] * 30 + [n // 7 for n in range(300)]
    df = table("n long", *((value,) for value in reversed(values)))
    offsets_df = with_offsets(df, ["n"], {"rank": lit(1)}).select("rank", "n")
    assert sorted(offsets_df.collect()) == list(enumerate(values))


def test_connected_components_handles_chain_star_and_self_loops(table):
    chain = random.Random(1).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(100, 110)),
        (7, 7),
        (300, 300),
    ]
    roots = dict(connected_components(table("a long, b long", *edges)).collect())
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 110), 200], 100
    )


def test_bounded_tiles_cover_all_pairs_with_different_labels(table):
    labels = {node: 0 if node < 150 else node for node in range(180)}
    members_df = table(
        "group long, node long, label long", *((1, *pair) for pair in labels.items())
    )
    grouped_by_tile = tiles(
        members_df,
        plan_mixed_group_chunks(members_df, lit(1), 10),
        members_df.select("node"),
    )
    tile_nodes = [
        row.nodes
        for row in grouped_by_tile.agg(collect_list("node").alias("nodes")).collect()
    ]

    covered_pairs = {
        pair for nodes in tile_nodes for pair in combinations(sorted(nodes), 2)
    }
    assert all(
        pair in covered_pairs for pair in combinations(range(180), 2) if pair[1] >= 150
    )
    assert max(map(len, tile_nodes)) < 40
    assert len(tile_nodes) <= 3 * 15 + 3


def test_small_groups_share_tiles_and_high_weight_group_is_isolated(spark):
    members_df = spark.range(640).selectExpr(
        "id div 2 as group", "id as node", "id as label"
    )
    chunk_plan = plan_mixed_group_chunks(members_df, expr("if(group = 7, 40, 1)"), 100)
    grouped_by_tile = tiles(members_df, chunk_plan, members_df.select("node"))
    tile_nodes = [
        sorted(row[-1]) for row in grouped_by_tile.agg(collect_list("node")).collect()
    ]

    assert sorted(sum(tile_nodes, [])) == list(range(640))
    assert all(node ^ 1 in nodes for nodes in tile_nodes for node in nodes)
    assert (
        [14, 15] in tile_nodes
        and len(tile_nodes) <= 22
        and max(map(len, tile_nodes)) < 100
    )
