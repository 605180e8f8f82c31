from collections import Counter
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, raise_error

from eventlens.folders import Folder, scratch_folder
from eventlens.sinks.batch_log import BatchLog
from eventlens.sinks.csv_table import CsvTable
from eventlens.sinks.keyed_table import MAX_PARTS, KeyedTable
from eventlens.sinks.partitioned_table import PartitionedTable
from eventlens.sources.catalog import scratch_table, temporary_view
from eventlens.streaming.job import append_job
from tests.compare import to_multiset
from tests.feed import delete_last_commit

PAIR_SCHEMA = "key string, value int"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "table"))


def test_keyed_table_compacts_changes_and_drops_rows_failing_keep_condition(
    folder, table
):
    keyed_table = KeyedTable(folder, ["key"])
    keep_condition = col("value") >= 0
    keyed_table.upsert(table(PAIR_SCHEMA, ("steady", 1), ("gone", -1)), 0)
    last_id = MAX_PARTS + 1
    for batch_id in range(1, last_id + 1):
        keyed_table.upsert(
            table(PAIR_SCHEMA, (None, batch_id)), batch_id, keep=keep_condition
        )

    assert to_multiset(keyed_table.read()) == Counter([("steady", 1), (None, last_id)])
    assert to_multiset(
        keyed_table.before(last_id, table(PAIR_SCHEMA, (None, 0)))
    ) == Counter([(None, last_id - 1)])
    assert len(folder.names()) <= MAX_PARTS + 2


def test_keyed_table_cleans_up_parts_across_restarts_and_lists_parts_of_other_writers(
    folder, table
):
    external_snapshot = folder / "snapshot-0-other"
    table(f"{PAIR_SCHEMA}, _batch_id long", ("old", 0, 0)).write.parquet(
        external_snapshot.path
    )
    for batch_id in range(1, 19):
        KeyedTable(folder, ["key"]).upsert(
            table(PAIR_SCHEMA, ("busy", batch_id)), batch_id
        )
    keyed_table = KeyedTable(folder, ["key"])
    assert to_multiset(keyed_table.read()) == Counter([("old", 0), ("busy", 18)])
    assert len(folder.names()) == 4 and keyed_table.superseded() == [
        external_snapshot.path
    ]


def test_partially_written_batches_are_not_read(folder, table):
    keyed_table = KeyedTable(folder / "keyed", ["key"])
    batch_log = BatchLog(folder / "log")
    failing_df = table(PAIR_SCHEMA, ("a", 2)).withColumn(
        "value", raise_error("lost").cast("int")
    )
    for write in (keyed_table.upsert, batch_log.append):
        write(table(PAIR_SCHEMA, ("a", 1)), 0)
        with pytest.raises(Exception, match="lost"):
            write(failing_df.repartition(1), 1)
    assert (
        to_multiset(keyed_table.read())
        == to_multiset(batch_log.read())
        == Counter([("a", 1)])
    )


def test_replace_partitions_overwrites_only_target_partitions(folder, table):
    partitioned_table = PartitionedTable(folder, PAIR_SCHEMA, "key")
    partitioned_table.replace_partitions(
        table(PAIR_SCHEMA, ("a", 1), ("a", 2), ("b", 3), ("c", 4))
    )
    partitioned_table.replace_partitions(
        table(PAIR_SCHEMA, ("a", 5)), even_if_empty=["a", "c"]
    )
    assert to_multiset(partitioned_table.read()) == Counter([("a", 5), ("b", 3)])


def test_csv_table_appends_inserts_without_storing_computed_columns(folder, run):
    schema = "user_id long, price double, quantity long"
    orders = CsvTable(folder, schema, computed={"cost": "price * quantity"})
    assert orders.read().count() == 0
    for _ in range(2):
        orders.insert_values([(1001, 100.0, 2), (None, None, None)])

    files = Path(folder.path).rglob("*.csv")
    assert Counter(
        line for file in files for line in file.read_text().splitlines()
    ) == Counter(2 * ["1001,100.0,2", ",,"])
    expected = Counter(2 * [(1001, 100.0, 2, 200.0), (None, None, None, None)])
    assert to_multiset(orders.read()) == expected
    assert to_multiset(append_job(orders.read_stream(), run).finish()) == expected


def test_replayed_batch_leaves_csv_table_files_unchanged(folder, feed, run):
    source = feed(PAIR_SCHEMA)
    source.add(("a", 1))
    job = CsvTable(folder, PAIR_SCHEMA).insert_stream(source.stream, run).catch_up()
    files_before_replay = sorted(Path(folder.path).rglob("*.csv"))
    delete_last_commit(run)
    assert to_multiset(job.catch_up().result()) == Counter([("a", 1)])
    assert sorted(Path(folder.path).rglob("*.csv")) == files_before_replay


def test_csv_table_round_trip_preserves_strings(folder):
    rows = [
        ("", 1),
        (None, 2),
        (" padded ", 3),
        ('a,"b"', 4),
        ("two\nlines", 5),
        ("back\\", 6),
    ]
    notes = CsvTable(folder, PAIR_SCHEMA, multi_line=True)
    notes.insert_values(rows)
    assert to_multiset(notes.read()) == Counter(rows)


def test_malformed_csv_lines_raise_unless_skipped(folder):
    # Synthetic data with intentionally malformed lines.
    folder.write_line("export.csv", "a,1\nb,many\nc\nd,4,extra")
    valid_df = CsvTable(folder, PAIR_SCHEMA, skip_malformed=True).read()
    assert to_multiset(valid_df) == Counter([("a", 1)])
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        CsvTable(folder, PAIR_SCHEMA).read().collect()


def test_temporary_tables_and_views_are_dropped_from_catalog_on_exit(spark):
    def list_test_tables():
        return {t.name for t in spark.catalog.listTables()} & {"trial", "trial_view"}

    with scratch_table(spark, "trial", PAIR_SCHEMA), temporary_view(
        spark.table("trial"), "trial_view"
    ):
        assert list_test_tables() == {"trial", "trial_view"}
    assert not list_test_tables()


def test_scratch_folder_is_created_under_session_checkpoint_dir(spark):
    folder = scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.exists() and folder.path.startswith(checkpoint_dir)
