from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventlens.plans.sensors.windows import divert_negative_readings
from eventlens.plans.text.lines import parse_numbers
from eventlens.plans.text.words import count_words_in_files
from eventlens.plans.ticks import delivery
from eventlens.sinks.console import PrintTable
from eventlens.sinks.rolling import Rolling
from eventlens.sources.generated import ticks
from eventlens.sources.tables import SCHEMAS
from eventlens.sources.text import read_lines
from eventlens.streaming.run import Run
from tests.compare import to_multiset


@pytest.fixture
def hundred_ticks(spark, feed):
    source = feed(SCHEMAS["rate_events"])
    source.add_table(ticks(spark, start_ms=5).toArrow())
    return source.stream


def test_each_bucket_partition_has_its_own_schema(hundred_ticks, run):
    delivery.split_to_parquet(
        hundred_ticks, run, flagged_buckets=delivery.ODD_BUCKETS
    ).finish()
    for bucket in range(10):
        bucket_table = pq.read_table(
            Path(run.output().path, f"bucket={bucket}"), partitioning=None
        )
        assert bucket_table.column_names == ["id", "ts_ms", *["flag"] * (bucket % 2)]
        assert sorted(bucket_table["id"].to_pylist()) == list(range(bucket, 100, 10))


@pytest.mark.parametrize(
    "job", [delivery.archive_hourly, delivery.insert_into_csv_table]
)
def test_files_roll_over_before_exceeding_size_limit(hundred_ticks, run, job):
    assert (
        job(hundred_ticks, run, rolling=Rolling(max_bytes=256)).finish().count() == 100
    )
    file_sizes = [
        file.stat().st_size for file in Path(run.output().path).rglob("part-*")
    ]
    assert len(file_sizes) > 3 and 128 < max(file_sizes) <= 256


def test_new_run_supersedes_previous_output_without_deleting_it(spark, tmp_path):
    input_path = tmp_path / "input.txt"
    output_root = str(tmp_path / "counts")
    for content in ("first run", "To be, or not to be"):
        input_path.write_text(content)
        count_words_in_files(spark, str(input_path), output_root)

    latest_df = spark.read.text(Run.latest(spark, output_root).output().path)
    lines = sorted(row.value for row in latest_df.collect())
    assert lines == ["(be,1)", "(be,2)", "(not,1)", "(or,1)", "(to,1)", "(to,2)"]
    assert spark.read.text(f"{output_root}/run-00001/output").count() == 2


def test_word_counts_are_printed_when_output_path_is_omitted(spark, tmp_path, capsys):
    (tmp_path / "input.txt").write_text("a b A")
    count_words_in_files(spark, str(tmp_path))
    assert sorted(capsys.readouterr().out.split()) == ["(a,1)", "(a,2)", "(b,1)"]


def test_parse_numbers_supports_lenient_and_strict_modes(spark, tmp_path):
    (tmp_path / "numbers.txt").write_text("1\n21\n2147483647\nten\n")
    lines_df = read_lines(spark, str(tmp_path))
    incremented_df = parse_numbers(lines_df).select("incremented")
    assert to_multiset(incremented_df) == Counter([(2,), (22,), (2**31,), (None,)])
    with pytest.raises(Exception, match="'ten' is not a 32-bit integer"):
        parse_numbers(lines_df, strict=True).count()


def test_side_outputs_are_read_separately(feed, run):
    readings = feed("seq long, sensor_id long, reading long")
    readings.add((0, 1, -2), (1, 1, 4), (2, 1, 0), (3, None, -9), (4, 2, None))
    job = divert_negative_readings(readings.stream, run).catch_up()
    assert to_multiset(job.result("negative")) == Counter([(0, 1, -2), (3, None, -9)])
    assert to_multiset(job.result("main")) == Counter(
        [(1, 1, 4), (2, 1, 0), (4, 2, None)]
    )


def test_print_table_prefixes_lines_and_writes_to_configured_console(
    table, feed, run, capsys
):
    PrintTable().insert(table("id long, ts_ms long", (4, None)))
    source = feed("id long, ts_ms long")
    source.add((4, 17))
    delivery.log_ticks(
        source.stream, run, identifier="hello", console="stderr"
    ).catch_up()
    assert tuple(capsys.readouterr()) == ("(4,null)\n", "hello> +I(4,17)\n")
