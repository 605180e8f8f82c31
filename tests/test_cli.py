from collections import Counter
from pathlib import Path

import pytest

from eventlens.cli import build_parser, inputs, main, options
from eventlens.plans import get_query_sql
from eventlens.plans.index import JOBS, all_queries
from eventlens.sinks.rolling import Rolling
from eventlens.sources.tables import SCHEMAS, table_path
from eventlens.streaming.run import Run
from tests.compare import assert_same_rows, to_multiset, run_sql


def test_job_names_are_unique_and_every_job_has_inputs():
    assert len({job.__name__ for job in JOBS}) == len(JOBS)
    assert all(inputs.input_names(job) for job in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    command = "run split_to_text --rate-events in --narrow-buckets 1 3 --rolling-max-bytes 1024"
    assert options.values(build_parser().parse_args(command.split())) == {
        "buckets": 10,
        "narrow_buckets": [1, 3],
        "rolling": Rolling(max_bytes=1024),
        "gather": False,
    }


def test_reads_arguments_from_file(tmp_path):
    args_file = tmp_path / "fraud.args"
    args_file.write_text(
        '--card-transactions in\n--timeout "2 hours"  # while testing\n--large 800\n'
    )
    args = build_parser().parse_args(["run", "detect_fraud", f"@{args_file}"])
    assert options.values(args) == {"small": 1.0, "large": 800.0, "timeout": "2 hours"}


def test_streaming_job_catches_up_and_resumes_to_completion(
    spark, feed, tmp_path, capsys
):
    readings = feed(SCHEMAS["sensor_readings"])
    output_dir = str(tmp_path / "sums")
    command = [
        "run",
        "sum_windows",
        "--sensor-readings",
        str(readings.folder),
        "--output",
        output_dir,
    ]
    readings.add((0, 1, "A", 3, 10))
    main([*command, "--size", "5 ms", "--catch-up"])
    with pytest.raises(ValueError):
        main([*command, "--size", "mistyped"])
    readings.add((1, 1, "A", 4, 14))
    main([*command, "--size", "5 ms", "--resume"])
    sums_df = spark.read.parquet(Run.latest(spark, output_dir).output().path)
    assert to_multiset(sums_df) == Counter([(1, 10, 15, 7)])
    main([*command, "--show"])
    assert capsys.readouterr().out == "(1,10,15,7)\n"


def test_job_runs_on_generated_rate_events(spark, tmp_path):
    main(
        [
            "run",
            "split_to_text",
            "--rate-events",
            "generate:100",
            "--output",
            str(tmp_path),
        ]
    )
    lines_df = spark.read.text(Run.latest(spark, str(tmp_path)).output().path)
    assert to_multiset(lines_df.select("bucket")) == Counter(
        {(bucket,): 10 for bucket in range(10)}
    )


def test_batch_job_and_query_print_same_rows(spark, data_dirs, capsys):
    main(
        [
            "run",
            "rank_prices",
            "--shop-orders",
            table_path(data_dirs["odd"], "shop_orders"),
        ]
    )
    job_output = sorted(capsys.readouterr().out.splitlines())
    main(["query", "top_prices", data_dirs["odd"]])
    assert sorted(capsys.readouterr().out.splitlines()) == job_output
    assert "(hot,1,250.5)" in job_output


def test_docs_list_every_job_and_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    names = [*(job.__name__ for job in JOBS), *all_queries()]
    assert [name for name in names if f"`{name}`" not in docs_text] == []


@pytest.fixture(scope="module")
def replayed_matches(spark, data_dirs, tmp_path_factory, concurrently):
    base_dir = tmp_path_factory.mktemp("replays")
    data_dir = data_dirs["sample"]

    def run_replay(batches: int):
        output_dir = str(base_dir / str(batches))
        command = [
            "run",
            "match_changing_rules",
            "--replay",
            str(batches),
            "--output",
            output_dir,
        ]
        command += ["--shape-events", table_path(data_dir, "shape_events")]
        main([*command, "--pattern-rules", table_path(data_dir, "pattern_rules")])
        return (
            spark.read.parquet(Run.latest(spark, output_dir).output().path)
            .drop("batch")
            .toArrow()
        )

    return concurrently("test_two_replayed_inputs_stay_in_step", run_replay)


@pytest.mark.parametrize("batches", [2, 4, 7])
def test_two_replayed_inputs_stay_in_step(replayed_matches, data_dirs, batches):
    sql = get_query_sql(all_queries()["pattern_match_rule_updates"])
    assert_same_rows(
        replayed_matches[batches,].result(), run_sql(sql, data_dirs["sample"])
    )
