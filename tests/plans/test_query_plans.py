"""Test physical plan properties that affect scalability but do not show up in small results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlens.operators.measures import Sum
from eventlens.operators.running import running
from eventlens.plans.index import all_queries


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(query) -> str:
        df = (
            all_queries()[query](spark, data_dirs["sample"])
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "approx_disorder_quantiles",
        "cell_traffic",
        "fraud_backfill_audit",
        "hourly_fare_median",
        "ride_event_order",
        "ride_fare_reconciliation",
        "views_before_order",
        "word_totals",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(plan_of, name):
    plan = plan_of(name)
    for operator in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoop",
        "Python",
        "Pandas",
    ):
        assert operator not in plan


@pytest.mark.parametrize("name", ["approx_disorder_quantiles", "ride_event_order"])
def test_global_ordering_sorts_only_within_segments(plan_of, name):
    nodes = plan_of(name).split("\n\n")
    row_shuffles = [node for node in nodes if ") Exchange\n" in node and "seq#" in node]
    assert len(row_shuffles) == 1 and "hashpartitioning(_segment" in row_shuffles[0]


def test_top_prices_pushes_down_filter_and_limits_before_shuffle(plan_of):
    plan = plan_of("top_prices")
    assert "GreaterThan(price,0.0)" in plan
    assert "ReadSchema: struct<region_name:string,price:double>" in plan
    assert "row_number(), 2, Partial" in plan


def test_bounding_box_filter_is_pushed_down(plan_of):
    pushed_filters = (
        plan_of("ride_cleansing").partition("PushedFilters")[2].splitlines()[0]
    )
    assert "(start_lon,-74.05)" in pushed_filters and "(end_lat,41.0)" in pushed_filters


def test_running_aggregate_shuffles_payload_once(spark, plan_of):
    df = spark.range(1000).withColumns({"key": col("id") % 2, "payload": F.hex("id")})
    plan = plan_of(running(df, ["key"], ["id"], {"total": Sum("id")}))
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert sum("payload" in node for node in exchanges) == 1
