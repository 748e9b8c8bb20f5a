"""Tests for the physical plan properties that determine how the jobs scale."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import expr, lit

from tickloom.operators.pairing import join_feeds
from tickloom.plans.catalog import discover_jobs

JOBS = discover_jobs()


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def plan(spark, sample_dir, configure):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_query_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_messages", 0),
        ("offset_high_water", 1),
        ("schema_drift_report", 1),
        ("price_moving_avg", 1),
        ("trend_runs", 1),
        ("max_drawdown", 1),
        ("moving_avg_crossovers", 1),
        ("batch_average_drift", 1),
        ("time_weighted_price", 1),
        ("symbol_snapshot", 1),
        ("approx_heavy_symbols", 1),
        ("duplicate_keys", 2),
        ("running_vwap", 2),
        ("volume_move_regression", 2),
        ("ohlcv_bars", 3),
    ],
)
def test_jobs_have_expected_shuffle_count_and_no_expensive_operators(
    plan, name, shuffles
):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan_text
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("trend_runs", 1), ("max_drawdown", 2), ("moving_avg_crossovers", 1)],
)
def test_chained_steps_over_hot_keys_scan_source_once(plan, configure, name, shuffles):
    configure("spark.tickloom.sliceRows", 100)
    plan_text = plan(name)
    assert (
        "BroadcastHashJoin" in plan_text and plan_text.count("price_ticks.parquet") == 1
    )
    assert len(re.findall(r"\bExchange ", plan_text)) == shuffles


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("daily_top_movers")
    assert (
        "struct<seq:bigint,symbol:string,event_time:timestamp_ntz,price:double>"
        in plan_text
    )
    assert (
        "GreaterThan(price,0.0)" in plan_text and "IsNotNull(event_time)" in plan_text
    )


def test_feed_join_prunes_unused_measures(plan):
    assert "high_price" not in plan("ohlcv_bars") + plan("volume_move_regression")


def test_rank_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan("daily_top_movers"))


@pytest.mark.parametrize(
    "name", ["decode_messages", "offset_high_water", "schema_drift_report"]
)
def test_json_is_parsed_in_single_operator(plan, name):
    assert sum("from_json" in line for line in plan(name).splitlines()) == 1


def test_payloads_are_not_read_for_offset_audits(plan):
    assert "payload" not in plan("offset_gap_audit") + plan("consumer_lag_history")


def test_aqe_skew_join_applies_to_heavily_duplicated_tick(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    ticks_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS seq", "string(id) AS symbol", "TIMESTAMP_NTZ '2024-03-01' AS event_time"
    )
    skewed_df = ticks_df.withColumn("symbol", expr("if(seq % 3 = 0, '0', symbol)"))
    joined_df = join_feeds(
        skewed_df.withColumn("price", lit(1)), ticks_df.withColumn("volume", lit(2))
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_query_plan(joined_df)
