"""Test that loads avoid redundant scans and shuffles without changing edge-case results."""

import re
from contextlib import contextmanager
from datetime import datetime, timedelta
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from tests.market import make_message, write_dataset
from tests.test_query_plans import get_query_plan
from tickloom.feeds import FEEDS, PRICES
from tickloom.operators.pairing import average_feeds
from tickloom.plans.catalog import discover_jobs
from tickloom.plans.sql import load_statement
from tickloom.sources.dataset import read_table
from tickloom.streaming import refresh

JOBS = discover_jobs()
START = datetime(2024, 3, 1)


def make_record(seq, batch_id, second=0, symbol="AB", value=1.0):
    """Build a synthetic record with the columns of both feeds."""
    event_time = None if second is None else START + timedelta(seconds=second)
    measures = dict.fromkeys(
        ("price", "open_price", "high_price", "low_price", "volume"), value
    )
    metadata = {"seq": seq, "batch_id": batch_id, "received_at": START}
    return {"symbol": symbol, "event_time": event_time, **measures, **metadata}


def feeds(data_dir, prices, volumes):
    return write_dataset(data_dir, {"price_ticks": prices, "volume_ticks": volumes})


@contextmanager
def reading(spark):
    """Yield metrics whose ``rows`` is set on exit to the input records read by the block's stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    metrics = SimpleNamespace()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    metrics.rows = sum(
        context.statusStore().lastStageAttempt(n).inputRecords() for n in stage_ids
    )


def messages(spark, data_dir, offsets):
    """Write and read back synthetic ticks for both feeds, then a duplicated null-payload message."""
    ticks = [
        make_message(
            feed.topic,
            n,
            {"symbol": f"S{n}", feed.measure: 1, "timestamp": START.isoformat()},
        )
        for feed in FEEDS
        for n in offsets
    ]
    records = ticks + 2 * [make_message(PRICES.topic, offsets.stop, None)]
    return read_table(
        spark, write_dataset(data_dir, {"feed_messages": records}), "feed_messages"
    )


def test_refresh_computes_averages_with_single_shuffle(spark, warehouse, tmp_path):
    plans = []

    def spy_average_feeds(*args):
        plans.append(get_query_plan(averaged_df := average_feeds(*args)))
        return averaged_df

    with patch.object(refresh, "average_feeds", spy_average_feeds):
        refresh.RefreshJob(warehouse).process(
            messages(spark, tmp_path, range(20)), "first"
        )
    assert [len(re.findall(r"\bExchange ", plan)) for plan in plans] == [1]


def test_quarantine_scans_only_invalid_messages(spark, warehouse, tmp_path):
    job = refresh.RefreshJob(warehouse)
    scanned_counts = []
    insert_new = job.quarantine.insert_new

    def spy_insert_new(df, load):
        files = df.selectExpr("input_file_name()").distinct().collect()
        scanned_counts.append(
            sum(spark.read.parquet(path).count() for (path,) in files)
        )
        return insert_new(df, load)

    first_df = messages(spark, tmp_path / "first", range(20))
    second_df = first_df.union(messages(spark, tmp_path / "second", range(21, 30)))
    with patch.object(job.quarantine, "insert_new", spy_insert_new):
        for index, batch_df in enumerate(
            [first_df, second_df, first_df.where("false")]
        ):
            job.process(batch_df, f"load-{index}")
    assert scanned_counts == [2, 2, 0]
    assert job.run_log().select(*refresh.COUNT_COLUMNS).collect() == [
        (29, 29, 4, 29, 29)
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
