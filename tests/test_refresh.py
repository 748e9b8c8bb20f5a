import random
import time
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql
from tests.market import create_df, make_message, write_dataset
from tickloom.feeds import PRICES, VOLUMES
from tickloom.operators.messages import message_id
from tickloom.plans import ingest
from tickloom.plans.sql import load_statement
from tickloom.sources.dataset import stream_messages, stream_table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.audit import count_rows_by_batch, count_rows_by_hour
from tickloom.streaming.refresh import COUNT_COLUMNS, RefreshJob, RunPolicy


def make_tick_message(feed, offset, minute, value, second=0):
    fields = {
        "symbol": "AB",
        feed.measure: value,
        "timestamp": f"2024-03-10T01:{minute:02d}:00",
    }
    return make_message(feed.topic, offset, fields, second)


SAMPLE_MESSAGES = [
    make_tick_message(PRICES, 0, 5, 10),
    make_tick_message(VOLUMES, 0, 5, 2),
    make_message(PRICES.topic, 1, b""),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends messages to the input directory and returns its stream."""

    def append_messages(*messages):
        input_dir = write_dataset(tmp_path / "inbox", {"feed_messages": messages})
        return stream_table(spark, input_dir, "feed_messages")

    return append_messages


def run_log(job):
    return job.run_log().orderBy("run_start").select(*COUNT_COLUMNS).collect()


def test_tables_are_independent_of_micro_batch_boundaries(
    spark, warehouse, deliver, market, odd_dir
):
    shuffled = random.Random(5).sample(
        market["feed_messages"], len(market["feed_messages"])
    )
    for batch_index in range(3):
        job = RefreshJob(warehouse).drain(deliver(*shuffled[batch_index::3]))
        if batch_index == 1:
            for table in warehouse.tables():
                table.compact()
    output_tables = {
        "price_feed_ingest": job.tables[PRICES],
        "volume_feed_ingest": job.tables[VOLUMES],
        "analytics_refresh": job.analytics,
    }
    for name, table in output_tables.items():
        expected = run_sql(load_statement(name), odd_dir)
        assert_same_rows(
            spark.table(table.name).select(expected.column_names), expected
        )
        assert table.read().select("id").distinct().count() == expected.num_rows
    full_load_job = RefreshJob(Warehouse(spark)).drain(
        stream_table(spark, odd_dir, "feed_messages")
    )
    assert_same_rows(job.run_log(), full_load_job.run_log())
    totals = sum((Counter(row.asDict()) for row in run_log(job)), Counter())
    consumed_count = sum(
        row["topic"] in (PRICES.topic, VOLUMES.topic) for row in shuffled
    )
    assert (
        totals["price_rows"] + totals["volume_rows"] + totals["rejected_rows"]
        == consumed_count
    )
    assert totals["analytics_rows"] == job.analytics.read().count()


@pytest.mark.parametrize(
    "failing", ["stock_volumes", "stock_analytics_data", "run_counts"]
)
def test_crash_between_writes_causes_no_data_loss_or_duplicates(
    warehouse, deliver, failing, tmp_path
):
    job = RefreshJob(warehouse).drain(
        deliver(
            make_tick_message(PRICES, 0, 5, 10), make_tick_message(VOLUMES, 0, 5, 2)
        )
    )
    messages_df = deliver(
        make_tick_message(PRICES, 1, 4, 30),
        make_tick_message(PRICES, 2, 5, 50),
        make_tick_message(VOLUMES, 1, 4, 6),
        make_tick_message(VOLUMES, 2, 5, 9),
        make_message(PRICES.topic, 3, b"{"),
    )
    tables = [*job.tables.values(), job.analytics, job.counts]
    failing_table = next(table for table in tables if table.spec.name == failing)
    failing_table.merge = failing_table.append = Mock(
        side_effect=OSError("disk is full")
    )
    with pytest.raises(StreamingQueryException, match="disk is full"):
        job.drain(messages_df)
    assert job.tables[PRICES].read().count() == 3
    assert [
        path.name for path in tmp_path.glob("warehouse/_progress/*/commits/[0-9]")
    ] == ["0"]

    job = RefreshJob(warehouse).drain(messages_df)
    assert run_log(job) == [(3, 3, 1, 5, 2)]
    counts_df = count_rows_by_hour(job).select("table_name", "row_count", "key_count")
    assert sorted(counts_df.collect()) == [
        ("stock_analytics_data", 2, 2),
        ("stock_prices", 3, 2),
        ("stock_volumes", 3, 2),
    ]
    analytics_df = job.analytics.read().select(
        "price", PRICES.average, "volume", VOLUMES.average
    )
    assert sorted(analytics_df.collect()) == [(10, 20, 2, 4), (30, 30, 6, 6)]


def test_rerun_and_checkpoint_loss_write_no_duplicates(warehouse, deliver, tmp_path):
    messages_df = deliver(*SAMPLE_MESSAGES)
    RefreshJob(warehouse).drain(messages_df).drain(messages_df)
    assert [len(table.loads()) for table in warehouse.tables()] == [1] * 5
    job = RefreshJob(warehouse).drain(messages_df, progress=str(tmp_path / "fresh"))
    assert [table.read().count() for table in warehouse.tables()] == [1] * 5
    assert run_log(job) == [(1, 1, 1, 1, 1)]


def test_single_feed_jobs_can_share_a_warehouse(warehouse, deliver):
    messages_df = deliver(*SAMPLE_MESSAGES)
    for feed in (PRICES, VOLUMES):
        job = RefreshJob(warehouse, [feed]).drain(messages_df)
    assert run_log(job) == [(1, 1, 1, 0, 0)]


def test_refresh_joins_ticks_ingested_by_single_feed_jobs(spark, warehouse, odd_dir):
    for job in (
        ingest.price_feed_ingest,
        ingest.volume_feed_ingest,
        ingest.analytics_refresh,
    ):
        result_df = job(spark, odd_dir, warehouse.location)
    assert_same_rows(result_df, run_sql(load_statement("analytics_refresh"), odd_dir))
    full_load_job = RefreshJob(Warehouse(spark)).drain(stream_messages(spark, odd_dir))
    assert_same_rows(RefreshJob(warehouse).run_log(), full_load_job.run_log())
    assert_same_rows(
        count_rows_by_hour(RefreshJob(warehouse)), count_rows_by_hour(full_load_job)
    )


def test_backlog_drains_in_committed_batches_and_is_compacted(
    spark, warehouse, configure, tmp_path
):
    for offset in range(3):
        messages = [
            make_tick_message(feed, offset, 9 - offset, 3 * offset + 3)
            for feed in (PRICES, VOLUMES)
        ]
        input_dir = write_dataset(tmp_path / "inbox", {"feed_messages": messages})
    configure("spark.tickloom.triggerBytes", 1)
    job = RefreshJob(warehouse)
    job.compact_loads = 2
    job.drain(stream_messages(spark, input_dir))
    assert len(list(tmp_path.glob("warehouse/_progress/*/commits/[0-9]"))) == 3
    assert [len(table.superseded()) for table in warehouse.tables()] == [2] * 5
    assert run_log(job) == [(3, 3, 0, 3, 3)]
    analytics_df = (
        job.analytics.read().orderBy("event_time").select("price", PRICES.average)
    )
    assert analytics_df.collect() == [(9, 9), (6, 7.5), (3, 6)]


def test_changing_run_policy_on_existing_tables_raises(warehouse):
    RefreshJob(warehouse, [VOLUMES])
    with pytest.raises(ValueError, match="run_rule"):
        RefreshJob(warehouse, rule=RunPolicy(seconds=60))


def test_message_ids_are_monotonic_and_do_not_collide_with_seqs(spark):
    schema = "partition_id BIGINT, msg_offset BIGINT"
    positions = [
        (0, 0),
        (0, 2**58 - 1),
        (1, 0),
        (2, 2**57 - 1),
        (3, 0),
        (999, 2**49 - 1),
    ]
    ids = [
        row[0]
        for row in create_df(spark, schema, positions).select(message_id()).collect()
    ]
    assert ids == sorted(set(ids)) and ids[-1] < -(2**62)
    with pytest.raises(Exception, match="does not fit an id"):
        create_df(spark, schema, [(1000, 2**49)]).select(message_id()).collect()


def test_malformed_message_counts_towards_live_batch_size(warehouse, deliver):
    job = RefreshJob(warehouse, [PRICES], RunPolicy(seconds=5, batch_messages=3))
    job.drain(
        deliver(
            make_message(PRICES.topic, 0, b"{}"), make_message(PRICES.topic, 1, b"{")
        )
    )
    job.drain(
        deliver(*(make_tick_message(PRICES, offset, offset, 1) for offset in (2, 3, 4)))
    )
    prices_df = job.tables[PRICES].read().orderBy("msg_offset")
    assert [row.batch_id for row in prices_df.collect()] == [0, 0, 1]


def test_live_batches_close_by_size_and_by_age(warehouse, deliver):
    job = RefreshJob(warehouse, rule=RunPolicy(seconds=5, batch_messages=3))
    arrival_seconds = [0, 1, 2, 3, 4.999, 5]
    price_messages = [
        make_tick_message(PRICES, n, n, n + 1, second)
        for n, second in enumerate(arrival_seconds)
    ]
    job.drain(
        deliver(
            *price_messages[:2],
            make_tick_message(VOLUMES, 0, 2, 7),
            make_tick_message(VOLUMES, 1, 3, 7),
        )
    )
    job.drain(deliver(*price_messages[2:]))
    prices_df = (
        job.tables[PRICES]
        .read()
        .orderBy("msg_offset")
        .select("batch_id", PRICES.average)
    )
    assert prices_df.collect() == [(0, 1), (0, 1.5), (0, 2), (1, 4), (1, 4.5), (0, 6)]
    batches_df = count_rows_by_batch(job).orderBy("run_start", "batch_no")
    counts = batches_df.select("price_rows", "volume_rows", "analytics_rows").collect()
    assert counts == [(3, 2, 1), (2, 0, 0), (1, 0, 0)]


def test_scheduled_refresh_processes_new_messages(warehouse, deliver):
    job = RefreshJob(warehouse, [VOLUMES])
    query = job.start(deliver(make_tick_message(VOLUMES, 0, 1, 2)), every_seconds=1)
    try:
        query.processAllAvailable()
        deliver(make_tick_message(VOLUMES, 1, 2, 4, second=120))
        deadline = time.monotonic() + 120
        while len(job.counts.loads()) < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row.volume_rows for row in run_log(job)] == [1, 1]
