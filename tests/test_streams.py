"""Test stateful streaming jobs across micro-batches, with a crash and restart in between."""

import random
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql
from tests.market import write_dataset
from tickloom.plans.catalog import discover_jobs
from tickloom.plans.sql import load_statement
from tickloom.sources.dataset import read_table, stream_feeds, stream_table
from tickloom.sources.tables import Table
from tickloom.streaming.consumers import ConsumerGroupDelivery
from tickloom.streaming.pairs import CrossRunJoin

JOBS = discover_jobs()


def cut(rows, *split_fractions):
    boundaries = [
        0,
        *(int(fraction * len(rows)) for fraction in split_fractions),
        len(rows),
    ]
    return [rows[start:end] for start, end in pairwise(boundaries)]


def split_randomly(rows):
    return cut(random.Random(6).sample(rows, len(rows)), 0.3, 0.7)


def split_by_arrival(rows, *split_fractions):
    sorted_rows = sorted(rows, key=lambda row: (row["received_at"], row["seq"]))
    return cut(sorted_rows, *(split_fractions or (0.46, 0.49)))


def split_by_batch(rows):
    id_groups = cut(sorted({row["batch_id"] for row in rows}), 0.4, 0.41)
    return [
        [row for row in rows if row["batch_id"] in batch_ids]
        for batch_ids in map(set, id_groups)
    ]


def make_micro_batches(job_name, market):
    """Split each input table into three micro-batches, in an arrival order the job must handle."""
    prices = market["price_ticks"]
    volumes = market["volume_ticks"]
    if job_name in ("stream_cross_run_join", "stream_unpaired_alerts"):
        volume_batches = split_by_arrival(volumes, 0, 0.8)
        return {
            "price_ticks": split_by_arrival(prices, 0.3, 0.47),
            "volume_ticks": volume_batches,
        }
    return {
        "stream_symbol_snapshot": {
            "feed_messages": split_randomly(market["feed_messages"])
        },
        "stream_high_low_breakouts": {"price_ticks": split_by_arrival(prices)},
        "stream_continuous_moving_avg": {"price_ticks": split_by_batch(prices)},
        "stream_tick_dedup": {"volume_ticks": split_by_arrival(volumes)},
        "stream_minute_bars": {"price_ticks": split_randomly(prices)},
        "stream_volume_leaders": {"volume_ticks": split_randomly(volumes)},
        "stream_activity_sessions": {"volume_ticks": split_randomly(volumes)},
        "resume_from_commits": {
            "feed_messages": split_randomly(market["feed_messages"]),
            "offset_commits": [market["offset_commits"], [], []],
        },
    }[job_name]


def crash_after(monkeypatch, num_writes):
    """Patch ``Table._write`` to raise immediately after ``num_writes`` writes have completed."""
    original_write = Table._write
    completed_writes = []

    def failing_write(*args, **kwargs):
        completed_writes.append(original_write(*args, **kwargs))
        if len(completed_writes) == num_writes:
            raise OSError("power cut")

    monkeypatch.setattr(Table, "_write", failing_write)


@pytest.mark.parametrize(
    ("name", "writes"),
    [
        ("stream_symbol_snapshot", 1),
        ("stream_high_low_breakouts", 2),
        ("stream_continuous_moving_avg", 1),
        ("stream_cross_run_join", 2),
        ("stream_unpaired_alerts", 2),
        ("stream_tick_dedup", 1),
        ("stream_minute_bars", 1),
        ("stream_volume_leaders", 1),
        ("stream_activity_sessions", 1),
        ("resume_from_commits", 1),
    ],
)
def test_micro_batching_and_crash_recovery_do_not_change_results(
    spark, market, odd_dir, tmp_path, monkeypatch, name, writes
):
    batches_by_table = make_micro_batches(name, market)
    for batch_index in range(3):
        batch = {
            table: batches[batch_index] for table, batches in batches_by_table.items()
        }
        input_dir = write_dataset(tmp_path / "in", batch)
        options = (
            {"ended": batch_index == 2} if name == "stream_unpaired_alerts" else {}
        )
        if batch_index == 1:
            with monkeypatch.context() as patch:
                crash_after(patch, writes)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    JOBS[name](spark, input_dir, str(tmp_path / "out"), **options)
        result_df = JOBS[name](spark, input_dir, str(tmp_path / "out"), **options)
    assert_same_rows(result_df, run_sql(load_statement(name), odd_dir))


def test_join_evicts_expired_ticks_from_state(spark, warehouse, odd_dir):
    job = CrossRunJoin(warehouse).drain(*stream_feeds(spark, odd_dir))
    watermarks = dict(job.watermarks.table.contents().collect())
    buffered_ticks = job.waiting.read().collect()
    assert 0 < len(buffered_ticks) < 50
    for tick in buffered_ticks:
        other_feed_watermark = watermarks[
            "price" if tick.feed == "volume" else "volume"
        ]
        assert (other_feed_watermark - tick.received_at).total_seconds() <= 3600


def test_consumer_group_offsets_advance_past_delivered_messages(
    spark, warehouse, odd_dir
):
    job = ConsumerGroupDelivery(warehouse, read_table(spark, odd_dir, "offset_commits"))
    job.drain(stream_table(spark, odd_dir, "feed_messages"))
    messages_df = read_table(spark, odd_dir, "feed_messages")
    joined_df = job.positions().join(messages_df, ["topic", "partition_id"])
    assert (
        joined_df.count() > 0 and joined_df.where("msg_offset >= next_offset").isEmpty()
    )
