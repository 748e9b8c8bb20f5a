"""Tests for batch loads: idempotency, out-of-order input, recovery and incremental runs."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows, run_sql
from tests.market import write_dataset
from tickloom.functions.clock import Grain
from tickloom.loads import ticks
from tickloom.operators.offsets import find_offset_gaps
from tickloom.plans.catalog import discover_jobs
from tickloom.plans.sql import has_statement, load_statement
from tickloom.sources import kafka
from tickloom.sources.dataset import read_table
from tickloom.sources.message_log import MessageLog
from tickloom.sources.tables import Table

JOBS = discover_jobs()


def assert_unique_ids(table):
    rows = table.read().select("id", "processed_at").collect()
    assert len({row.id for row in rows}) == len(rows) > 0
    assert all(row.processed_at for row in rows)


@pytest.mark.parametrize(
    "name",
    [
        "daily_partition_load",
        "correction_upsert",
        "late_tick_restatement",
        "tick_constraint_rejects",
        "message_quarantine",
    ],
)
def test_incremental_load_ingests_only_new_rows(spark, market, odd_dir, tmp_path, name):
    input_tables = ("price_ticks", "volume_ticks", "feed_messages")
    output_dir = str(tmp_path / "out")
    for is_march in (False, True):
        batch = {
            t: [r for r in market[t] if (r["received_at"].month == 3) == is_march]
            for t in input_tables
        }
        JOBS[name](spark, write_dataset(tmp_path / "in", batch), output_dir)
    rerun_df = JOBS[name](spark, str(tmp_path / "in"), output_dir)
    assert_same_rows(rerun_df, run_sql(load_statement(name), odd_dir))


def split_out_of_order_loads(market):
    """Yield two loads: a subset of the newer rows (fewer volumes than prices), then the rest."""
    strides = {"price_ticks": 2, "volume_ticks": 3, "feed_messages": 2}
    for is_first_load in (True, False):
        yield {
            table: [
                row
                for index, row in enumerate(market[table])
                if (row["received_at"].month == 3 and index % stride == 0)
                == is_first_load
            ]
            for table, stride in strides.items()
        }


@pytest.mark.parametrize(
    "name",
    [
        "approx_active_symbols",
        "correction_upsert",
        "daily_partition_load",
        "hourly_partition_listing",
        "late_tick_restatement",
        "message_quarantine",
        "monthly_partition_load",
        "partition_compaction",
        "price_range_read",
        "table_replay_publish",
        "tick_constraint_rejects",
    ],
)
def test_out_of_order_loads_match_full_load(spark, market, odd_dir, tmp_path, name):
    for batch in split_out_of_order_loads(market):
        incremental_df = JOBS[name](
            spark, write_dataset(tmp_path / "in", batch), str(tmp_path / "out")
        )
    expected = (
        run_sql(load_statement(name), odd_dir)
        if has_statement(name)
        else JOBS[name](spark, odd_dir)
    )
    assert_same_rows(incremental_df, expected)


@pytest.mark.parametrize(
    ("name", "table", "time"),
    [
        ("message_quarantine", "feed_messages", "received_at"),
        ("tick_history_publish", "source_ticks", "event_time"),
    ],
)
def test_input_file_can_be_overwritten_with_more_rows(
    spark, market, odd_dir, tmp_path, name, table, time
):
    early_rows = [row for row in market[table] if row[time] and row[time].month == 2]
    for index, rows in enumerate([early_rows, market[table], market[table]]):
        (parquet_file,) = Path(
            write_dataset(tmp_path / str(index), {table: rows})
        ).glob("*/*.parquet")
        shutil.copy(parquet_file, tmp_path / f"{table}.parquet")
        result_df = JOBS[name](spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result_df, run_sql(load_statement(name), odd_dir))


def test_conflicting_record_for_existing_seq_raises(spark, market, warehouse, tmp_path):
    record = next(row for row in market["volume_ticks"] if row["symbol"] == "HOT")
    input_dirs = [
        write_dataset(
            tmp_path / str(volume), {"volume_ticks": [record | {"volume": volume}]}
        )
        for volume in (1, 2)
    ]
    JOBS["daily_partition_load"](spark, input_dirs[0], warehouse.location)
    with pytest.raises(ValueError, match="already holds a different row"):
        JOBS["daily_partition_load"](spark, input_dirs[1], warehouse.location)


def test_each_message_is_published_once_after_broker_outage(
    spark, market, warehouse, tmp_path, configure, monkeypatch
):
    configure("spark.tickloom.kafka.bootstrap.servers", "broker.invalid:9092")
    batches = split_out_of_order_loads(market)
    sent_counts = []
    monkeypatch.setattr(kafka, "publish", Mock(side_effect=OSError("down")))
    with pytest.raises(OSError):
        input_dir = write_dataset(tmp_path / "in", next(batches))
        JOBS["table_replay_publish"](spark, input_dir, warehouse.location)
    monkeypatch.setattr(
        kafka, "publish", lambda messages_df: sent_counts.append(messages_df.count())
    )
    write_dataset(tmp_path / "in", next(batches))
    for _ in range(2):
        published_df = JOBS["table_replay_publish"](
            spark, input_dir, warehouse.location
        )
    assert sum(sent_counts) == published_df.count() and sent_counts[-1] == 0


def test_correction_upsert_is_order_independent_and_idempotent(
    spark, warehouse, odd_dir
):
    table = warehouse.open(ticks.CURRENT_PRICES)
    prices_df = read_table(spark, odd_dir, "price_ticks")
    for bucket in (2, 0, 1, 0):
        ticks.upsert_corrections(
            table, prices_df.where(f"pmod(batch_id, 3) = {bucket}"), f"part-{bucket}"
        )
    expected = run_sql(load_statement("correction_upsert"), odd_dir)
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_restatement_is_idempotent(spark, warehouse, odd_dir):
    table = warehouse.table("stock_prices", Grain.DAY)
    JOBS["late_tick_restatement"](spark, odd_dir, warehouse.location)
    before_df = table.read()
    ticks.restate_averages(table)
    assert_same_rows(table.read(), before_df)
    assert_unique_ids(table)


def test_interrupted_compaction_can_be_rerun(spark, warehouse, odd_dir, monkeypatch):
    prices_df = read_table(spark, odd_dir, "price_ticks")
    table = ticks.append_backlog(warehouse.table("stock_prices"), prices_df)
    hourly_df = table.contents()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_publish", Mock(side_effect=OSError("down")))
        table.compact(grain=Grain.DAY)
    assert table.spec.grain is warehouse.table("stock_prices").spec.grain is Grain.HOUR
    for _ in range(2):
        partitions = JOBS["partition_compaction"](
            spark, odd_dir, warehouse.location
        ).collect()
    daily_table = warehouse.table("stock_prices")
    assert_same_rows(daily_table.contents(), hourly_df)
    assert {partition.file_count for partition in partitions} == {
        1
    } and daily_table.version == 3
    assert spark.table(daily_table.name).select("part_key").distinct().count() == len(
        partitions
    )


def test_exported_files_hold_contiguous_position_ranges(
    spark, odd_dir, configure, tmp_path
):
    configure("spark.tickloom.sliceRows", 200)
    row_count = JOBS["time_ordered_export"](spark, odd_dir, str(tmp_path)).count()
    arrow_tables = [
        pq.read_table(path) for path in (tmp_path / "price_tape").glob("*.parquet")
    ]
    file_positions = sorted(
        table["tape_position"].to_pylist() for table in arrow_tables
    )
    assert len(file_positions) > 5 and all(file_positions)
    assert [position for positions in file_positions for position in positions] == list(
        range(1, row_count + 1)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        JOBS["time_ordered_export"](spark, odd_dir, str(tmp_path))


def test_published_message_log_has_no_offset_gaps(spark, warehouse, odd_dir):
    for _ in range(2):
        published_count = JOBS["tick_history_publish"](
            spark, odd_dir, warehouse.location
        ).count()
    log_df = MessageLog(warehouse).read()
    assert (
        log_df.select("topic", "partition_id", "msg_offset").distinct().count()
        == published_count
    )
    assert log_df.count() == published_count and find_offset_gaps(log_df).isEmpty()
    assert log_df.where("msg_key IS NOT NULL").isEmpty()
    assert log_df.where("""string(payload) RLIKE '"volume":[0-9]+[.E]'""").isEmpty()
