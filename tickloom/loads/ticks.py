"""Load decoded records into warehouse tables and maintain them.

Records are deduplicated against stored rows by feed and seq, so files, batches and feeds may arrive
in any order. Record-level tables deduplicate against their own contents. Summary and pair tables
rely on the ledger of received records instead.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tickloom.feeds import FEEDS, MEASURES, PRICES, TICK_KEY, TICK_ORDER, TICK_SORT_KEY
from tickloom.functions.clock import EPOCH, Grain, timestamp_ntz_lit, seconds_between
from tickloom.operators.averages import recompute_averages, select_rows_with_lookback
from tickloom.operators.keys import combine_versions, get_latest_versions
from tickloom.operators.pairing import in_feed
from tickloom.operators.series import Series, running_count
from tickloom.operators.sketches import build_hourly_sketches
from tickloom.operators.validation import accepted, cleaned, rejected
from tickloom.session import materialize
from tickloom.sources.dataset import write_table
from tickloom.sources.ledger import Ledger, filter_new_rows
from tickloom.sources.tables import (
    CHANGE,
    FILE_ROWS,
    INSERT,
    LOAD_ID,
    PART_KEY,
    UPDATE,
    Table,
    TableSpec,
)
from tickloom.sources.warehouse import Warehouse

_RESTATEMENT = "restatement"

_RECORD_SCHEMA = """
    feed STRING NOT NULL, seq BIGINT NOT NULL, symbol STRING, event_time TIMESTAMP_NTZ,
    price DOUBLE, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, volume DOUBLE,
    received_at TIMESTAMP_NTZ, batch_id BIGINT
"""
ACCEPTED_TICKS = TableSpec("accepted_ticks", _RECORD_SCHEMA)
REJECTED_TICKS = TableSpec(
    "rejected_ticks", f"{_RECORD_SCHEMA}, reject_reason STRING NOT NULL"
)

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    "hour_start TIMESTAMP_NTZ NOT NULL, row_count BIGINT, symbols BINARY, ticks BINARY",
)

CURRENT_PRICES = TableSpec(
    "current_prices",
    """
    symbol STRING NOT NULL, event_time TIMESTAMP_NTZ NOT NULL, seq BIGINT, batch_id BIGINT,
    price DOUBLE, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, version_count BIGINT,
    first_price DOUBLE, first_batch_id BIGINT, first_seq BIGINT
    """,
    key=TICK_SORT_KEY,
    grain=Grain.DAY,
)


def split_by_batch(ticks: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split ticks into at most ``num_splits`` contiguous batch id ranges, oldest first."""
    if num_splits == 1:
        return [ticks]
    batch_id = col("batch_id")
    min_id, max_id = ticks.agg(F.min(batch_id), F.max(batch_id)).first()
    if min_id is None:
        return []
    bounds = {
        min_id + (max_id + 1 - min_id) * i // num_splits for i in range(num_splits + 1)
    }
    return [
        ticks.where(batch_id.between(start, end - 1))
        for start, end in pairwise(sorted(bounds))
    ]


def pending_loads(
    table: Table, ticks: DataFrame, num_loads: int = 1
) -> Iterator[tuple[str, DataFrame]]:
    """Yield valid records not yet in the table as up to ``num_loads`` named loads, seq as id."""
    records = cleaned(ticks).withColumn("id", col("seq"))
    current_version = table.version
    new_records = filter_new_rows(records, table, ["id"], _content_columns(records))
    for version, chunk in enumerate(
        split_by_batch(new_records, num_loads), current_version + 1
    ):
        yield f"records-{version}", chunk


def append_backlog(table: Table, ticks: DataFrame, num_loads: int = 2) -> Table:
    """Append records not yet in the table, using several loads to limit rework after a failure."""
    for load_name, chunk in pending_loads(table, ticks, num_loads):
        table.append(chunk, load_name)
    return table


def ingest_ticks(warehouse: Warehouse, ticks: DataFrame, deliveries: int = 1) -> Ledger:
    """Append new records from the unioned feeds to the warehouse ledger, unmodified."""
    ledger = Ledger(warehouse, "received_ticks", _RECORD_SCHEMA)
    for chunk in split_by_batch(_filter_new_records(ticks, ledger.table), deliveries):
        ledger.add(chunk)
    return ledger


def ingest_prices(
    warehouse: Warehouse, prices: DataFrame, deliveries: int = 1
) -> Ledger:
    return ingest_ticks(
        warehouse, prices.withColumn("feed", lit(PRICES.name)), deliveries
    )


def compute_control_totals(table: Table) -> DataFrame:
    """Compute a price table's control totals per batch and partition for source reconciliation."""
    grouped = table.read().groupBy("batch_id", PART_KEY)
    return grouped.agg(
        count("*").alias("row_count"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sum("price").alias("price_sum"),
    )


def validate_and_route_ticks(
    accepted_table: Table, rejected_table: Table, ticks: DataFrame
) -> None:
    """Route new records from the unioned feeds, unmodified, to the accepted or rejected table."""
    for table, filter_fn in ((accepted_table, accepted), (rejected_table, rejected)):
        table.append(
            _filter_new_records(filter_fn(ticks), table), f"records-{table.version + 1}"
        )


def summarise_activity(table: Table, ledger: Ledger) -> None:
    """Append hourly sketches of unprocessed prices from the ledger. Sketches are merged on read."""
    for load_name, ticks, _ in ledger.unread_by(table):
        table.append(
            build_hourly_sketches(accepted(ticks.where(in_feed(PRICES)))), load_name
        )


def upsert_corrections(table: Table, prices: DataFrame, load_name: str) -> bool:
    """Upsert prices, keeping the latest version per key. Loads may arrive in any order."""
    return table.accumulate(
        get_latest_versions(cleaned(prices)), load_name, combine_versions()
    )


def restate_averages(table: Table, new_prices: DataFrame | None = None) -> None:
    """Insert ``new_prices`` with averages based on the full history, and update affected rows.

    Rows written by other jobs since the last restatement are also recomputed. The window covers
    only the affected symbols, starting from each symbol's earliest affected row.
    """
    last_load_id = next(
        (load.id for load in table.history() if load.name.startswith(_RESTATEMENT)), ""
    )
    existing = table.read().drop("processed_at").withColumn(CHANGE, lit(UPDATE))
    new_prices = (
        existing.limit(0)
        if new_prices is None
        else new_prices.withColumn(CHANGE, lit(INSERT))
    )
    if table.version:
        changed_keys = (
            existing.where(col(LOAD_ID) > last_load_id)
            .select(*TICK_KEY)
            .union(new_prices.select(*TICK_KEY))
        )
        window_rows = materialize(select_rows_with_lookback(existing, changed_keys))
        existing = window_rows.withColumn(CHANGE, when(~col("is_lead_in"), UPDATE))
    ticks = existing.unionByName(new_prices, allowMissingColumns=True)
    restated = recompute_averages(ticks, seq_and_batch_columns()["batch_id"])
    is_changed = (col(CHANGE) == INSERT) | (col(CHANGE) == UPDATE) & col("is_restated")
    table.merge(restated.where(is_changed), f"{_RESTATEMENT}-{table.version + 1}")


def seq_and_batch_columns() -> dict[str, Column]:
    """Return the ``seq`` and ``batch_id`` expressions for a stored tick.

    ``seq`` is the row id. Ticks loaded from messages use the run start, in seconds since ``EPOCH``,
    as their batch id.
    """
    run_seconds = seconds_between(timestamp_ntz_lit(EPOCH), col("run_start")).cast(
        "long"
    )
    return {"seq": col("id"), "batch_id": coalesce(run_seconds, "batch_id")}


def export_records(warehouse: Warehouse, data_dir: str) -> None:
    """Export stored prices and volumes to a new input directory for jobs that read decoded records.

    Record ids are preserved, so reloading them into the same warehouse creates no duplicates.
    """
    for feed in FEEDS:
        records = (
            warehouse.table(feed.table).read().withColumns(seq_and_batch_columns())
        )
        write_table(records, data_dir, feed.records)


def export_tape(ticks: DataFrame, output_dir: str) -> DataFrame:
    """Write ticks to a new directory in global time order, and return them with ``tape_position``.

    Null event times sort last. A single shuffle both numbers the rows and determines the file
    layout, so each file holds a contiguous range of positions.
    """
    sort_keys = ["_untimed", *TICK_ORDER]
    series = Series.of(
        ticks.withColumn("_untimed", col("event_time").isNull()), [], sort_keys
    )
    numbered = series.slice_per_task().running(tape_position=running_count()).rows
    tape = numbered.drop("_untimed").sortWithinPartitions("tape_position")
    tape.write.option("maxRecordsPerFile", FILE_ROWS).parquet(output_dir)
    return ticks.sparkSession.read.schema(tape.schema).parquet(output_dir)


def _filter_new_records(ticks: DataFrame, table: Table) -> DataFrame:
    return filter_new_rows(ticks, table, ["seq", "feed"], _content_columns(ticks))


def _content_columns(ticks: DataFrame) -> list[str]:
    return [name for name in (*TICK_KEY, *MEASURES) if name in ticks.columns]
