"""Jobs that load, read, compact and update partitioned tick tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    hour,
    input_file_name,
    size,
)

from tickloom.feeds import PRICES, TICK_KEY, VOLUMES
from tickloom.functions.clock import Grain
from tickloom.functions.numbers import finite_or_null
from tickloom.loads import ticks as loads
from tickloom.operators.pairing import in_feed
from tickloom.session import resolve_output_folder
from tickloom.sources.dataset import read_table
from tickloom.sources.tables import PART_KEY, Table
from tickloom.sources.warehouse import Warehouse


def hourly_partition_listing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load prices into hourly partitions and list their time ranges and row and symbol counts."""
    table = _load_price_table(Warehouse(spark, output), data_dir)
    counts = [
        count("*").alias("row_count"),
        count_distinct("symbol").alias("symbol_count"),
    ]
    partition_stats = table.partitions().join(
        table.read().groupBy(PART_KEY).agg(*counts), PART_KEY
    )
    return partition_stats.drop(PART_KEY)


def daily_partition_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally append volumes to daily partitions, assigning each row a unique id."""
    table = Warehouse(spark, output).table(VOLUMES.table, Grain.DAY)
    loads.append_backlog(table, read_table(spark, data_dir, "volume_ticks"))
    return table.read().select("seq", "id", *TICK_KEY, "volume", PART_KEY)


def monthly_partition_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally append prices to monthly partitions for long-term history."""
    table = Warehouse(spark, output).table(PRICES.table, Grain.MONTH)
    loads.append_backlog(table, read_table(spark, data_dir, "price_ticks"))
    return table.read().select("seq", *TICK_KEY, *PRICES.measures, PART_KEY)


def price_range_read(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    after: datetime | None = None,
    until: datetime | None = None,
    hours: int | None = 24,
) -> DataFrame:
    """Load prices into hourly partitions, then read a time range using partition pruning.

    If ``after`` is not set, the range looks back ``hours`` from ``until``, which defaults to the
    latest price's timestamp. If ``hours`` is also None, the range has no lower bound.
    """
    table = _load_price_table(Warehouse(spark, output), data_dir)
    if hours and not after:
        until = until or table.latest_time()
        after = until and until - timedelta(hours=hours)
    return _as_records(table.read_range(after, until)).select(
        "seq", *TICK_KEY, *PRICES.measures
    )


def partition_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the hourly price table's small files into daily partitions and return their stats."""
    table = _load_price_table(Warehouse(spark, output), data_dir, 2)
    table.compact(grain=Grain.DAY)
    compacted = table.read().withColumn("file", input_file_name())
    return compacted.groupBy(PART_KEY).agg(
        size(collect_set(hour("event_time"))).cast("long").alias("hours_merged"),
        count("*").alias("row_count"),
        count_distinct("symbol").alias("symbol_count"),
        F.sum("price").alias("price_sum"),
        size(collect_set("file")).cast("long").alias("file_count"),
    )


def late_tick_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute stored moving averages made stale by late ticks and return the restated rows."""
    prices = read_table(spark, data_dir, "price_ticks")
    table = Warehouse(spark, output).table(PRICES.table)
    for new_ticks in [ticks for _, ticks in loads.pending_loads(table, prices, 2)] or [
        None
    ]:
        loads.restate_averages(table, new_ticks)
    restated = _as_records(table.read()).where(col("settled_batch_id").isNotNull())
    return restated.select(
        "seq", *TICK_KEY, "batch_id", "settled_batch_id", PRICES.average
    )


def correction_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert current prices so that a re-sent or corrected tick replaces its earlier version."""
    warehouse = Warehouse(spark, output)
    prices = read_table(spark, data_dir, "price_ticks")
    table = warehouse.open(loads.CURRENT_PRICES)
    for load, ticks, _ in loads.ingest_prices(
        warehouse, prices, deliveries=2
    ).unread_by(table):
        loads.upsert_corrections(table, ticks.where(in_feed(PRICES)), load)
    return table.contents().drop("first_batch_id", "first_seq")


def time_ordered_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all price records, including invalid ones, globally sorted by time and numbered."""
    prices = read_table(spark, data_dir, "price_ticks")
    ticks = prices.select("seq", *TICK_KEY, finite_or_null("price").alias("price"))
    exported = loads.export_tape(
        ticks, f"{resolve_output_folder(spark, output)}/price_tape"
    )
    return exported.select("seq", "tape_position", *TICK_KEY, "price")


def _as_records(df: DataFrame) -> DataFrame:
    return df.withColumns(loads.seq_and_batch_columns())


def _load_price_table(
    warehouse: Warehouse, data_dir: str, load_count: int = 1
) -> Table:
    prices = read_table(warehouse.spark, data_dir, "price_ticks")
    return loads.append_backlog(warehouse.table(PRICES.table), prices, load_count)
