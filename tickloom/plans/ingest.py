"""Jobs that ingest the raw message log into the price, volume and analytics tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.feeds import (
    BATCH_MESSAGES,
    FEEDS,
    MESSAGE_KEY,
    PRICES,
    TICK_KEY,
    VOLUMES,
    Feed,
)
from tickloom.operators.pairing import PAIR_VALUE_COLUMNS
from tickloom.sources import kafka
from tickloom.sources.dataset import read_table, stream_messages
from tickloom.sources.tables import PART_KEY
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.audit import count_rows_by_batch
from tickloom.streaming.consumers import ConsumerGroupDelivery
from tickloom.streaming.refresh import LIVE_POLICY, RefreshJob


def analytics_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Consume both topics, add moving averages, join prices to volumes and load all three tables.

    Returns the analytics table, which holds, per symbol and event time, the pair from the first
    two-minute run in which both the price and the volume arrived. Reruns with the same output are
    incremental and read only new messages.
    """
    messages = stream_messages(spark, data_dir)
    job = RefreshJob(Warehouse(spark, output)).drain(messages, progress=progress)
    return job.analytics.read().select(*TICK_KEY, "run_start", *PAIR_VALUE_COLUMNS)


def price_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the price topic into hourly partitions, with a five-row moving average per run."""
    return _ingest(spark, data_dir, output, PRICES, PART_KEY)


def volume_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the volume topic, unpartitioned, with a five-row moving average per run."""
    return _ingest(spark, data_dir, output, VOLUMES)


def live_broker_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the three tables in batches that close after five seconds or 10,000 decoded messages.

    The time limit uses tumbling windows on broker time, so a replay produces the same batches.
    Messages are counted per topic, including those that decode but are malformed.

    Reads from Kafka if the session configures a broker, and otherwise from the archived log.
    Returns each batch's row count per table and the arrival time of its last message.
    """
    if kafka.is_configured(spark):
        max_offsets_per_trigger = (
            len(FEEDS) * BATCH_MESSAGES * spark.sparkContext.defaultParallelism
        )
        messages = kafka.stream_topics(
            spark, kafka.source_options(spark, FEEDS, max_offsets_per_trigger)
        )
    else:
        messages = stream_messages(spark, data_dir)
    return count_rows_by_batch(
        RefreshJob(Warehouse(spark, output), rule=LIVE_POLICY).drain(messages)
    )


def resume_from_commits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume each consumer group from its latest committed offset, including after a rewind."""
    job = ConsumerGroupDelivery(
        Warehouse(spark, output), read_table(spark, data_dir, "offset_commits")
    )
    delivered_df = job.drain(stream_messages(spark, data_dir)).delivered.read()
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return delivered_df.select("group_id", *MESSAGE_KEY, "received_at", payload_bytes)


def _ingest(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed, *extra: str
) -> DataFrame:
    job = RefreshJob(Warehouse(spark, output), [feed])
    ingested_df = job.drain(stream_messages(spark, data_dir)).tables[feed].read()
    return ingested_df.select(
        "partition_id",
        "msg_offset",
        *TICK_KEY,
        "run_start",
        *feed.measures,
        feed.average,
        *extra
    )
