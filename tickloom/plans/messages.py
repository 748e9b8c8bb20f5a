"""Jobs that read, audit and publish the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tickloom.feeds import (
    BATCH_MESSAGES,
    MEASURES,
    MESSAGE_KEY,
    PRICES,
    TICK_KEY,
    VOLUMES,
)
from tickloom.operators import messages, offsets, publishing
from tickloom.operators.validation import cleaned, filter_positive
from tickloom.session import materialize
from tickloom.sources import kafka
from tickloom.sources.dataset import read_feeds, read_table
from tickloom.sources.message_log import MessageLog
from tickloom.sources.warehouse import QUARANTINE, Warehouse


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed messages from both topics into one typed tick table."""
    ticks = messages.decode(read_table(spark, data_dir, "feed_messages"))
    return ticks.select(*MESSAGE_KEY, *TICK_KEY, *MEASURES)


def message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed messages with their raw payload and first error for later repair."""
    log_df = read_table(spark, data_dir, "feed_messages")
    table = Warehouse(spark, output).table(QUARANTINE)
    table.insert_new(
        messages.select_malformed(messages.classify_messages(log_df)),
        f"scan-{table.version + 1}",
    )
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return table.read().select(*MESSAGE_KEY, "received_at", "reason", payload_bytes)


def bounded_batch_read(
    spark: SparkSession, data_dir: str, size: int = BATCH_MESSAGES
) -> DataFrame:
    """Split each topic's decodable messages into full batches by arrival for throttled catch-up."""
    log_df = messages.mark_decodable(
        messages.filter_by_feeds(read_table(spark, data_dir, "feed_messages"))
    )
    # Batch assignment scans its input twice; materialize the offsets to parse payloads only once.
    decodable_df = materialize(
        log_df.where("decodable").select(*MESSAGE_KEY, "received_at")
    )
    return offsets.assign_batches(decodable_df, size).select(
        *MESSAGE_KEY, "batch_no", "batch_position"
    )


def offset_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's offsets and the high-water mark a consumer would commit."""
    return offsets.high_water_marks(read_table(spark, data_dir, "feed_messages"))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every commit and flag offset rewinds."""
    log_df = read_table(spark, data_dir, "feed_messages")
    return offsets.lag_history(log_df, read_table(spark, data_dir, "offset_commits"))


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from message arrival to offset commit per consumer group and hour."""
    log_df = read_table(spark, data_dir, "feed_messages")
    return offsets.commit_latencies(
        log_df, read_table(spark, data_dir, "offset_commits")
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition that may indicate message loss."""
    return offsets.find_offset_gaps(read_table(spark, data_dir, "feed_messages"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and JSON types to detect fields that the table schemas would drop."""
    return messages.profile_schema_drift(read_table(spark, data_dir, "feed_messages"))


def tick_history_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive full quotes from the source ticks and publish each as price and volume messages.

    Each tick is published once, with a quote derived from the history available at that time.
    Returns the decoded contents of all messages published so far.
    """
    ticks = read_table(spark, data_dir, "source_ticks")
    quotes = publishing.build_quote_history(filter_positive(ticks, "price"))
    decoded_df = _publish(
        publishing.split_into_messages(quotes), output, "source_ticks"
    )
    return decoded_df.withColumn("volume", col("volume").try_cast("long"))


def table_replay_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay stored prices and volumes to their topics and return the decoded messages."""
    prices, volumes = read_feeds(spark, data_dir)
    replay_df = publishing.feed_messages(cleaned(prices), PRICES).unionByName(
        publishing.feed_messages(cleaned(volumes), VOLUMES)
    )
    return _publish(replay_df, output, "records")


def _publish(messages_df: DataFrame, output: str | None, source: str) -> DataFrame:
    """Append new messages to the warehouse log and forward them to Kafka if it is configured."""
    spark = messages_df.sparkSession
    message_log = MessageLog(Warehouse(spark, output))
    message_log.publish(messages_df, source)
    if kafka.is_configured(spark):
        message_log.forward(kafka.publish)
    return messages.decode(message_log.read(source)).select(
        "topic", *TICK_KEY, *MEASURES
    )
