"""Kafka source and sink. Requires Spark's ``spark-sql-kafka`` package.

All ``spark.tickloom.kafka.*`` settings are passed to the Kafka client, for example
``spark.tickloom.kafka.bootstrap.servers``.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros

from tickloom.feeds import FEEDS, Feed
from tickloom.functions.clock import EPOCH, timestamp_ntz_lit
from tickloom.session import get_setting, get_settings


def is_configured(spark: SparkSession) -> bool:
    """Return whether Kafka bootstrap servers are configured for the session."""
    return get_setting(spark, "kafka.bootstrap.servers") is not None


def source_options(
    spark: SparkSession,
    feeds: Sequence[Feed] = FEEDS,
    messages_per_batch: int | None = None,
    start: Mapping[str, Mapping[int, int]] | None = None,
) -> dict[str, str]:
    """Build the Kafka source options for the feeds' topics.

    A job without a checkpoint reads from the earliest offsets, or from ``start`` if set. ``start``
    maps each topic to the next offset per partition, such as another consumer's committed offsets.
    """
    options = {
        "subscribe": ",".join(feed.topic for feed in feeds),
        "startingOffsets": json.dumps(start) if start else "earliest",
        # With one task per Kafka partition, a large partition would be limited to a single core.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    if messages_per_batch:
        options["maxOffsetsPerTrigger"] = str(messages_per_batch)
    return options | _client_options(spark)


def to_envelope(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message envelope schema, with the broker timestamp in UTC."""
    since_epoch = unix_micros("timestamp") * expr("INTERVAL 1 MICROSECOND")
    return records.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        (timestamp_ntz_lit(EPOCH) + since_epoch).alias("received_at"),
    )


def stream_topics(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read Kafka topics as a stream of message envelopes."""
    return to_envelope(spark.readStream.format("kafka").options(**options).load())


def publish(messages: DataFrame) -> None:
    """Publish each ``payload`` to its ``topic`` with no key and at-least-once delivery."""
    records = messages.select("topic", col("payload").alias("value"))
    records.write.format("kafka").options(
        **_client_options(messages.sparkSession)
    ).save()


def _client_options(spark: SparkSession) -> dict[str, str]:
    return {
        f"kafka.{name}": value for name, value in get_settings(spark, "kafka").items()
    }
