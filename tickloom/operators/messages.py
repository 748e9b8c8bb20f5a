"""Conversion between broker messages and typed ticks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    format_string,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    raise_error,
    shiftleft,
    struct,
    when,
)

from tickloom.feeds import FEEDS, MEASURES, MESSAGE_KEY, TICK_KEY, Feed
from tickloom.functions import wire
from tickloom.functions.evaluation import evaluate_once
from tickloom.functions.numbers import finite_or_null

# Reject reasons for messages whose payload cannot be decoded as a JSON object.
UNDECODABLE_REASONS = ("no_payload", "bad_utf8", "bad_json")

_POSITION_BITS = 58


def filter_by_feeds(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Filter messages to the topics of the given feeds."""
    return messages.where(col("topic").isin([feed.topic for feed in feeds]))


def feed_name_from_topic(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Map a message's topic to its feed name."""
    return _value_by_topic(feeds, lambda feed: lit(feed.name))


def repartition_if_few_splits(messages: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan has so few input splits that most would be idle.

    Messages compress so well that a single split can take a minute to parse.
    """
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    if 2 * messages.rdd.getNumPartitions() >= parallelism:
        return messages
    return messages.repartition(parallelism, *MESSAGE_KEY)


def mark_decodable(messages: DataFrame) -> DataFrame:
    """Add ``decodable``: whether the payload is valid UTF-8 containing exactly one JSON object."""
    payload = col("payload")
    is_canonical = _value_by_topic(
        FEEDS, lambda feed: wire.has_canonical_layout(payload, feed)
    )
    decodable = when(is_canonical, True).otherwise(wire.is_json_object(payload))
    return messages.withColumn("decodable", evaluate_once(decodable))


def classify_messages(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Decode the feeds' messages, flagging malformed ones instead of failing.

    Well-formed messages get ``feed``, ``symbol``, ``event_time``, measures and a null ``reason``.
    Malformed messages get their first error as ``reason`` and retain their ``payload``.
    """
    payload = col("payload")
    tick = _value_by_topic(feeds, lambda feed: wire.parse_tick(payload, feed))
    # The projection uses codegen, and the generator after it stops filter pushdown from re-parsing.
    parsed = filter_by_feeds(messages, feeds).withColumn("tick", tick)
    flattened = parsed.select(
        *MESSAGE_KEY, "received_at", "payload", inline(array("tick"))
    )
    reason = coalesce("fault", when(col("event_time").isNull(), "bad_timestamp"))
    return flattened.select(
        *MESSAGE_KEY,
        "received_at",
        feed_name_from_topic(feeds).alias("feed"),
        *TICK_KEY,
        *[finite_or_null(name).alias(name) for name in MEASURES],
        reason.alias("reason"),
        when(reason.isNotNull(), payload).alias("payload"),
    )


def select_well_formed(classified: DataFrame) -> DataFrame:
    """Return the well-formed ticks from classified messages."""
    return classified.where(col("reason").isNull()).drop("reason", "payload")


def select_malformed(classified: DataFrame) -> DataFrame:
    """Return the malformed messages with their log position, reject reason and raw payload."""
    malformed = classified.where(col("reason").isNotNull())
    return malformed.select(*MESSAGE_KEY, "received_at", "reason", "payload")


def decode(messages: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Decode the feeds' well-formed messages into typed ticks. Supports batch and streaming."""
    return select_well_formed(classify_messages(messages, feeds))


def encode(feed: Feed) -> Column:
    """Serialize a tick to a message ``topic`` and ``payload``. Measures must be finite or null."""
    fields = {
        key: col("event_time" if key == "timestamp" else key) for key in feed.wire_keys
    }
    return struct(
        lit(feed.topic).alias("topic"), wire.encode_json_object(fields).alias("payload")
    )


def message_id() -> Column:
    """Derive a row id from a message's partition and offset, so it is stable across replays.

    Ids increase with partition and offset from the minimum 64-bit value, far from any record's seq.
    Five bits store the bit length of the partition id, leaving 58 bits for the offset in partition
    0 or 1 and 49 in partition 1,000. A position that does not fit raises an error, so ids never
    collide within a topic.
    """
    partition = col("partition_id")
    offset = col("msg_offset")
    bit_length = (
        when(partition == 0, 0).otherwise(length(F.bin(partition))).cast("long")
    )
    offset_bits = _POSITION_BITS - greatest(bit_length - 1, lit(0)).cast("int")
    fits = (bit_length < 32) & (call_function("shiftright", offset, offset_bits) == 0)
    # Mask off the partition id's leading 1 bit, which is implied by its bit length.
    high_bits = call_function("shiftleft", partition, offset_bits).bitwiseAND(
        2**_POSITION_BITS - 1
    )
    packed = shiftleft(bit_length, _POSITION_BITS) + high_bits + offset + -(2**63)
    error_msg = format_string(
        "Offset %d of partition %d does not fit an id", offset, partition
    )
    return when(fits, packed).otherwise(raise_error(error_msg))


def profile_schema_drift(
    messages: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the message count and first and last seen times per topic, field and JSON type."""
    fields = _value_by_topic(
        feeds, lambda feed: wire.parse_field_types(col("payload"), feed)
    )
    is_declared = _value_by_topic(
        feeds, lambda feed: col("field_name").isin(*feed.wire_keys)
    )
    return (
        filter_by_feeds(messages, feeds)
        # inline_outer stops the optimiser from inferring a filter that parses the payload again.
        .select("topic", "received_at", inline_outer(fields))
        .where(col("field_name").isNotNull())
        .groupBy("topic", "field_name", "json_type")
        .agg(
            is_declared.alias("is_declared"),
            count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _value_by_topic(
    feeds: Sequence[Feed], value_fn: Callable[[Feed], Column]
) -> Column:
    """Return ``value_fn(feed)`` for the feed matching a message's topic, or null if none does."""
    return coalesce(
        *[when(col("topic") == feed.topic, value_fn(feed)) for feed in feeds]
    )
