"""Deliver the message log to consumer groups, starting from their committed offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.feeds import MESSAGE_KEY
from tickloom.functions.clock import timestamp_ntz_lit, utc_now
from tickloom.operators.offsets import (
    GROUP_PARTITION_KEY,
    get_committed_offsets,
    fan_out_to_subscriptions,
)
from tickloom.session import materialize
from tickloom.sources.dataset import SCHEMAS
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.job import StreamJob

DELIVERED_MESSAGES = TableSpec(
    "delivered_messages",
    """
    group_id STRING NOT NULL, topic STRING NOT NULL, partition_id BIGINT NOT NULL,
    msg_offset BIGINT NOT NULL, received_at TIMESTAMP_NTZ, payload BINARY
    """,
)
DELIVERY_COMMITS = TableSpec("delivery_commits", SCHEMAS["offset_commits"])


class ConsumerGroupDelivery(StreamJob):
    """Deliver unread messages to each consumer group for every topic it has committed offsets in.

    Partitions without a committed offset are read from the earliest message.
    """

    name = "group-delivery"

    def __init__(self, warehouse: Warehouse, commits: DataFrame):
        super().__init__(warehouse)
        self.delivered = warehouse.open(DELIVERED_MESSAGES)
        self.commits = warehouse.open(DELIVERY_COMMITS)
        # Materialize the offsets so Spark knows their size when deciding whether to broadcast.
        self._starts = materialize(get_committed_offsets(commits))

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*MESSAGE_KEY, "received_at", "payload")

    def process(self, rows: DataFrame, load_name: str) -> None:
        subscriptions = self._starts.select("group_id", "topic").distinct()
        candidates = fan_out_to_subscriptions(rows, subscriptions).join(
            self._starts, [*GROUP_PARTITION_KEY], "left"
        )
        start = col("next_offset")
        self.delivered.append(
            candidates.where(start.isNull() | (col("msg_offset") >= start)), load_name
        )

        grouped = self.delivered.changes(load_name).groupBy(*GROUP_PARTITION_KEY)
        offsets = grouped.agg((F.max("msg_offset") + 1).alias("next_offset"))
        self.commits.append(
            offsets.withColumn("committed_at", timestamp_ntz_lit(utc_now())), load_name
        )

    def positions(self) -> DataFrame:
        """Return the next offset to read for each consumer group and partition."""
        offsets = self._starts.unionByName(
            self.commits.read().select(*self._starts.columns)
        )
        return offsets.groupBy(*GROUP_PARTITION_KEY).agg(
            F.max("next_offset").alias("next_offset")
        )
