"""A table-backed broker substitute that assigns partitions and offsets to published messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tickloom.functions.clock import timestamp_ntz_lit, utc_now
from tickloom.sources.dataset import ENVELOPE_SCHEMA
from tickloom.sources.ledger import Ledger, filter_new_rows
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import Warehouse

FORWARDED_COUNTS = TableSpec(
    "forwarded_counts", "topic STRING NOT NULL, count BIGINT NOT NULL"
)

_LINEAGE_SCHEMA = (
    "source STRING NOT NULL, source_id BIGINT NOT NULL, source_checksum BIGINT NOT NULL"
)

# The low bits of ``monotonically_increasing_id``, which hold the row index within a partition.
_ROW_BITS = 33


class MessageLog:
    """A log of published messages, stored in the envelope schema with source lineage columns."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._ledger = Ledger(
            warehouse, "published_messages", f"{ENVELOPE_SCHEMA}, {_LINEAGE_SCHEMA}"
        )

    def publish(self, messages: DataFrame, source: str) -> None:
        """Append each ``payload`` to its ``topic`` with no message key, once per ``source_id``.

        Each task writes its own log partition, so the initial load needs no shuffle. Each load
        gets a separate offset range.
        """
        table = self._ledger.table
        keys = ["source_id", "source", "topic"]
        new_messages = filter_new_rows(
            messages.withColumn("source", lit(source)), table, keys, ["source_checksum"]
        )
        row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        by_topic = new_messages.withColumn("_row", row_index).sortWithinPartitions(
            "topic", "_row"
        )
        with_offsets = by_topic.withColumns(
            {
                "partition_id": spark_partition_id(),
                "msg_offset": (table.version << _ROW_BITS) + row_index,
                "received_at": timestamp_ntz_lit(utc_now()),
            }
        )
        self._ledger.add(with_offsets)

    def forward(self, send: Callable[[DataFrame], None]) -> None:
        """Forward unsent messages with ``send``. A failed load is resent on the next call."""
        counts_table = self._warehouse.open(FORWARDED_COUNTS)
        for delivery in self._ledger.unread_by(counts_table):
            send(delivery.rows)
            counts_table.append(delivery.rows.groupBy("topic").count(), delivery.load)

    def read(self, source: str | None = None) -> DataFrame:
        """Read all messages, optionally filtered by source."""
        messages = self._ledger.table.read()
        return messages.where(col("source") == source) if source else messages
