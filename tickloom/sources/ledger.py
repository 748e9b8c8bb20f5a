"""Idempotent ingestion: load each row once, regardless of source file, arrival order or run."""

from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tickloom.session import materialize
from tickloom.sources.tables import LOAD_ID, Load, Table, TableSpec
from tickloom.sources.warehouse import Warehouse

_DELIVERY_PREFIX = "delivery"


def filter_new_rows(
    df: DataFrame, table: Table, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not yet in the table, comparing only keys and checksums.

    Raises ValueError if an existing key arrives with different values in ``value_cols``, since
    skipping that row would lose data.
    """
    if not table.version:
        return df
    keys = list(keys)
    checksum = xxhash64(*value_cols)
    existing = table.read().select(*keys, checksum.alias("stored"))
    joined = df.select(*keys, checksum.alias("given")).join(existing, keys, "left")
    new_or_changed = materialize(joined.where("given IS DISTINCT FROM stored"))
    if conflict := new_or_changed.where("stored IS NOT NULL").select(keys).first():
        raise ValueError(
            f"{table.spec.name} already holds a different row with {conflict.asDict()}"
        )
    return df.join(new_or_changed.select(keys), keys, "left_semi")


class Delivery(NamedTuple):
    """An ingested batch: its load name, its rows and all previously ingested rows, if any."""

    load: str
    rows: DataFrame
    earlier: DataFrame | None


class Ledger:
    """An append-only table of numbered deliveries that downstream tables consume in order.

    Each consumer commits its output under the delivery's load name, so its own load history
    tracks its progress.
    """

    def __init__(self, warehouse: Warehouse, name: str, columns: str):
        self.table = warehouse.open(
            TableSpec(name, f"{columns}, {_DELIVERY_PREFIX} BIGINT NOT NULL")
        )

    def add(self, df: DataFrame) -> None:
        version = self.table.version + 1
        self.table.append(
            df.withColumn(_DELIVERY_PREFIX, lit(version)),
            f"{_DELIVERY_PREFIX}-{version}",
        )

    def unread_by(self, consumer: Table) -> Iterator[Delivery]:
        """Yield the deliveries after the last one that ``consumer`` processed, oldest first."""
        last_processed = next(
            (load.name for load in _iter_delivery_loads(consumer)), None
        )
        pending = list(
            takewhile(
                lambda load: load.name != last_processed,
                _iter_delivery_loads(self.table),
            )
        )
        ledger_df = self.table.read()
        delivery_col = col(_DELIVERY_PREFIX)
        for load in reversed(pending):
            batch_df = ledger_df.where(
                (delivery_col == load.number) & (col(LOAD_ID) >= load.id)
            )
            history_df = (
                ledger_df.where(delivery_col < load.number) if load.number > 1 else None
            )
            yield Delivery(load.name, batch_df, history_df)


def _iter_delivery_loads(table: Table) -> Iterator[Load]:
    return (load for load in table.history() if load.name.startswith(_DELIVERY_PREFIX))
