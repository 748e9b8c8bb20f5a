"""Tick table specs and the warehouse that manages their storage location and catalog database."""

import hashlib
from dataclasses import replace

from pyspark.sql import SparkSession

from tickloom.feeds import MESSAGE_KEY, PRICES, TICK_SORT_KEY, VOLUMES
from tickloom.functions.clock import Grain
from tickloom.session import resolve_output_folder
from tickloom.sources.filesystem import Folder
from tickloom.sources.tables import DEFINITION_FILE, Table, TableSpec, to_sql_literal

ANALYTICS = "stock_analytics_data"
QUARANTINE = "quarantined_messages"
RUN_COUNTS = "run_counts"

_TICK_SCHEMA = """
    id BIGINT NOT NULL, symbol STRING NOT NULL, event_time TIMESTAMP_NTZ NOT NULL,
    processed_at TIMESTAMP_NTZ NOT NULL
"""
_PRICE_SCHEMA = """
    price DOUBLE, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, price_moving_avg DOUBLE
"""
_VOLUME_SCHEMA = "volume DOUBLE, trading_volume_moving_avg DOUBLE"

# Row lineage: decoded records have a seq; messages have a partition, an offset and a run.
_LINEAGE_SCHEMA = """
    seq BIGINT, partition_id BIGINT, msg_offset BIGINT, received_at TIMESTAMP_NTZ,
    run_start TIMESTAMP_NTZ, batch_id BIGINT
"""

_SPECS = (
    TableSpec(
        PRICES.table,
        f"{_TICK_SCHEMA}, {_PRICE_SCHEMA}, {_LINEAGE_SCHEMA}, settled_batch_id BIGINT",
        key=("id",),
        grain=Grain.HOUR,
    ),
    TableSpec(
        VOLUMES.table,
        f"{_TICK_SCHEMA}, {_VOLUME_SCHEMA}, {_LINEAGE_SCHEMA}",
        key=("id",),
    ),
    TableSpec(
        ANALYTICS,
        f"""
        {_TICK_SCHEMA}, {_PRICE_SCHEMA}, {_VOLUME_SCHEMA}, price_volume_ratio DOUBLE, run_start TIMESTAMP_NTZ,
        price_seq BIGINT, volume_seq BIGINT, price_batch_id BIGINT, volume_batch_id BIGINT
        """,
        key=TICK_SORT_KEY,
    ),
    TableSpec(
        QUARANTINE,
        """
        topic STRING NOT NULL, partition_id BIGINT NOT NULL, msg_offset BIGINT NOT NULL,
        received_at TIMESTAMP_NTZ NOT NULL, reason STRING NOT NULL, payload BINARY,
        processed_at TIMESTAMP_NTZ NOT NULL
        """,
        key=MESSAGE_KEY,
        time_column="received_at",
    ),
    TableSpec(
        RUN_COUNTS,
        """
        run_start TIMESTAMP_NTZ NOT NULL, load_name STRING NOT NULL, price_rows BIGINT,
        volume_rows BIGINT, rejected_rows BIGINT, joined_rows BIGINT, analytics_rows BIGINT,
        processed_at TIMESTAMP_NTZ NOT NULL
        """,
    ),
)
TABLES = {spec.name: spec for spec in _SPECS}


class Warehouse:
    """A folder of tables that can be queried in SQL as ``<database>.<table>``.

    ``location`` defaults to a new shared folder, and ``database`` defaults to a name derived from
    a hash of the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, resolve_output_folder(spark, location))
        self.location = self._folder.path
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"tickloom_{digest[:16]}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literal(self.location)}"
        )

    def table(self, name: str, grain: Grain | None = None) -> Table:
        """Open a standard table, creating it partitioned by ``grain`` if it does not exist."""
        if name not in TABLES:
            raise ValueError(f"Unknown table {name!r}; choose from {', '.join(TABLES)}")
        if grain:
            return self.open(replace(TABLES[name], grain=grain))
        return self.open(TableSpec.stored_in(self._folder / name) or TABLES[name])

    def open(self, spec: TableSpec) -> Table:
        """Open the table defined by ``spec``, creating it if it does not exist."""
        return Table(self.spark, spec, self._folder / spec.name, self.database)

    def existing(self, name: str) -> Table:
        """Open an existing table, raising ValueError if it does not exist."""
        spec = TableSpec.stored_in(self._folder / name)
        if spec is None:
            raise ValueError(f"{self.location} holds no table {name!r}")
        return self.open(spec)

    def pin(self, name: str, value: str) -> None:
        """Persist a setting that the stored data depends on, and reject later changes to it."""
        stored_value = self._folder.read_text(f"_{name}")
        if stored_value is None:
            self._folder.write_text(f"_{name}", value)
        elif stored_value != value:
            raise ValueError(
                f"{self.location} was built with the {name} {stored_value}, not {value}"
            )

    def tables(self) -> list[Table]:
        """Return all tables in the warehouse, including those written by other applications."""
        names = [
            path.partition("/")[0] for path in self._folder.find(f"*/{DEFINITION_FILE}")
        ]
        return [self.existing(name) for name in names]

    def progress(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.location}/_progress/{job_name}"
