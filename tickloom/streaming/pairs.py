"""Join live prices and volumes across runs. Each feed must arrive in ``received_at`` order.

Each feed's watermark is its latest arrival time, and a tick is buffered until the other feed's
watermark passes its deadline. Ticks are therefore never dropped for a late event time, and either
feed may run ahead. Ticks are buffered in a state table because a stream-stream join would ingest
an entire backlog into its state store row by row, keep all duplicates of a tick in one task, and
never flush the ticks still buffered when the feeds end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tickloom.feeds import (
    FEEDS,
    PRICES,
    RUN_SECONDS,
    TICK_KEY,
    TICK_SORT_KEY,
    VOLUMES,
    Feed,
)
from tickloom.functions.clock import HOUR_SECONDS, timestamp_ntz_lit, seconds
from tickloom.operators.pairing import in_feed, join_feeds, union_feeds
from tickloom.operators.series import Series, running_max, running_min
from tickloom.operators.validation import accepted, cleaned
from tickloom.session import staging
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.job import StreamJob

_PRUNE_AFTER_LOADS = 30

_ARRIVAL_SCHEMA = """
    feed STRING NOT NULL, seq BIGINT NOT NULL, symbol STRING NOT NULL,
    event_time TIMESTAMP_NTZ NOT NULL, received_at TIMESTAMP_NTZ NOT NULL
"""

LIVE_PAIRS = TableSpec(
    "live_pairs",
    """
    price_seq BIGINT NOT NULL, volume_seq BIGINT NOT NULL, symbol STRING NOT NULL,
    event_time TIMESTAMP_NTZ NOT NULL, price DOUBLE, volume DOUBLE, price_volume_ratio DOUBLE
    """,
)
JOIN_STATE = TableSpec(
    "live_pairs_waiting", f"{_ARRIVAL_SCHEMA}, price DOUBLE, volume DOUBLE"
)
UNPAIRED_ALERTS = TableSpec("unpaired_alerts", _ARRIVAL_SCHEMA)
UNPAIRED_ALERTS_STATE = TableSpec(
    "unpaired_alerts_waiting", f"{_ARRIVAL_SCHEMA}, settled BOOLEAN NOT NULL"
)


class Watermarks:
    """The latest arrival time of each feed, persisted across restarts."""

    def __init__(self, warehouse: Warehouse, parent_spec: TableSpec):
        schema = "feed STRING NOT NULL, received_at TIMESTAMP_NTZ NOT NULL"
        self.table = warehouse.open(TableSpec(f"{parent_spec.name}_watermarks", schema))

    def advance(self, ticks: DataFrame, load_name: str) -> None:
        arrivals = ticks.unionByName(
            self.table.read(before=load_name), allowMissingColumns=True
        )
        latest = arrivals.groupBy("feed").agg(F.max("received_at").alias("received_at"))
        self.table.replace(latest, load_name)

    def overdue(self, wait_seconds: int, before: str | None = None) -> Column:
        """Return a predicate for ticks whose deadline is behind the other feed's watermark."""
        deadline = col("received_at") + seconds(wait_seconds)
        expired = lit(False)
        for feed, watermark in (
            self.table.read(before).select("feed", "received_at").collect()
        ):
            expired |= (col("feed") != feed) & (deadline < timestamp_ntz_lit(watermark))
        return expired


class CrossRunJoin(StreamJob):
    """Join prices and volumes that arrive within ``wait_seconds`` of each other.

    Each tick is appended to the state table once. Expired ticks are filtered out on read and only
    periodically pruned by rewriting the table.
    """

    name = "cross-run-join"

    def __init__(self, warehouse: Warehouse, wait_seconds: int = HOUR_SECONDS):
        super().__init__(warehouse)
        self.wait_seconds = wait_seconds
        self.pairs = warehouse.open(LIVE_PAIRS)
        self.waiting = warehouse.open(JOIN_STATE)
        self.watermarks = Watermarks(warehouse, LIVE_PAIRS)

    def prepare(self, prices: DataFrame, volumes: DataFrame) -> DataFrame:
        ticks = union_feeds(prices, volumes)
        return cleaned(
            ticks.select("feed", "seq", *TICK_KEY, "received_at", "price", "volume")
        )

    def process(self, rows: DataFrame, load_name: str) -> None:
        state = self.waiting.read(load_name).where(
            ~self.watermarks.overdue(self.wait_seconds, load_name)
        )
        state = state.select(*rows.columns, lit(False).alias("is_new"))
        ticks = rows.withColumn("is_new", lit(True)).unionByName(state)

        def select_feed(feed: Feed) -> DataFrame:
            feed_ticks = ticks.where(in_feed(feed))
            return feed_ticks.select(
                "seq", *TICK_KEY, "received_at", "is_new", feed.measure
            )

        arrival_gap = F.abs(col("price_received_at") - col("volume_received_at"))
        is_new = col("price_is_new") | col("volume_is_new")
        joined = join_feeds(select_feed(PRICES), select_feed(VOLUMES))
        self.pairs.append(
            joined.where(is_new & (arrival_gap <= seconds(self.wait_seconds))),
            load_name,
        )
        self.watermarks.advance(rows, load_name)
        unexpired = ~self.watermarks.overdue(self.wait_seconds)
        if self.waiting.version % _PRUNE_AFTER_LOADS:
            self.waiting.append(rows.where(unexpired), load_name)
        else:
            self.waiting.replace(ticks.where(unexpired), load_name)


class UnpairedAlerts(StreamJob):
    """Alert on each tick with no match arriving in the other feed within ``wait_seconds``."""

    name = "unpaired-alerts"

    def __init__(self, warehouse: Warehouse, wait_seconds: int = RUN_SECONDS):
        super().__init__(warehouse)
        self.wait_seconds = wait_seconds
        self.alerts = warehouse.open(UNPAIRED_ALERTS)
        self.waiting = warehouse.open(UNPAIRED_ALERTS_STATE)
        self.watermarks = Watermarks(warehouse, UNPAIRED_ALERTS)

    def prepare(self, prices: DataFrame, volumes: DataFrame) -> DataFrame:
        ticks = accepted(union_feeds(prices, volumes))
        return ticks.select(
            "feed", "seq", *TICK_KEY, "received_at", lit(False).alias("settled")
        )

    def process(self, rows: DataFrame, load_name: str) -> None:
        state = self.waiting.read(before=load_name).select(*rows.columns)
        self.watermarks.advance(rows, load_name)
        expired = self.watermarks.overdue(self.wait_seconds)
        unmatched = ~col("settled")
        with staging(self.warehouse.spark) as stage:
            ticks = stage(
                self._settle(rows.unionByName(state)).where(unmatched | ~expired)
            )
            self.alerts.append(ticks.where(unmatched & expired), load_name)
            self.waiting.replace(ticks.where(~expired), load_name)

    def finish(self) -> None:
        """Treat both feeds as ended and flush alerts for the remaining unmatched ticks."""
        load_name = f"end-{self.waiting.version}"
        state = self.waiting.read()
        self.alerts.append(state.where(~col("settled")), load_name)
        self.waiting.replace(state.withColumn("settled", lit(True)), load_name)

    def _settle(self, ticks: DataFrame) -> DataFrame:
        """Set ``settled`` on ticks whose previous or next match is within ``wait_seconds``."""
        arrival = col("received_at")
        tolerance = seconds(self.wait_seconds)
        arrivals = {feed.name: when(in_feed(feed), arrival) for feed in FEEDS}
        nearest = (
            Series.of(ticks, TICK_SORT_KEY, ["received_at", "feed", "seq"])
            .running(
                **{f"last_{name}": running_max(time) for name, time in arrivals.items()}
            )
            .reversed()
            .running(
                **{f"next_{name}": running_min(time) for name, time in arrivals.items()}
            )
        )

        def get_match_time(direction: str) -> Column:
            volume_time = col(f"{direction}_volume")
            price_time = col(f"{direction}_price")
            return when(in_feed(PRICES), volume_time).otherwise(price_time)

        in_range = [
            get_match_time("last") >= arrival - tolerance,
            get_match_time("next") <= arrival + tolerance,
        ]
        flagged = nearest.rows.withColumn("settled", greatest("settled", *in_range))
        return flagged.select(*ticks.columns)
