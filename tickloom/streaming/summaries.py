"""Streaming summary tables that accept arbitrarily late ticks.

Without a watermark, Spark's state store would retain every key indefinitely. These jobs use the
output table as state instead: each micro-batch is aggregated and merged with only the stored rows
in its time range, and only changed rows are written.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
    window,
)

from tickloom.feeds import RUN_SECONDS, TICK_KEY, TICK_SORT_KEY
from tickloom.functions.clock import Grain, floor_time, timestamp_ntz_lit, seconds
from tickloom.operators.bars import combine_price_bars, build_price_bars
from tickloom.operators.keys import deduplicate_by_key
from tickloom.operators.market import top_per_group
from tickloom.operators.validation import cleaned, filter_positive
from tickloom.session import staging
from tickloom.sources.tables import CHANGE, DELETE, INSERT, UPDATE, TableSpec
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.job import StreamJob

_BOUNDARY_TICK_TYPE = "STRUCT<event_time: TIMESTAMP_NTZ, seq: BIGINT, price: DOUBLE>"

FIRST_ARRIVALS = TableSpec(
    "first_arrivals",
    """
    symbol STRING NOT NULL, event_time TIMESTAMP_NTZ NOT NULL, seq BIGINT NOT NULL, volume DOUBLE,
    received_at TIMESTAMP_NTZ NOT NULL
    """,
    key=TICK_SORT_KEY,
    grain=Grain.DAY,
)
PRICE_BARS = TableSpec(
    "price_bars",
    f"""
    symbol STRING NOT NULL, bar_start TIMESTAMP_NTZ NOT NULL, opening {_BOUNDARY_TICK_TYPE},
    bar_high DOUBLE, bar_low DOUBLE, closing {_BOUNDARY_TICK_TYPE}, tick_count BIGINT
    """,
    key=("symbol", "bar_start"),
    grain=Grain.DAY,
    time_column="bar_start",
)
WINDOW_TOTALS = TableSpec(
    "window_totals",
    """
    window_start TIMESTAMP_NTZ NOT NULL, symbol STRING NOT NULL, total_volume DOUBLE,
    tick_count BIGINT
    """,
    key=("window_start", "symbol"),
    grain=Grain.DAY,
    time_column="window_start",
)
SESSIONS = TableSpec(
    "activity_sessions",
    """
    symbol STRING NOT NULL, session_start TIMESTAMP_NTZ NOT NULL, session_end TIMESTAMP_NTZ,
    tick_count BIGINT, total_volume DOUBLE
    """,
    key=("symbol", "session_start"),
    time_column="session_start",
)


class VolumeDeduplicator(StreamJob):
    """Deduplicate volume ticks by symbol and event time, keeping the first to arrive."""

    name = "first-arrivals"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.arrivals = warehouse.open(FIRST_ARRIVALS)

    def prepare(self, volumes: DataFrame) -> DataFrame:
        return cleaned(volumes.select(*TICK_KEY, "seq", "volume", "received_at"))

    def process(self, rows: DataFrame, load_name: str) -> None:
        self.arrivals.insert_new(
            deduplicate_by_key(rows, ["received_at", "seq"]), load_name
        )


class LiveBars(StreamJob):
    """Maintain OHLC price bars; a late tick updates the bar covering its event time."""

    name = "live-bars"

    def __init__(self, warehouse: Warehouse, bar_seconds: int = 60):
        super().__init__(warehouse)
        self.bar_seconds = bar_seconds
        self.table = warehouse.open(PRICE_BARS)

    def prepare(self, prices: DataFrame) -> DataFrame:
        return filter_positive(prices, "price").select("seq", *TICK_KEY, "price")

    def process(self, rows: DataFrame, load_name: str) -> None:
        self.table.accumulate(
            build_price_bars(rows, self.bar_seconds), load_name, combine_price_bars()
        )

    def bars(self) -> DataFrame:
        return self.table.read().select(
            "symbol",
            "bar_start",
            col("opening.price").alias("bar_open"),
            "bar_high",
            "bar_low",
            col("closing.price").alias("bar_close"),
            "tick_count",
        )


class WindowedVolumeTotals(StreamJob):
    """Maintain traded volume per symbol over sliding windows spanning ``steps`` slide intervals."""

    name = "volume-leaders"

    def __init__(
        self, warehouse: Warehouse, step_seconds: int = RUN_SECONDS, steps: int = 5
    ):
        super().__init__(warehouse)
        self.step_seconds = step_seconds
        self.steps = steps
        self.totals = warehouse.open(WINDOW_TOTALS)

    def prepare(self, volumes: DataFrame) -> DataFrame:
        return filter_positive(volumes, "volume").select(
            "symbol",
            floor_time("event_time", self.step_seconds).alias("step_start"),
            col("volume").alias("total_volume"),
            lit(1).alias("tick_count"),
        )

    def process(self, rows: DataFrame, load_name: str) -> None:
        sums = [F.sum(name).alias(name) for name in ("total_volume", "tick_count")]
        # Pre-aggregate per step to avoid copying every tick into each overlapping window.
        step_totals = rows.groupBy("symbol", "step_start").agg(*sums)
        duration = f"{self.steps * self.step_seconds} seconds"
        slide = f"{self.step_seconds} seconds"
        window_start = window("step_start", duration, slide)["start"].alias(
            "window_start"
        )
        self.totals.accumulate(
            step_totals.groupBy(window_start, "symbol").agg(*sums), load_name, sums
        )

    def board(self, top_n: int = 5) -> DataFrame:
        """Return the ``top_n`` symbols by traded volume in each window."""
        order_by = [desc("total_volume"), "symbol"]
        ranked = top_per_group(
            self.totals.read(), ["window_start"], order_by, top_n, "leader_rank"
        )
        return ranked.select(
            "window_start", "leader_rank", "symbol", "total_volume", "tick_count"
        )


class ActivitySessions(StreamJob):
    """Sessionize each symbol's trades, splitting on inactivity longer than ``gap_seconds``."""

    name = "activity-sessions"

    def __init__(self, warehouse: Warehouse, gap_seconds: int = 300):
        super().__init__(warehouse)
        self.gap_seconds = gap_seconds
        self.sessions = warehouse.open(SESSIONS)

    def prepare(self, volumes: DataFrame) -> DataFrame:
        return cleaned(volumes.select(*TICK_KEY, "volume"))

    def process(self, rows: DataFrame, load_name: str) -> None:
        # Ticks in one gap-sized bucket always share a session, so each bucket is a partial session.
        buckets = rows.groupBy(
            "symbol", floor_time("event_time", self.gap_seconds).alias("slot")
        )
        partial_sessions = buckets.agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("tick_count"),
            F.sum("volume").alias("total_volume"),
        )
        with staging(self.warehouse.spark) as stage:
            incoming = stage(partial_sessions.drop("slot"))
            stored = self._within_reach(incoming, load_name).select(*incoming.columns)
            combined = incoming.withColumn("is_new", lit(True)).unionByName(
                stored.withColumn("is_new", lit(False))
            )
            self.sessions.merge(self._changes(combined), load_name)

    def _within_reach(self, incoming: DataFrame, load_name: str) -> DataFrame:
        """Return stored sessions ending late enough to merge with their symbol's incoming ones."""
        stored = self.sessions.read(before=load_name)
        min_start = incoming.agg(F.min("session_start")).first()[0]
        if min_start is None:
            return stored.where(lit(False))
        end = col("session_end")
        gap = seconds(self.gap_seconds)
        symbol_starts = incoming.groupBy("symbol").agg(
            F.min("session_start").alias("first_new")
        )
        recent = stored.where(end >= timestamp_ntz_lit(min_start) - gap).join(
            symbol_starts, "symbol"
        )
        return recent.where(end >= col("first_new") - gap)

    def _changes(self, partial_sessions: DataFrame) -> DataFrame:
        """Return upserts for sessions with new data and deletes for stored ones merged into them.

        Each symbol has at most one new and one stored row per bucket, regardless of tick count.
        """
        start = col("session_start")
        is_new = col("is_new")
        symbol_window = Window.partitionBy("symbol").orderBy(start, is_new)
        prev_max_end = F.max("session_end").over(
            symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = coalesce(
            start > prev_max_end + seconds(self.gap_seconds), lit(True)
        )
        sessionized = partial_sessions.withColumn("opens", starts_session).withColumn(
            "session", count_if("opens").over(symbol_window)
        )
        session_window = Window.partitionBy("symbol", "session")
        change_type = when(col("opens"), when(is_new, INSERT).otherwise(UPDATE))
        merged = sessionized.withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "tick_count": F.sum("tick_count").over(session_window),
                "total_volume": F.sum("total_volume").over(session_window),
                CHANGE: when(
                    bool_or(is_new).over(session_window),
                    change_type.when(~is_new, DELETE),
                ),
            }
        )
        return merged.where(col(CHANGE).isNotNull())
