"""Price and volume feed definitions, and constants shared by all jobs."""

from dataclasses import dataclass

# Maximum symbol length, moving average window size, refresh interval, and the message count and
# age thresholds that close a live batch.
SYMBOL_LENGTH = 6
MOVING_AVERAGE_ROWS = 5
RUN_SECONDS = 120
BATCH_MESSAGES = 10_000
BATCH_SECONDS = 5

# Join key for prices and volumes, sort order within a symbol, and unique key of a message.
TICK_KEY = ("symbol", "event_time")
TICK_ORDER = ("event_time", "seq")
MESSAGE_KEY = ("topic", "partition_id", "msg_offset")

# TICK_KEY reordered for sorting. Spark compares the first sort column much faster than the
# rest, and event_time resolves nearly every comparison.
TICK_SORT_KEY = ("event_time", "symbol")


@dataclass(frozen=True)
class Feed:
    """A tick feed, defined by its topic, measure columns and moving average column."""

    name: str
    topic: str
    measures: tuple[str, ...]
    average: str

    @property
    def measure(self) -> str:
        """The measure used for the moving average."""
        return self.measures[0]

    @property
    def table(self) -> str:
        """The feed's target table, named after its topic."""
        return self.topic

    @property
    def records(self) -> str:
        """The input table containing the feed's decoded records."""
        return f"{self.name}_ticks"

    @property
    def wire_keys(self) -> tuple[str, ...]:
        """The JSON keys of a message, in published order."""
        return ("symbol", *self.measures, "timestamp")


PRICES = Feed(
    "price",
    "stock_prices",
    ("price", "open_price", "high_price", "low_price"),
    "price_moving_avg",
)
VOLUMES = Feed("volume", "stock_volumes", ("volume",), "trading_volume_moving_avg")
FEEDS = (PRICES, VOLUMES)
MEASURES = PRICES.measures + VOLUMES.measures
