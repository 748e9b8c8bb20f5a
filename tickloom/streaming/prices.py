"""Per-symbol state that carries on across micro-batches and restarts.

A Python state function would get all of a busy symbol's ticks in one task. The jobs that need ticks
in order instead keep a few rows per symbol in a table, put them in front of each micro-batch, and
run the same sliced windows as the batch operators.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit, posexplode

from tickloom.feeds import MOVING_AVERAGE_ROWS, PRICES, TICK_KEY, TICK_ORDER
from tickloom.operators.averages import moving_average
from tickloom.operators.market import top_per_group
from tickloom.operators.messages import decode
from tickloom.operators.offsets import ARRIVAL_ORDER
from tickloom.operators.prices import detect_breakouts, build_price_snapshot
from tickloom.operators.series import Series
from tickloom.operators.validation import cleaned, filter_positive
from tickloom.sources.tables import TableSpec
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.job import StreamJob

# The snapshot table is small and updated throughout, so it is cheap to compact as it goes.
_COMPACT_AFTER = 30

_TICK_SCHEMA = (
    "seq BIGINT NOT NULL, symbol STRING NOT NULL, event_time TIMESTAMP_NTZ NOT NULL"
)

SNAPSHOTS = TableSpec(
    "symbol_snapshots",
    """
    symbol STRING NOT NULL, last_price DOUBLE, last_event_time TIMESTAMP_NTZ,
    highest_price DOUBLE, lowest_price DOUBLE, tick_count BIGINT
    """,
    key=("symbol",),
)
BREAKOUTS = TableSpec(
    "breakout_alerts",
    f"{_TICK_SCHEMA}, price DOUBLE, breakout STRING, previous_extreme DOUBLE",
)
EXTREMES = TableSpec(
    "price_extremes", "symbol STRING NOT NULL, high DOUBLE, low DOUBLE"
)
AVERAGED_PRICES = TableSpec(
    "averaged_prices",
    f"{_TICK_SCHEMA}, batch_id BIGINT, price DOUBLE, price_moving_avg DOUBLE",
)
RECENT_PRICES = TableSpec(
    "recent_prices", f"{_TICK_SCHEMA}, batch_id BIGINT, price DOUBLE"
)


class SymbolSnapshots(StreamJob):
    """Keep each symbol's last, highest and lowest price current from the raw price topic."""

    name = "symbol-snapshots"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.snapshots = warehouse.open(SNAPSHOTS)

    def prepare(self, messages: DataFrame) -> DataFrame:
        prices = decode(messages, [PRICES]).where(col("price").isNotNull())
        return build_price_snapshot(prices, ["event_time", *ARRIVAL_ORDER])

    def process(self, rows: DataFrame, load: str) -> None:
        if not self.snapshots.upsert(rows, load):
            # A replayed batch must still be computed in full, because that is what saves its state.
            rows.write.format("noop").mode("append").save()
        self.snapshots.compact(min_loads=_COMPACT_AFTER)


class BreakoutAlerts(StreamJob):
    """Alert on each price that breaks its symbol's high or low, in order of arrival."""

    name = "breakout-alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.alerts = warehouse.open(BREAKOUTS)
        self.extremes = warehouse.open(EXTREMES)

    def prepare(self, prices: DataFrame) -> DataFrame:
        return filter_positive(prices, "price").select(
            "seq", *TICK_KEY, "price", "received_at"
        )

    def process(self, rows: DataFrame, load: str) -> None:
        # The known extremes act as two ticks without a time of arrival, which sort first.
        known = self.extremes.read(before=load).select(
            "symbol", posexplode(array("high", "low")).alias("seq", "price")
        )
        prices = rows.unionByName(known, allowMissingColumns=True)
        broken = detect_breakouts(prices, ["received_at", "seq"])
        self.alerts.append(broken.where(col("received_at").isNotNull()), load)
        reached = [F.max("price").alias("high"), F.min("price").alias("low")]
        self.extremes.replace(prices.groupBy("symbol").agg(*reached), load)


class ContinuousAverage(StreamJob):
    """A moving average of price that does not restart; batches must arrive whole and in order."""

    name = "continuous-average"

    def __init__(self, warehouse: Warehouse, rows: int = MOVING_AVERAGE_ROWS):
        super().__init__(warehouse)
        self.frame_rows = rows
        self.averaged = warehouse.open(AVERAGED_PRICES)
        self.recent = warehouse.open(RECENT_PRICES)

    def prepare(self, prices: DataFrame) -> DataFrame:
        return cleaned(prices.select("seq", *TICK_KEY, "batch_id", "price"))

    def process(self, rows: DataFrame, load: str) -> None:
        order = ["batch_id", *TICK_ORDER]
        recent = self.recent.read(before=load).select(
            *rows.columns, lit(False).alias("is_new")
        )
        prices = rows.withColumn("is_new", lit(True)).unionByName(recent)
        series = Series.of(prices, order=order)
        averaged = moving_average(series, "price", PRICES.average, rows=self.frame_rows)
        self.averaged.append(averaged.where("is_new"), load)
        latest_first = [desc(name) for name in order]
        tails = top_per_group(
            prices, ["symbol"], latest_first, self.frame_rows - 1, "age"
        )
        self.recent.replace(tails, load)
