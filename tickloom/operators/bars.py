"""Time-based tick aggregations: bars, weighted prices, resampling and turnover."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping_id,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickloom.feeds import TICK_KEY, TICK_ORDER
from tickloom.functions.clock import (
    Grain,
    date_of,
    enclosing_periods,
    floor_time,
    seconds,
    seconds_between,
)
from tickloom.operators.pairing import RATIO
from tickloom.operators.series import Series, running_sum

SYMBOL_DAY = ("symbol", "trade_date")


def _turnover() -> Column:
    return col("price") * col("volume")


def build_ohlcv_bars(trades: DataFrame) -> DataFrame:
    """Build hourly OHLCV bars per symbol, plus daily and monthly bars rolled up from them."""
    hourly = trades.groupBy(
        "symbol", Grain.HOUR.floor("event_time").alias("hour_start")
    ).agg(
        min_by("price", "event_time").alias("bar_open"),
        F.max("price").alias("bar_high"),
        F.min("price").alias("bar_low"),
        max_by("price", "event_time").alias("bar_close"),
        F.sum("volume").alias("total_volume"),
        F.sum(_turnover()).alias("turnover"),
        count("*").alias("tick_count"),
    )
    periods = hourly.select("*", enclosing_periods("hour_start"))
    return periods.groupBy(
        "grain", "symbol", col("period_start").alias("bar_start")
    ).agg(
        min_by("bar_open", "hour_start").alias("bar_open"),
        F.max("bar_high").alias("bar_high"),
        F.min("bar_low").alias("bar_low"),
        max_by("bar_close", "hour_start").alias("bar_close"),
        F.sum("total_volume").alias("total_volume"),
        (F.sum("turnover") / F.sum("total_volume")).alias("vwap"),
        F.sum("tick_count").alias("tick_count"),
    )


def combine_price_bars() -> list[Column]:
    """Return associative, commutative aggregates that merge partial price bars."""
    return [
        F.min("opening").alias("opening"),
        F.max("bar_high").alias("bar_high"),
        F.min("bar_low").alias("bar_low"),
        F.max("closing").alias("closing"),
        F.sum("tick_count").alias("tick_count"),
    ]


def build_price_bars(prices: DataFrame, bar_seconds: int) -> DataFrame:
    """Build price bars, keeping ``opening`` and ``closing`` ticks so late data can be merged in."""
    tick = struct(*TICK_ORDER, "price")
    single_tick_bars = prices.select(
        "symbol",
        floor_time("event_time", bar_seconds).alias("bar_start"),
        tick.alias("opening"),
        col("price").alias("bar_high"),
        col("price").alias("bar_low"),
        tick.alias("closing"),
        lit(1).alias("tick_count"),
    )
    return single_tick_bars.groupBy("symbol", "bar_start").agg(*combine_price_bars())


def cumulative_vwap(trades: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Return each trade with its symbol's cumulative intraday volume and VWAP."""
    series = Series.per_day(trades, ["event_time"], like=like)
    summed = series.running(
        day_volume=running_sum(col("volume")), value=running_sum(_turnover())
    )
    vwap = (col("value") / col("day_volume")).alias("day_vwap")
    return summed.rows.select(*TICK_KEY, "price", "volume", "day_volume", vwap)


def build_turnover_cube(trades: DataFrame) -> DataFrame:
    """Aggregate volume, turnover and mean ratio by symbol and day, with subtotals and a total."""
    measures = {
        "tick_count": lit(1),
        "total_volume": col("volume"),
        "turnover": _turnover(),
        "ratio_sum": col(RATIO),
    }
    # Pre-aggregate by day, because the cube replicates each input row four times.
    daily = trades.groupBy("symbol", date_of().alias("trade_date")).agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    level = lit(["symbol_day", "symbol", "day", "total"])[grouping_id().cast("int")]
    cube = daily.cube(*SYMBOL_DAY).agg(
        level.alias("rollup_level"), *[F.sum(name).alias(name) for name in measures]
    )
    mean_ratio = (col("ratio_sum") / col("tick_count")).alias("mean_ratio")
    return cube.select(
        "rollup_level",
        *SYMBOL_DAY,
        "tick_count",
        "total_volume",
        "turnover",
        mean_ratio
    )


def time_weighted_prices(prices: DataFrame) -> DataFrame:
    """Compute the TWAP per symbol and day, weighting each price by the time until the next tick."""

    def compute_duration(window: WindowSpec) -> dict[str, Column]:
        return {
            "stood": seconds_between(col("event_time"), lead("event_time").over(window))
        }

    series = Series.per_day(prices)
    covered_seconds = seconds_between(F.min("event_time"), F.max("event_time")).cast(
        "double"
    )
    return (
        series.rolling(compute_duration, ["event_time"], after=1)
        .rows.groupBy(*SYMBOL_DAY)
        .agg(
            count("*").alias("tick_count"),
            covered_seconds.alias("covered_seconds"),
            try_divide(F.sum(col("price") * col("stood")), covered_seconds).alias(
                "twap"
            ),
        )
    )


def resample(prices: DataFrame, slot_seconds: int) -> DataFrame:
    """Resample each symbol to fixed slots between a day's first and last tick, forward-filling.

    Ticks are aggregated into slots first, so a window partition holds at most one day's slots.
    """
    slot = floor_time("event_time", slot_seconds).alias("slot_start")
    slots = prices.groupBy("symbol", slot).agg(
        count("*").alias("tick_count"),
        max_by("price", struct(*TICK_ORDER)).alias("last_price"),
        F.max("event_time").alias("price_time"),
    )
    day_window = Window.partitionBy("symbol", date_of("slot_start")).orderBy(
        "slot_start"
    )
    gap_seconds = seconds_between(
        col("slot_start"), lead("slot_start").over(day_window)
    )
    num_empty_slots = zeroifnull((gap_seconds / slot_seconds).cast("int") - 1)
    step = col("step")
    return (
        slots.withColumn("empty_after", num_empty_slots)
        .withColumn("step", explode(sequence(lit(0), "empty_after")))
        .select(
            "symbol",
            (col("slot_start") + step * seconds(slot_seconds)).alias("slot_start"),
            when(step == 0, col("tick_count")).otherwise(0).alias("tick_count"),
            "last_price",
            "price_time",
        )
    )
