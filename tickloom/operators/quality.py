"""Data quality checks for the feeds: invalid records, lateness, gaps and spikes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    get,
    greatest,
    lag,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    unix_date,
    when,
)

from tickloom.feeds import MOVING_AVERAGE_ROWS, RUN_SECONDS, TICK_ORDER
from tickloom.functions.clock import Grain, date_of, floor_time, seconds_between
from tickloom.functions.evaluation import evaluate_once
from tickloom.functions.numbers import finite_or_null, is_finite
from tickloom.operators.series import Series, running_max, running_min

# Maximum relative price change between consecutive ticks during regular trading.
MAX_REGULAR_MOVE = 0.035


def profile_price_quality(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the unvalidated price records that fail each quality check, per arrival hour.

    Records are pre-aggregated, so only one row per symbol and hour is joined to the listings.
    """
    price = finite_or_null("price")
    high = finite_or_null("high_price")
    low = finite_or_null("low_price")
    all_finite = price.isNotNull() & high.isNotNull() & low.isNotNull()
    violations = {
        "missing_prices": col("price").isNull(),
        "non_finite_prices": ~is_finite("price"),
        "non_positive_prices": price <= 0,
        "inverted_ranges": high < low,
        "outside_range": all_finite & ((price > high) | (price < low)),
    }
    hour = Grain.HOUR.floor("received_at").alias("received_hour")
    per_symbol = prices.groupBy(hour, "symbol").agg(
        count("*").alias("row_count"),
        count_if(col("symbol").isNull() | col("event_time").isNull()).alias(
            "missing_keys"
        ),
        *[count_if(condition).alias(name) for name, condition in violations.items()],
    )
    listed_symbols = listings.select("symbol", lit(True).alias("listed"))
    is_unlisted = col("symbol").isNotNull() & col("listed").isNull()
    return (
        per_symbol.join(listed_symbols, "symbol", "left")
        .groupBy("received_hour")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("missing_keys").alias("missing_keys"),
            F.sum(when(is_unlisted, col("row_count")).otherwise(0)).alias(
                "unlisted_symbols"
            ),
            *[F.sum(name).alias(name) for name in violations],
        )
    )


def count_quote_inconsistencies(prices: DataFrame) -> DataFrame:
    """Count ticks per symbol and day whose open, high or low is inconsistent with earlier ticks.

    The reported high and low are never reset, so they must bound all earlier highs, lows and
    prices, and the open must not change within a day. This detects a producer that restarted and
    lost its state, even though each of its records is internally consistent.
    """
    # Negate the date so that min picks the earliest open of the latest day.
    opening = struct((-unix_date(date_of())).alias("rank"), *TICK_ORDER, "open_price")
    running_stats = Series.of(prices).running(
        highest=running_max(greatest("high_price", "price")).before_row(),
        lowest=running_min(least("low_price", "price")).before_row(),
        opening=running_min(when(col("open_price").isNotNull(), opening)),
    )
    range_narrowed = (col("high_price") < col("highest")) | (
        col("low_price") > col("lowest")
    )
    return running_stats.rows.groupBy("symbol", date_of().alias("trade_date")).agg(
        count("*").alias("tick_count"),
        count_if(range_narrowed).alias("narrowed_ticks"),
        count_if(col("open_price") != col("opening.open_price")).alias("changed_opens"),
    )


def profile_lateness(ticks: DataFrame, late_seconds: int = RUN_SECONDS) -> DataFrame:
    """Count early, late and out-of-order ticks in the unioned feeds, per feed and hour.

    Ticks are sorted by batch, then time, so they can only be out of order across batches.
    """
    time = col("event_time")
    series = Series.of(ticks, ["feed", "symbol"], ["batch_id", *TICK_ORDER])
    with_max_time = series.running(newest=running_max(time)).rows
    with_delay = with_max_time.withColumn(
        "delay", seconds_between(time, col("received_at"))
    )
    return with_delay.groupBy(
        "feed", Grain.HOUR.floor("event_time").alias("hour_start")
    ).agg(
        count("*").alias("tick_count"),
        count_if(col("delay") < 0).alias("early_count"),
        count_if(col("delay") > late_seconds).alias("late_count"),
        count_if(col("newest") > time).alias("out_of_order_count"),
        F.max("delay").cast("double").alias("max_delay_seconds"),
    )


def find_tick_gaps(ticks: DataFrame, gap_seconds: int) -> DataFrame:
    """Return intraday gaps longer than ``gap_seconds`` between a symbol's consecutive ticks.

    Such a gap cannot fit within a time bucket of that length, so only each bucket's first and last
    timestamps are needed.
    """
    buckets = ticks.groupBy(
        "symbol",
        date_of().alias("day"),
        floor_time("event_time", gap_seconds).alias("slot"),
    ).agg(
        F.min("event_time").alias("silence_end"), F.max("event_time").alias("last_time")
    )
    gap_start = lag("last_time").over(
        Window.partitionBy("symbol", "day").orderBy("slot")
    )
    duration = seconds_between(col("silence_start"), col("silence_end"))
    gaps = buckets.withColumn("silence_start", gap_start).where(duration > gap_seconds)
    return gaps.select(
        "symbol",
        "silence_start",
        "silence_end",
        duration.cast("double").alias("silence_seconds"),
    )


def detect_price_spikes(
    prices: DataFrame, threshold: float = MAX_REGULAR_MOVE, radius: int = 2
) -> DataFrame:
    """Return prices whose relative deviation from a centred rolling median exceeds ``threshold``.

    The window covers the current tick and ``radius`` ticks on either side, and must contain at
    least three prices.
    """

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        neighbours = [
            lag("price", offset).over(window)
            for offset in range(-radius, radius + 1)
            if offset
        ]
        return {"_around": array("price", *neighbours)}

    sorted_prices = col("_ordered")
    size = F.size("_ordered")
    middle_prices = [
        get(sorted_prices, shiftright(index, 1)) for index in (size - 1, size)
    ]
    with_deviation = (
        Series.of(prices)
        .rolling(collect_window_prices, ["price"], before=radius, after=radius)
        .rows.withColumn(
            "_ordered", evaluate_once(sort_array(array_compact("_around")))
        )
        .where(size >= 3)
        .withColumn("local_median", middle_prices[0] / 2 + middle_prices[1] / 2)
        .withColumn("deviation", col("price") / col("local_median") - 1)
    )
    return with_deviation.where(F.abs("deviation") - threshold > 1e-9).drop(
        "_around", "_ordered"
    )


def detect_volume_spikes(
    volumes: DataFrame,
    factor: int = 3,
    window_size: int = MOVING_AVERAGE_ROWS,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return volumes above ``factor`` times the mean of the preceding ``window_size`` volumes."""

    def sum_prior_volumes(window: WindowSpec) -> dict[str, Column]:
        is_full = lag("volume", window_size).over(window).isNotNull()
        return {
            "_prior": when(
                is_full, F.sum("volume").over(window.rowsBetween(-window_size, -1))
            )
        }

    with_prior_sum = (
        Series.of(volumes, like=like)
        .rolling(sum_prior_volumes, ["volume"], before=window_size)
        .rows
    )
    return (
        with_prior_sum.where(window_size * col("volume") > factor * col("_prior"))
        .withColumn("prior_avg", col("_prior") / window_size)
        .withColumn("spike_factor", col("volume") / col("prior_avg"))
        .drop("_prior")
    )
