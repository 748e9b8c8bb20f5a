"""Per-symbol price metrics: highs and lows, changes, compounding and drawdowns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    max_by,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tickloom.feeds import TICK_KEY, TICK_ORDER
from tickloom.functions.numbers import (
    absolute_change,
    finite_or_null,
    log_return,
    relative_change,
)
from tickloom.operators.series import Series, running_max, running_min, running_product
from tickloom.operators.skew import join_lookup


def build_price_snapshot(
    prices: DataFrame, order: Sequence[str] = TICK_ORDER
) -> DataFrame:
    """Return the last, highest and lowest price per symbol. Supports batch and streaming."""
    return prices.groupBy("symbol").agg(
        max_by("price", struct(*order)).alias("last_price"),
        F.max("event_time").alias("last_event_time"),
        F.max("price").alias("highest_price"),
        F.min("price").alias("lowest_price"),
        count("*").alias("tick_count"),
    )


def running_extremes(prices: DataFrame) -> DataFrame:
    """Add ``running_high`` and ``running_low`` per symbol, including the current tick."""
    price = col("price")
    series = Series.of(prices)
    return series.running(
        running_high=running_max(price), running_low=running_min(price)
    ).rows


def detect_breakouts(prices: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Return ticks that set a new high or low for their symbol, with the previous extreme."""
    price = col("price")
    high = col("_high")
    low = col("_low")
    with_prior_extremes = Series.of(prices, order=order).running(
        _high=running_max(price).before_row(), _low=running_min(price).before_row()
    )
    breakout_columns = {
        "breakout": when(price > high, "high").otherwise("low"),
        "previous_extreme": when(price > high, high).otherwise(low),
    }
    breakouts = with_prior_extremes.rows.where((price > high) | (price < low))
    return breakouts.withColumns(breakout_columns).drop("_high", "_low")


def price_changes(prices: DataFrame) -> DataFrame:
    """Add the previous price and the absolute and relative change from it and from the open."""
    lagged = Series.of(prices).lagged(previous_price="price").rows
    filled = lagged.withColumn("previous_price", coalesce("previous_price", "price"))
    return filled.withColumns(
        {
            "tick_change": absolute_change("price", "previous_price"),
            "tick_change_share": relative_change("price", "previous_price"),
            "open_change": absolute_change("price", finite_or_null("open_price")),
            "open_change_share": relative_change("price", finite_or_null("open_price")),
        }
    )


def compound(returns: DataFrame, listings: DataFrame) -> DataFrame:
    """Compound each listed symbol's returns into prices. Null or non-finite returns count as 0."""
    keyed_returns = returns.dropna(subset=list(TICK_KEY))
    factor = 1 + zeroifnull(finite_or_null("tick_return"))
    series = Series.of(keyed_returns, order=["event_time", "return_id"])
    # Track a total loss separately, because zero times an overflowed product would be NaN.
    compounded = series.running(
        growth=running_product(factor), wiped_out=running_max(factor == 0)
    )
    joined = join_lookup(
        compounded.rows, listings, ["symbol"], spread_by=["return_id"], hot=series.hot
    )
    price = when(col("wiped_out"), 0.0).otherwise(col("base_price") * col("growth"))
    return joined.select("return_id", *TICK_KEY, price.alias("compounded_price"))


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute the maximum drawdown per symbol, with its peak, trough and recovery time.

    Each tick is compared with the peak of the running maximum drawdown, so finding the recovery
    does not need a second pass.
    """
    price = col("price")
    # Negate the first field so that min picks the largest value, breaking ties by earliest time.
    peak = struct((-price).alias("rank"), "event_time", "price")
    depth = 1 - price / col("peak.price")
    drawdown = struct(
        (-depth).alias("rank"), *TICK_ORDER, depth.alias("depth"), "price", "peak"
    )
    series = Series.of(prices.select("seq", *TICK_KEY, "price"), chained=True)
    drawdowns = (
        series.running(peak=running_min(peak)).running(fall=running_min(drawdown)).rows
    )

    is_below_peak = (price < col("fall.peak.price")).alias("still_down")
    max_drawdown = F.min(struct("fall", is_below_peak, "event_time")).alias("worst")
    per_symbol = (
        drawdowns.groupBy("symbol").agg(max_drawdown).select("symbol", "worst.*")
    )

    def null_if_no_drawdown(value: Column) -> Column:
        return when(col("fall.depth") > 0, value)

    return per_symbol.select(
        "symbol",
        col("fall.depth").alias("max_drawdown"),
        null_if_no_drawdown(col("fall.peak.event_time")).alias("peak_time"),
        null_if_no_drawdown(col("fall.peak.price")).alias("peak_price"),
        null_if_no_drawdown(col("fall.event_time")).alias("trough_time"),
        null_if_no_drawdown(col("fall.price")).alias("trough_price"),
        null_if_no_drawdown(when(~col("still_down"), col("event_time"))).alias(
            "recovery_time"
        ),
    )


def daily_volatility(prices: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Compute daily realized volatility per symbol from log returns, excluding overnight moves."""
    daily_series = Series.per_day(prices, like=like)
    lagged = daily_series.lagged(previous="price").rows.where(
        col("previous").isNotNull()
    )
    tick_return = log_return("price", "previous")
    return lagged.groupBy("symbol", "trade_date").agg(
        count("*").alias("return_count"),
        sqrt(F.sum(tick_return * tick_return)).alias("realized_volatility"),
        F.max(F.abs(tick_return)).alias("largest_move"),
    )
