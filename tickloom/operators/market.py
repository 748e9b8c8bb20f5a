"""Market-wide analytics: rankings, hourly returns and an equal-weight index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    lag,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.feeds import TICK_ORDER
from tickloom.functions.clock import Grain, date_of
from tickloom.functions.numbers import log_return


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= top_n)


def top_movers(prices: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers by the return from first to last price."""
    sort_key = struct(*TICK_ORDER)
    day_return = col("day_return")
    daily_returns = (
        prices.groupBy("symbol", date_of().alias("trade_date"))
        .agg(
            min_by("price", sort_key).alias("first_price"),
            max_by("price", sort_key).alias("last_price"),
        )
        .withColumn("day_return", col("last_price") / col("first_price") - 1)
        .where(day_return != 0)
        .withColumn("side", when(day_return > 0, "gainer").otherwise("loser"))
    )
    # Round so that floating-point error does not break ties between equal returns.
    order_by = [F.abs(F.round(day_return, 9)).desc(), "symbol"]
    return top_per_group(
        daily_returns, ["trade_date", "side"], order_by, top_n, "mover_rank"
    ).select(
        "trade_date",
        "side",
        "mover_rank",
        "symbol",
        "first_price",
        "last_price",
        "day_return",
    )


def hourly_returns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's ``close`` and log ``hour_return`` for every hour with ticks.

    Returns span any gap since the previous close, and are null for a symbol's first close. The
    window holds one row per hour, not per tick.
    """
    closes = prices.groupBy(
        "symbol", Grain.HOUR.floor("event_time").alias("hour_start")
    ).agg(max_by("price", struct(*TICK_ORDER)).alias("close"))
    prev_close = lag("close").over(Window.partitionBy("symbol").orderBy("hour_start"))
    lagged = closes.withColumn("previous_close", prev_close)
    return lagged.withColumn("hour_return", log_return("close", "previous_close"))


def equal_weight_index(
    prices: DataFrame, listings: DataFrame, base: float = 100.0
) -> DataFrame:
    """Compute the hourly equal-weight index and advance/decline counts for listed symbols."""
    returns = hourly_returns(prices).where(col("previous_close").isNotNull())
    close = col("close")
    prev_close = col("previous_close")
    hourly_stats = (
        returns.join(listings.select("symbol"), "symbol")
        .groupBy("hour_start")
        .agg(
            count_if(close > prev_close).alias("advancers"),
            count_if(close < prev_close).alias("decliners"),
            count_if(close == prev_close).alias("unchanged"),
            avg("hour_return").alias("mean_return"),
        )
    )
    # An unpartitioned window is safe at one row per hour: under 9,000 rows for a year of ticks.
    cumulative_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    level = base * exp(F.sum("mean_return").over(cumulative_window))
    return hourly_stats.withColumn("index_level", level).drop("mean_return")
