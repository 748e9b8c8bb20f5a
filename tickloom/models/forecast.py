"""Forecast each symbol's traded volume by hour of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    zeroifnull,
)

from tickloom.functions.clock import date_of


def aggregate_hourly_volume(volumes: DataFrame) -> DataFrame:
    """Sum the traded ``volume`` by symbol, ``trade_date`` and ``hour`` of day."""
    group_keys = [
        "symbol",
        date_of().alias("trade_date"),
        F.hour("event_time").alias("hour"),
    ]
    return volumes.groupBy(*group_keys).agg(F.sum("volume").alias("volume"))


def forecast_day(totals: DataFrame) -> DataFrame:
    """Return a ``forecast_volume`` for each symbol in the history and each hour with any trading.

    The pooled estimate distributes a symbol's mean daily volume using the market-wide hourly
    profile. It is blended with the symbol's own hourly means using a Buhlmann credibility weight,
    which grows as the two differ by more than day-to-day noise explains.
    """
    market = (
        totals.groupBy("trade_date", "hour")
        .agg(F.sum("volume").alias("volume"))
        .toPandas()
    )
    num_days = max(1, market["trade_date"].nunique())
    shares = market.groupby("hour")["volume"].sum() / market["volume"].sum()
    profile = array(*[struct(lit(hour), lit(share)) for hour, share in shares.items()])

    moments = struct(
        (F.sum("volume") / num_days).alias("mean"),
        (F.sum(col("volume") ** 2) / num_days).alias("square"),
    )
    per_hour = totals.groupBy("symbol", "hour").agg(moments.alias("moments"))
    per_symbol = per_hour.groupBy("symbol").agg(
        F.sum("moments.mean").alias("daily_volume"),
        map_from_entries(collect_list(struct("hour", "moments"))).alias("by_hour"),
    )
    hour_moments = col("by_hour")[col("hour")]
    grid = per_symbol.select(
        "*", inline(profile.cast("array<struct<hour:int, share:double>>"))
    )
    estimates = grid.select(
        "symbol",
        "hour",
        (col("daily_volume") * col("share")).alias("pooled"),
        zeroifnull(hour_moments["mean"]).alias("own"),
        zeroifnull(hour_moments["square"] - hour_moments["mean"] ** 2).alias(
            "variance"
        ),
    )

    residual = col("own") - col("pooled")
    noise_expr = try_divide(
        F.sum("variance"), (num_days - 1) * F.sum(residual * residual)
    )
    noise_ratio = estimates.agg(coalesce(noise_expr, lit(1.0))).first()[0]
    credibility = min(1.0, max(0.0, 1 - noise_ratio))
    forecast = credibility * col("own") + (1 - credibility) * col("pooled")
    return estimates.select("symbol", "hour", forecast.alias("forecast_volume"))
