"""Conversion of ticks into price and volume feed messages.

Each message identifies its source tick by ``source_id`` and ``source_checksum``, so publishing is
idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, xxhash64

from tickloom.feeds import FEEDS, PRICES, TICK_KEY, Feed
from tickloom.functions.numbers import relative_change, round_to_cents
from tickloom.operators.messages import encode
from tickloom.operators.series import Series, running_last, running_max, running_min

# Multiplier applied to the relative price change when scaling the base volume.
VOLUME_SENSITIVITY = 10

_LINEAGE_COLUMNS = ("source_id", "source_checksum")


def build_quote_history(ticks: DataFrame) -> DataFrame:
    """Build full quotes with open, high, low and volume from raw prices.

    Prices are rounded to cents and volume is scaled by the price change. The open is the symbol's
    previous price. Duplicate ticks are dropped.
    """
    price = col("price")
    series = Series.of(ticks.distinct(), order=["event_time", "tick_id"], like=ticks)
    lineage = _build_lineage_columns("tick_id", "price", "base_volume")
    # Rounding is monotonic, so it can be applied once, before computing the running high and low.
    quote_series = series.with_columns(price=round_to_cents(price), **lineage).running(
        open_price=running_last(price).before_row(),
        high_price=running_max(price),
        low_price=running_min(price),
    )
    quotes = quote_series.rows.withColumn("open_price", coalesce("open_price", price))
    volume = col("base_volume") * (
        1 + relative_change(price, "open_price") * VOLUME_SENSITIVITY
    )
    volume = volume.try_cast("long").alias("volume")
    return quotes.select(*_LINEAGE_COLUMNS, *TICK_KEY, *PRICES.measures, volume)


def split_into_messages(quotes: DataFrame) -> DataFrame:
    """Explode each quote into a price message and a volume message in a single pass."""
    return quotes.select(
        inline(array(*[encode(feed) for feed in FEEDS])), *_LINEAGE_COLUMNS
    )


def feed_messages(ticks: DataFrame, feed: Feed) -> DataFrame:
    """Encode each record as a message for the given feed."""
    with_lineage = ticks.withColumns(_build_lineage_columns("seq", *feed.measures))
    return with_lineage.withColumn("message", encode(feed)).select(
        "message.*", *_LINEAGE_COLUMNS
    )


def _build_lineage_columns(id_column: str, *measures: str) -> dict[str, Column]:
    return dict(zip(_LINEAGE_COLUMNS, (col(id_column), xxhash64(*TICK_KEY, *measures))))
