"""Pairing and joining the price and volume feeds.

When one row per key is needed, the feeds are unioned and aggregated instead of joined: partial
aggregation removes duplicates before the single shuffle, and duplicate keys never fan out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    when,
)

from tickloom.feeds import FEEDS, PRICES, TICK_KEY, TICK_SORT_KEY, VOLUMES, Feed
from tickloom.functions.clock import Grain, date_of
from tickloom.functions.numbers import is_positive, price_volume_ratio
from tickloom.operators.averages import moving_average
from tickloom.operators.combinations import skew_join
from tickloom.operators.keys import first_row_aggregates, build_sort_key
from tickloom.operators.series import Series, running_last
from tickloom.operators.skew import repartition_by_row_count, get_rows_per_task
from tickloom.operators.validation import accepted, reject_reason

RATIO, PAIRED = "price_volume_ratio", "_paired"
PAIR_VALUE_COLUMNS = (
    *PRICES.measures,
    PRICES.average,
    *VOLUMES.measures,
    VOLUMES.average,
    RATIO,
)


def in_feed(feed: Feed) -> Column:
    """Return whether a row of unioned ticks belongs to the given feed."""
    return col("feed") == feed.name


def union_feeds(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Union both feeds, tagging each row with its ``feed``. The other feed's measures are null."""
    return prices.withColumn("feed", lit(PRICES.name)).unionByName(
        volumes.withColumn("feed", lit(VOLUMES.name)), allowMissingColumns=True
    )


def average_feeds(
    ticks: DataFrame,
    scope: Sequence[str] = (),
    arrival_order: Sequence[str] = ("seq",),
    *,
    for_pairing: bool = False,
) -> DataFrame:
    """Add each feed's moving average to unioned ticks, resetting for each value of ``scope``.

    Event time ties are broken by ``arrival_order``. A symbol's prices and volumes are
    co-partitioned, so pairing them afterwards needs no second shuffle unless a key is hot.
    Task size is bounded: more ticks add tasks, and a series too long for one task is sliced.

    ``for_pairing`` extends that bound to any downstream grouping by symbol and time. Duplicate
    ticks within a scope still count towards the averages, but may be dropped from the output.
    """

    def flag_duplicates(window: WindowSpec) -> dict[str, Column]:
        time = col("event_time")
        sort_key = build_sort_key(arrival_order)
        is_duplicate = (lag(time).over(window) == time) & (
            lag(sort_key).over(window) < sort_key
        )
        return {"_resent": is_duplicate.eqNullSafe(True)}

    with_value = ticks.withColumn("_value", coalesce(*[feed.measure for feed in FEEDS]))
    keys = [*scope, "symbol"]
    rows_per_task = get_rows_per_task(ticks.sparkSession)
    series = Series.of(
        with_value,
        [*keys, "feed"],
        ["event_time", *arrival_order],
        longest=rows_per_task,
    )
    averaged = moving_average(
        series.placed_by(keys), "_value", "_average", also=flag_duplicates
    )
    if for_pairing and (scope or series.hot):
        # Scopes and slices split a key across partitions. Deduplicate first to avoid shuffle skew.
        deduplicated = averaged.where(~col("_resent"))
        averaged = repartition_by_row_count(
            deduplicated, TICK_SORT_KEY, series.hot.total_rows
        )
    feed_averages = {
        feed.average: when(in_feed(feed), col("_average")) for feed in FEEDS
    }
    return averaged.withColumns(feed_averages).drop("_value", "_average", "_resent")


def deduplicate_and_pair(
    ticks: DataFrame,
    scope: Sequence[str] = (),
    arrival_order: Sequence[str] = ("seq",),
    *,
    per_feed: Sequence[str] = (),
    also: Sequence[Column] = (),
    outer: bool = False,
) -> DataFrame:
    """Return one row per scope, symbol and time present in both unioned feeds, with the ratio.

    Each feed's measures and any moving average come from its first row by ``arrival_order``.
    Columns in ``per_feed`` are taken from both feeds as ``price_<name>`` and ``volume_<name>``.
    ``also`` adds aggregates over all rows, including duplicates. ``outer`` also keeps keys present
    in only one feed, along with the ``PAIRED`` flag to identify them.
    """
    input_columns = set(ticks.columns)
    aggregates = []
    for feed in FEEDS:
        feed_columns = [
            name for name in (*feed.measures, feed.average) if name in input_columns
        ]
        for name, value in first_row_aggregates(
            [*feed_columns, *per_feed], arrival_order, in_feed(feed)
        ).items():
            aggregates.append(
                value.alias(name if name in feed_columns else f"{feed.name}_{name}")
            )
    is_paired = bool_or(in_feed(PRICES)) & bool_or(in_feed(VOLUMES))
    grouped = ticks.groupBy(*TICK_SORT_KEY, *scope).agg(
        *aggregates, *also, is_paired.alias(PAIRED)
    )
    pairs = grouped if outer else grouped.where(PAIRED).drop(PAIRED)
    return pairs.withColumn(RATIO, price_volume_ratio())


def build_trades(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return one pair per symbol and time where price and volume are both finite and positive."""
    pairs = deduplicate_and_pair(union_feeds(accepted(prices), accepted(volumes)))
    return pairs.where(is_positive("price") & is_positive("volume"))


def join_feeds(
    prices: DataFrame,
    volumes: DataFrame,
    scope: Sequence[str] = (),
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join prices to volumes many-to-many on scope, symbol and time, and add the ratio.

    Non-key columns present in both feeds become ``price_<name>`` and ``volume_<name>``. Hot keys
    are spread across multiple tasks. See ``skew_join`` for ``like``.
    """
    join_keys = [*TICK_SORT_KEY, *scope]
    shared_columns = (set(prices.columns) & set(volumes.columns)) - set(join_keys)

    def add_prefix(ticks: DataFrame, feed: Feed) -> DataFrame:
        return ticks.withColumnsRenamed(
            {name: f"{feed.name}_{name}" for name in shared_columns}
        )

    joined = skew_join(
        add_prefix(prices, PRICES), add_prefix(volumes, VOLUMES), join_keys, like=like
    )
    return joined.withColumn(RATIO, price_volume_ratio())


def find_conflicting_pairs(
    prices: DataFrame, volumes: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return same-batch pairs that share a key with another stored pair, with a ``conflict_kind``.

    Prices are joined to the stored pairs before the fan-out, so the expanded rows are not shuffled.
    """
    pair = struct("price_seq", "volume_seq")
    existing = col("holder")
    existing_struct = struct(pair.alias("pair"), "price_batch_id").alias("holder")
    matched_prices = prices.join(
        stored.select(*TICK_KEY, existing_struct), list(TICK_SORT_KEY)
    )
    is_later_batch = col("batch_id") > existing.price_batch_id
    conflict_kind = when(is_later_batch, "already_stored").otherwise(
        "repeated_in_batch"
    )
    candidates = join_feeds(matched_prices, volumes, ["batch_id"], like=prices)
    return candidates.where(pair != existing.pair).withColumn(
        "conflict_kind", conflict_kind
    )


def asof_join_prices(prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Join each volume to its symbol's latest price at or before its time, with no staleness limit.

    The feeds are unioned into one series in which prices sort first when event times tie.
    """
    quotes = prices.where(col("price").isNotNull()).select("seq", *TICK_KEY, "price")
    ticks = union_feeds(quotes, volumes.select("seq", *TICK_KEY, "volume"))
    quote = when(in_feed(PRICES), struct("seq", "event_time", "price"))
    series = Series.of(ticks, order=["event_time", "feed", "seq"])
    matched = series.running(quote=running_last(quote)).rows.where(in_feed(VOLUMES))
    return matched.select(
        col("seq").alias("volume_seq"),
        *TICK_KEY,
        "volume",
        col("quote.seq").alias("price_seq"),
        col("quote.event_time").alias("price_time"),
        "quote.price",
        price_volume_ratio("quote.price").alias(RATIO),
    )


def reconcile_feeds(ticks: DataFrame) -> DataFrame:
    """Count keys per symbol and day that are paired, split across batches or in only one feed."""
    per_batch = ticks.groupBy(*TICK_KEY, "batch_id").agg(
        bool_or(in_feed(PRICES)).alias("priced"),
        bool_or(in_feed(VOLUMES)).alias("traded"),
    )
    has_price = col("priced")
    has_volume = col("traded")
    is_paired = col("paired")
    per_key = per_batch.groupBy(*TICK_KEY).agg(
        bool_or(has_price).alias("priced"),
        bool_or(has_volume).alias("traded"),
        bool_or(has_price & has_volume).alias("paired"),
    )
    return per_key.groupBy("symbol", date_of().alias("trade_date")).agg(
        count_if(is_paired).alias("paired_keys"),
        count_if(has_price & has_volume & ~is_paired).alias("split_keys"),
        count_if(~has_volume).alias("price_only_keys"),
        count_if(~has_price).alias("volume_only_keys"),
    )


def batch_counts(ticks: DataFrame) -> DataFrame:
    """Count loaded, rejected and joined rows per batch of the unioned, unvalidated feeds.

    Joined rows are counted by multiplying the feeds' counts per key, without running the join.
    """
    is_valid = reject_reason().isNull()
    conditions = {f"{feed.name}_rows": is_valid & in_feed(feed) for feed in FEEDS}
    conditions["rejected_rows"] = ~is_valid
    per_key = ticks.groupBy("batch_id", *TICK_KEY).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    price_hour = when(col("price_rows") > 0, Grain.HOUR.label(col("event_time")))
    return per_key.groupBy("batch_id").agg(
        *[F.sum(name).alias(name) for name in conditions],
        F.sum(col("price_rows") * col("volume_rows")).alias("joined_rows"),
        count_distinct(price_hour).alias("price_hours"),
    )
