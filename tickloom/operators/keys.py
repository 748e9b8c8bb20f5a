"""Deduplication and version tracking for ticks with the same symbol and event time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    min_by,
    size,
    struct,
    when,
)

from tickloom.feeds import PRICES, TICK_KEY, TICK_SORT_KEY, Feed

_FIRST_VERSION_COLUMNS = {
    "first_batch_id": "batch_id",
    "first_seq": "seq",
    "first_price": "price",
}


def build_sort_key(order_by: Sequence[str]) -> Column:
    """Combine the ``order_by`` columns into a single sortable column."""
    return struct(*order_by) if len(order_by) > 1 else col(order_by[0])


def first_row_aggregates(
    columns: Sequence[str], order_by: Sequence[str], condition: Column | None = None
) -> dict[str, Column]:
    """Return aggregates for the first row's ``columns`` by ``order_by``, which must be unique."""
    sort_key = build_sort_key(order_by)
    if condition is not None:
        sort_key = when(condition, sort_key)
    if len(order_by) == 1:
        # Scalars allow column pruning and hash aggregation; a struct forces a sort aggregate.
        return {name: min_by(name, sort_key) for name in columns}
    first_row = min_by(struct(*columns), sort_key)
    return {name: first_row[name] for name in columns}


def deduplicate_by_key(
    df: DataFrame,
    order_by: Sequence[str] = ("seq",),
    keys: Sequence[str] = TICK_SORT_KEY,
) -> DataFrame:
    """Keep the first row per key. Partial aggregation drops duplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    aggs = [
        value.alias(name)
        for name, value in first_row_aggregates(value_cols, order_by).items()
    ]
    return df.groupBy(*keys).agg(*aggs)


def find_duplicate_keys(ticks: DataFrame, feed: Feed) -> DataFrame:
    """Find duplicate keys in a feed's ticks and flag those with conflicting values."""

    def has_conflicts(col_name: str) -> Column:
        # Measures are finite or null, so infinity is a safe sentinel for null.
        value = coalesce(col_name, lit(float("inf")))
        return F.min(value) != F.max(value)

    key_stats = ticks.groupBy(*TICK_KEY).agg(
        count("*").alias("copies"),
        # A distinct count would shuffle every key twice. The set is bounded by the batch count.
        size(collect_set("batch_id")).cast("long").alias("batch_count"),
        F.min("seq").alias("kept_seq"),
        greatest(lit(False), *map(has_conflicts, feed.measures)).alias("values_differ"),
    )
    return key_stats.where(col("copies") > 1).select(lit(feed.name).alias("feed"), "*")


def combine_versions() -> list[Column]:
    """Return associative, commutative aggregates that merge a key's version summaries."""
    latest_fields = ("batch_id", "seq", *PRICES.measures)
    latest = F.max(struct(*latest_fields))
    first = F.min(struct(*_FIRST_VERSION_COLUMNS))
    return [
        *[latest[name].alias(name) for name in latest_fields],
        *[first[name].alias(name) for name in _FIRST_VERSION_COLUMNS],
        F.sum("version_count").alias("version_count"),
    ]


def get_latest_versions(prices: DataFrame) -> DataFrame:
    """Return each key's latest version by batch and seq, its first version and a version count."""
    first_version_cols = {
        name: col(source) for name, source in _FIRST_VERSION_COLUMNS.items()
    }
    versions = prices.withColumns({**first_version_cols, "version_count": lit(1)})
    return versions.groupBy(*TICK_SORT_KEY).agg(*combine_versions())
